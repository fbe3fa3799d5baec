"""Importance resampling: draw documents that resemble a set of target texts.

Every text is described by its runs of one or two words, hashed into buckets by CRC-32. A bucket
that is more frequent in the target texts than in the corpus has a high gain, and a document's
weight is the mean gain of its features. Gumbel noise on the weights makes the highest scores a
draw without replacement, in which a document's chance grows with its weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import batches_by_size, map_texts
from helixnet.operators.ordering import global_positions
from helixnet.session import cut_lineage

BUCKETS = 10_000
RUN_WORDS = 2
PART_CHARS = 1 << 20
# Longer features are rare, and a column of theirs would hold few bytes.
MATRIX_BYTES = 64

# Lower-cases A-Z and blanks every byte that isn't a digit, a letter or part of a character outside ASCII.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    """The CRC-32 of every byte value alone, by the reflected polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """CRC-32 modulo ``buckets`` of every slice ``data[start:end]``.

    Slices of equal length are the rows of one matrix, whose columns update all their checksums at once.
    """
    found = np.zeros(len(starts), np.int64)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        length = lengths[rows[0]]
        if length > MATRIX_BYTES:
            found[rows] = [zlib.crc32(data[starts[i]:ends[i]]) % buckets for i in rows]
            continue
        matrix = data[starts[rows] + np.arange(length)[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & 255] ^ (crc >> 8)
        found[rows] = (crc ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets)
    return found


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def text_features(texts: Sequence[str | None], run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, bucket, words): the text and bucket of every feature, and the number of words of each text.

    Features are the runs of 1 to ``run_words`` words within a text. Each distinct one is hashed once.
    """
    split = [(t or "").encode("utf-8", "replace").translate(_CLEAN).split() for t in texts]
    words = np.fromiter(map(len, split), np.int64, len(split))
    owner = np.repeat(np.arange(len(texts)), words)
    flat = list(chain.from_iterable(split))
    numbers = _Numbers()
    ids = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    # With one space between words, every run is a slice.
    data = np.frombuffer(b" ".join(flat), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))[:len(flat)]
    starts = np.append(0, ends + 1)[:len(flat)]
    owners, found, runs, at = [], [], ids, np.arange(len(ids))
    for length in range(1, run_words + 1):
        if length > 1:
            # A run is a shorter run of the same text and one more word.
            longer = np.flatnonzero(at + length - 1 < len(ids))
            longer = longer[owner[at[longer]] == owner[at[longer] + length - 1]]
            at = at[longer]
            runs = np.unique(runs[longer] * len(numbers) + ids[at + length - 1], return_inverse=True)[1]
        one_of = np.zeros(runs.max(initial=-1) + 1, np.int64)
        one_of[runs] = at
        found.append(crc_buckets(data, starts[one_of], ends[one_of + length - 1], buckets)[runs])
        owners.append(owner[at])
    return np.concatenate(owners), np.concatenate(found), words


def bucket_counts(docs: DataFrame, text: str = "text", run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts lie in each bucket; counted in the tasks, so only ``buckets`` sums come back."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in batches_by_size(texts, PART_CHARS):
                total += np.bincount(text_features(texts[start:end], run_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    texts = docs.filter(F.col(text).isNotNull()).select(F.col(text).cast("string").alias("text"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log-ratio of its smoothed shares in the target texts and in the corpus, rounded down."""
    above, below = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * above / ((s + 1) * below))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on ``seed`` and the key alone, rounded down."""
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), "UTF-8"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 25, min_words: int = 20,
             seed: int = 7, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    Of the texts with at least ``min_words`` words, ``percent`` in a hundred are drawn, highest score
    first, ties to the smaller key; the others have a null rank. ``target`` holds the texts to resemble,
    in a column of the same name. A null or empty text has no features, weight 0 and isn't drawn. A
    null key counts as an empty one and loses ties. Repeated rows are drawn separately. Both tables
    may be empty.
    """
    gains = bucket_gains(bucket_counts(docs, text, run_words, buckets), bucket_counts(target, text, run_words, buckets))

    def weigh(texts: list[str | None]) -> list[pa.Array]:
        features, weights, lengths = (np.zeros(len(texts), np.int64) for _ in range(3))
        for start, end in batches_by_size([t or "" for t in texts], PART_CHARS):
            owner, found, words = text_features(texts[start:end], run_words, buckets)
            n = np.bincount(owner, minlength=end - start)
            # Sums of integers this small are exact in double precision.
            total = np.bincount(owner, gains[found], end - start).astype(np.int64)
            features[start:end], weights[start:end], lengths[start:end] = n, total // np.maximum(n, 1), words
        return [pa.array(features), pa.array(weights), pa.array(lengths)]

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    # Stored, because placing rows by range reads them several times.
    weighed = cut_lineage(map_texts(rows, "_text", ("_key",), "n_features long, weight long, words long", weigh)
                          .withColumn("score", F.col("weight") + gumbel_noise(F.col("_key"), seed)))
    placed = global_positions(weighed.withColumn("passed_over", F.col("words") < min_words),
                              ["passed_over", F.desc("score"), F.asc_nulls_last("_key"), "n_features"], "place")
    drawn = placed.filter(~F.col("passed_over")).count() * percent // 100
    return placed.select(F.col("_key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
