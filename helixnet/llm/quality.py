"""Text quality: random-indexing word vectors, pooled per document, into a small neural network.

Every token has a fixed sparse random vector. A token's meaning vector is the sum of the
random vectors seen around it in the whole corpus, so tokens used alike get similar vectors. A document is the
mean of its tokens' meaning vectors. A network with one hidden layer turns that into a
probability, which a temperature fitted on rows left out of training keeps honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import batches_by_size, bounded_sample, map_texts

BUCKETS = 1 << 14
WIDTH = 64
HIDDEN = 32
NONZERO = 4
# Stands for a token that was one of the two before it, so that repetition has a meaning of its own.
REPEATED = 0
WINDOW = 2
PART_BYTES = 1 << 18
SLICES = 16

# Kinds of bytes: 0 white space, 1 letters and bytes of other characters, 2 digits; each
# punctuation byte is a kind of its own. A token is a run of one kind.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[*range(33), 127]] = 0
_KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = 1
_KIND[[*range(ord("0"), ord("9") + 1)]] = 2

_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed token buckets of all ``texts`` in turn, and the text that each token belongs to.

    A token that is one of the two before it in its text has the bucket ``REPEATED``.
    """
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    kind = _KIND[raw]
    edges = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)) != 0)
    if not len(edges):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.diff(edges, append=len(raw))
    place = np.arange(edges[0], len(raw)) - np.repeat(edges, lengths)
    sums = np.add.reduceat((raw[edges[0]:].astype(np.uint64) + np.uint64(1)) * _POWERS[place & 255], edges - edges[0])
    real = kind[edges] != 0
    mixed = (sums[real] ^ (sums[real] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    found = (mixed >> np.uint64(50)).astype(np.int64)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), edges[real], side="right")
    repeated = np.zeros(len(found), bool)
    for step in (1, 2):
        repeated[step:] |= (found[step:] == found[:-step]) & (owner[step:] == owner[:-step])
    return np.where(repeated, REPEATED, found), owner


def parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts of ``PART_BYTES`` at most, cut between words where it has any."""
    start = 0
    while len(text) - start > PART_BYTES:
        cut = text.rfind(b" ", start, start + PART_BYTES)
        cut = cut if cut > start else start + PART_BYTES
        yield text[start:cut]
        start = cut
    yield text[start:]


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature; about 4 MB whatever the size of the corpus.

    ``offset`` turns the log-odds of the sample that was learned from into those of all labelled texts.
    """

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float
    offset: float = 0.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        # Unlike a matrix product, this sums each row in one order whatever the number of rows.
        hidden = np.tanh(np.einsum("ij,jk->ik", (pooled - self.centre) / self.scale, w1) + b1)
        return np.einsum("ij,j->i", hidden, w2) + b2

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature + self.offset, -30, 30)))


def context_sums(found: np.ndarray, owner: np.ndarray, total: np.ndarray, seed: int = 7) -> None:
    """Add to each token's row of ``total`` the random vectors of its neighbours within ``WINDOW`` tokens of its text."""
    rng = np.random.default_rng(seed)
    place = rng.integers(0, WIDTH, (BUCKETS, NONZERO))
    sign = rng.choice([-1, 1], (BUCKETS, NONZERO))
    flat = total.reshape(-1)
    for step in range(1, WINDOW + 1):
        same = owner[step:] == owner[:-step]
        left, right = found[:-step][same], found[step:][same]
        for a, b in ((left, right), (right, left)):
            for k in range(NONZERO):
                np.add.at(flat, a * WIDTH + place[b, k], sign[b, k])


def _encoded(texts: Iterable[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def word_vectors(docs: DataFrame, text: str = "text", seed: int = 7) -> np.ndarray:
    """Unit meaning vectors of all token buckets, learned from every text of ``docs``.

    Every task sums its own texts. The sums have a fixed size and are added up slice by slice.
    """
    rows = BUCKETS // SLICES

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BUCKETS, WIDTH), np.int64)
        for frame in frames:
            data = [part for t in _encoded(frame["text"]) for part in parts(t)]
            for start, end in batches_by_size(data, PART_BYTES):
                context_sums(*tokens(data[start:end]), total, seed)
        for i in np.flatnonzero(total.reshape(SLICES, -1).any(axis=1)):
            piece = total[i * rows:(i + 1) * rows]
            yield pd.DataFrame({"slice": [i], "sums": [piece.astype(np.int32 if np.abs(piece).max() < 1 << 31 else np.int64).tobytes()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        for frame in frames:
            for i, sums in zip(frame["slice"], frame["sums"]):
                merged[i] = merged.get(i, 0) + np.frombuffer(sums, np.int32 if len(sums) == 4 * rows * WIDTH else np.int64).astype(np.int64)
        if merged:
            yield pd.DataFrame({"slice": list(merged), "sums": [sums.tobytes() for sums in merged.values()]})

    texts = docs.filter(F.col(text).isNotNull()).select(F.col(text).cast("string").alias("text"))
    summed = texts.mapInPandas(add, "slice int, sums binary").repartition(SLICES, "slice").mapInPandas(merge, "slice int, sums binary")
    table = np.zeros((SLICES, rows * WIDTH))
    for i, sums in summed.toLocalIterator():
        table[i] = np.frombuffer(bytes(sums), np.int64)
    table = table.reshape(BUCKETS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean token vector of each text, which doesn't depend on the other texts; a long text is read in parts."""
    pooled = np.zeros((len(texts), WIDTH))
    for start, end in batches_by_size(texts, PART_BYTES):
        total, counts = np.zeros((end - start, WIDTH)), np.zeros(end - start)
        for data in [texts[start:end]] if end - start > 1 else ([part] for part in parts(texts[start])):
            found, owner = tokens(data)
            if len(found):
                filled, firsts, n = np.unique(owner, return_index=True, return_counts=True)
                total[filled] += np.add.reduceat(vectors[found], firsts, axis=0, dtype=float)
                counts[filled] += n
        pooled[start:end] = total / np.maximum(counts, 1)[:, None]
    return pooled


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                per_label: int = 4000, seed: int = 7) -> QualityModel | None:
    """Learn from about ``per_label`` whole texts of label 0 and as many of label 1.

    The rows of ``labels`` are sampled before they meet the documents, so only that many are
    broadcast and no text is shuffled; the driver gets one pooled vector for each. Word vectors are
    learned from all documents. A label sampled more thinly than the other would seem rarer than it
    is, so the scores are corrected by the ratio of the sampling rates. Rows without key, text or label
    are left out. Without texts of both labels there is nothing to learn, and the result is None.
    """
    marks = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    rows = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .join(F.broadcast(bounded_sample(marks, "label", "key", per_label, "rate")), "key")
    vectors = word_vectors(docs, text, seed)

    def pooled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"key": frame["key"].astype(str), "label": frame["label"], "rate": frame["rate"],
                                "pooled": list(pool(_encoded(frame["text"]), vectors))})

    sample = rows.mapInPandas(pooled, "key string, label int, rate double, pooled array<double>")
    # Sorted, so that the model doesn't depend on the order in which tasks end.
    found = sorted((r.key, r.label, r.pooled, r.rate) for r in sample.collect())
    rates = {label: rate for _, label, _, rate in found}
    if len(rates) < 2:
        return None
    model = _train(np.array([p for _, _, p, _ in found]), np.array([label for _, label, _, _ in found], float), vectors, seed)
    model.offset = float(np.log(rates[0] / rates[1]))
    return model


def _train(pooled: np.ndarray, labels: np.ndarray, vectors: np.ndarray, seed: int) -> QualityModel:
    """Adam on four fifths of the rows; the temperature minimises the log loss of the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    rest, train = order[: len(order) // 5], order[len(order) // 5:]
    centre, scale = pooled[train].mean(axis=0), pooled[train].std(axis=0) + 1e-6
    x, y = (pooled - centre) / scale, labels
    weights = [rng.normal(0, WIDTH ** -0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(60):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            step += 1
            hidden = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], np.array([error.sum()])]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                weights[i] = weights[i] - 0.005 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, (weights[0], weights[1], weights[2], float(weights[3][0])), 1.0)
    if len(rest):
        logits = model.logits(pooled[rest])
        losses = {t: np.logaddexp(0, np.where(y[rest] == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 10, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  threshold: float = 0.7) -> DataFrame:
    """``keep`` columns of every row plus ``score`` (probability of label 1) and ``predicted`` (score >= threshold).

    Columns of these two names are replaced. Null and empty texts, and texts of white space
    alone, get the score of a document at the origin of the vector space. Without a model every score is 0.5.
    """
    def score(texts: list[str | None]) -> list[pa.Array]:
        scores = model.probability(pool(_encoded(texts), model.vectors)) if model else np.full(len(texts), 0.5)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return map_texts(docs, text, keep, "score double, predicted int", score)
