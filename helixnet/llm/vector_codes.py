"""Vector codes: every part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are refined by k-means over integers, with exact results. Most distances are never
computed: a part keeps its entry, the distance to its second nearest one, and the round in which
that was measured. All earlier codebooks are kept, so the true net displacement of each entry
since that round tells how much nearer another entry can have come. The sum of its single moves,
which wander to and fro, would be a looser bound. Only parts that the bound can't settle are
compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixnet.session import cut_lineage

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Squared distances of larger components would not be exact in double precision.
LARGEST = 1 << 23

_STATE = "codes binary, bounds binary, stamps binary, error long"


def finite(vector: Column) -> Column:
    """Whether a vector is not null and holds neither null nor non-finite components."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(False))


def _matrix(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integer vectors as (vector, part, component) doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(flat) % (len(vectors) * parts):
        raise ValueError(f"vectors must have equal lengths that are multiples of {parts}")
    if np.abs(flat).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST // SCALE}")
    return flat.reshape(len(vectors), parts, -1)


def _displacement(history: np.ndarray) -> np.ndarray:
    """(round, part, entry): how far any other entry of the part has moved in total since that round."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=-1))
    if moved.shape[-1] == 1:
        return np.zeros(moved.shape)
    second, largest = np.moveaxis(np.sort(moved, axis=-1)[..., -2:, None], -2, 0)
    return np.where(moved == largest, second, largest)


def assign(vectors: np.ndarray, history: np.ndarray, codes: np.ndarray | None = None, bounds: np.ndarray | None = None,
           stamps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest entries of every part under the newest codebook of ``history``, ties to the lower index.

    ``codes``, ``bounds`` and ``stamps`` are what an earlier round returned. Returns the new ones,
    the squared distances, and how many parts were compared with all entries.
    """
    now, scanned = len(history) - 1, 0
    newest = history[-1]
    shape = vectors.shape[:2]
    codes = np.zeros(shape, np.uint8) if codes is None else codes.copy()
    bounds = np.zeros(shape, np.float32) if bounds is None else bounds.copy()
    stamps = np.full(shape, now, np.uint8) if stamps is None else stamps.copy()
    moved = _displacement(history)
    distances = np.zeros(shape)
    for p in range(shape[1]):
        part, book, code = vectors[:, p], newest[p], codes[:, p]
        own = ((part - book[code]) ** 2).sum(axis=1)
        # The factor covers rounding. Equal distances always lead to a comparison.
        open_ = np.flatnonzero(np.sqrt(own) >= (bounds[:, p] - moved[stamps[:, p], p, code]) * (1 - 1e-6) - 1e-6)
        if len(open_):
            rows = part[open_]
            every = (rows ** 2).sum(axis=1)[:, None] - 2 * (rows @ book.T) + (book ** 2).sum(axis=1)
            best = every.argmin(axis=1)
            codes[open_, p], own[open_] = best, every[np.arange(len(rows)), best]
            every[np.arange(len(rows)), best] = np.inf
            bounds[open_, p], stamps[open_, p] = np.sqrt(every.min(axis=1)), now
            scanned += len(open_)
        distances[:, p] = own
    return codes, bounds, stamps, distances, scanned


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with its codes, bounds and stamps brought up to the newest codebook."""
    parts = history.shape[1]
    kept = ["row", "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"], parts)
            before = []
            if "codes" in batch.schema.names:
                before = [np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(-1, parts)
                          for name, kind in (("codes", np.uint8), ("bounds", np.float32), ("stamps", np.uint8))]
            codes, bounds, stamps, distances, _ = assign(vectors, history, *before)
            arrays = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (codes, bounds, stamps)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *arrays, pa.array(distances.sum(axis=1).astype(np.int64))],
                                             [*kept, "codes", "bounds", "stamps", "error"])

    schema = f"row {state.schema['row'].dataType.simpleString()}, vector array<int>, {_STATE}"
    return state.mapInArrow(run, schema)


def _refined(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook whose entries are the means of their parts, rounded down; unused entries stay.

    Every task sums its own parts, so only sums of the codebook's size are shuffled.
    """
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"], parts).astype(np.int64)
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                for p in range(parts):
                    np.add.at(total[p, :, :width], codes[:, p], vectors[:, p])
                    total[p, :, width] += np.bincount(codes[:, p], minlength=entries)
        flat = total.reshape(-1)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["at", "n"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for at, n in state.select("vector", "codes").mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        sums[at] = n
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[..., width:]
    return np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), book.astype(np.int64)).astype(float)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector: its key, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components count in units of 1/256, rounded down. Codebooks start as the parts of the vectors with
    the ``entries`` (at most 256) smallest keys and are refined ``rounds`` times. ``code`` has two
    hexadecimal digits per part, ``error`` is the squared distance between vector and code, and
    ``label_error`` sums it over all rows with an equal label, nulls together. The digest is that of
    the final codebooks. Vectors that are null or hold null or non-finite components are left out; an
    empty table gives no rows. A null key comes after all others. Vectors must have equal lengths, a
    multiple of ``parts``, and components below 32768; others are an error. Repeated rows are coded separately.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.filter(finite(F.col(vector))).select(F.struct(F.col(key).alias("key"), F.col(label).alias("label")).alias("row"), whole.alias("vector"))
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("row.key"), "vector").limit(entries).collect()]
    width = len(first[0]) if first else parts
    history = _matrix(pa.array(first), parts).transpose(1, 0, 2)[None] if first else np.zeros((1, parts, 1, width // parts))
    state = rows
    for _ in range(rounds):
        state = cut_lineage(_assigned(state, history))
        history = np.concatenate([history, _refined(state, history[-1])[None]])
    numbers = ",".join(str(int(x)) for x in history[-1].reshape(-1)) if first else ""
    coded = cut_lineage(_assigned(state, history).select("row.*", F.lower(F.hex("codes")).alias("code"), "error"))
    # Stored first, so that the join deals out both sides anew and can split a very large label.
    sums = cut_lineage(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"))
    return coded.join(sums, coded["label"].eqNullSafe(sums["of"])).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
