"""Nearest neighbours by largest inner product, from forests of hash prefixes.

The vectors are dealt into blocks, and each block is indexed by a forest: every tree gives each
vector a long string of random-hyperplane signs and keeps the strings in sorted order, so that
the vectors sharing a prefix lie side by side. A query descends each tree to its longest
matching prefix. Then all trees ascend together, one sign at a time, which widens the matches
until enough candidates are found. Candidates are scored in single precision first; those that
can still be among the best are scored exactly, in double precision.

An inner product isn't an angle, which is what hyperplanes measure. One more dimension brings
all vectors of a block to equal length without changing their products with the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixnet.session import cut_lineage

TREES = 40
SIGNS = 32
# Matches to find before the trees stop ascending, over all trees together, as a share of the block.
# Vectors without clusters need this much for more than nine in ten of the true neighbours; for
# clustered ones a tenth of it can do.
MATCHES = 1.0
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048


class PrefixForest:
    """Sorted hash strings of one block of vectors, a row for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        self.vectors = vectors
        # With no component over 1, rough products are off by less than half the slack, whatever the vectors' scale.
        self.rough = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.slack = vectors.shape[1] * (vectors.shape[1] + 4) * np.finfo(np.float32).eps
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((trees, vectors.shape[1] + 1, SIGNS))
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.longest ** 2 - norms ** 2, 0))])
        hashes = self._hash(lifted)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def _hash(self, lifted: np.ndarray) -> np.ndarray:
        weights = (1 << np.arange(SIGNS - 1, -1, -1)).astype(np.int64)
        return np.stack([(lifted @ planes > 0) @ weights for planes in self.planes])

    def ranges(self, queries: np.ndarray, matches: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the run of sorted strings whose prefix matches at the depth where the ascent ends."""
        hashes = self._hash(np.column_stack([queries, np.zeros(len(queries))]))

        def matching(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first = hashes >> free << free
            return (np.stack([np.searchsorted(row, x) for row, x in zip(self.sorted, first)]),
                    np.stack([np.searchsorted(row, x) for row, x in zip(self.sorted, first + (1 << free))]))

        # Matches only grow on the way up, so bisection finds where each query's ascent ends.
        least, most = np.zeros(len(queries), int), np.full(len(queries), SIGNS)
        while (least < most).any():
            free = (least + most) // 2
            low, high = matching(free)
            enough = (high - low).sum(axis=0) >= matches
            least, most = np.where(enough, least, free + 1), np.where(enough, free, most)
        return matching(most)

    def search(self, queries: np.ndarray, count: int, share: float = MATCHES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows and inner products of its ``count`` best candidates and of those tied with the last."""
        low, high = self.ranges(queries, max(int(share * len(self.vectors)), count * len(self.order)))
        # Candidates are copied here for every query; a new array each time would cost more than the products.
        room = np.empty_like(self.rough)
        for q, query in enumerate(queries):
            seen = np.zeros(len(self.vectors), bool)
            for t in range(len(self.order)):
                seen[self.order[t, low[t, q]:high[t, q]]] = True
            rows = np.flatnonzero(seen)
            if len(rows) > count:
                candidates = self.rough.take(rows, axis=0, out=room[:len(rows)], mode="clip")
                rough = candidates @ (query / np.abs(query).max()).astype(np.float32)
                rows = rows[rough >= np.partition(rough, -count)[-count] - self.slack]
            # Summed row by row, so that equal vectors get equal products.
            products = np.einsum("ij,j->i", self.vectors[rows], query)
            if len(rows) > count:
                best = products >= np.partition(products, -count)[-count]
                rows, products = rows[best], products[best]
            yield rows, products


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, and without null or non-finite components."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, every: int = 20, count: int = 20, key: str = "vec_id", vector: str = "embedding",
                       share: float = MATCHES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows with the largest inner product for every query found.

    Queries are the rows whose key is divisible by ``every``; all other rows are candidates, nearest
    first, ties to the smaller key. Rows with a null key, and vectors that are null, zero or
    hold null or non-finite components, take no part. Rows that repeat a key are one candidate for
    each distinct vector. Fewer candidates than ``count`` are all returned. All vectors must
    have the same length.

    Equal vectors are indexed once, with their ``count`` + 1 smallest keys: more can't be
    among any query's nearest. Each block of the index meets the queries in groups of bounded size.
    """
    rows = vectors.filter(F.col(key).isNotNull() & usable(F.col(vector))) \
        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    # Sorting by the hash first rarely compares two vectors, which costs far more than comparing numbers.
    smallest = Window.partitionBy("hash", "vector").orderBy("id")
    index = rows.distinct().withColumn("hash", F.xxhash64("vector")) \
        .withColumn("n", F.row_number().over(smallest)).filter(F.col("n") <= count + 1) \
        .withColumn("ids", F.collect_list("id").over(smallest.rowsBetween(0, count))).filter("n = 1").select("vector", "ids")
    index = cut_lineage(index)
    queries = rows.filter(F.col("id") % every == 0).distinct()
    blocks = max(1, -(-index.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))

    def part(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every_part(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = index.select("ids", "vector", part("vector", blocks).alias("block"), every_part(groups).alias("group"))
    right = queries.select("id", "vector", part("id", groups).alias("group"), every_part(blocks).alias("block"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            # In one order whatever order the rows arrive in.
            block = block.assign(first=block["ids"].str[0]).sort_values("first")
            ids = block["ids"].tolist()
            forest = PrefixForest(np.stack(block["vector"].to_list()))
            for query, (at, products) in zip(asked["id"], forest.search(np.stack(asked["vector"].to_list()), count + 1, share)):
                best = sorted((-score, i) for row, score in zip(at, products) for i in ids[row] if i != query)[:count]
                found += [(query, i, -score) for score, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")) \
        .applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
