"""Packing documents into token sequences of fixed length, as a cutting-stock problem.

Documents longer than a sequence are cut into full pieces and a rest. The lengths of all
pieces, rounded up to a few hundred steps, form a histogram (short pieces are bundled first), and a pattern says how many
pieces of each step share one sequence. A linear program chooses how often to use each
pattern; new patterns come from a knapsack over the program's prices until none saves anything. The
rounded pattern counts are then filled with the pieces, ranked by length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixnet.llm.text import per_worker
from helixnet.llm.token_ids import WordIds
from helixnet.operators.ordering import global_positions
from helixnet.session import cut_lineage

STEPS = 256


def knapsack(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pattern: ``prices[s]`` is the worth of a piece of s steps, of ``len(prices) - 1`` in all."""
    room = len(prices) - 1
    best, choice = np.zeros(room + 1), np.zeros(room + 1, int)
    for r in range(1, room + 1):
        worth = prices[1:r + 1] + best[r - 1::-1][:r]
        top = int(worth.argmax())
        if worth[top] > best[r - 1]:
            best[r], choice[r] = worth[top], top + 1
        else:
            best[r] = best[r - 1]
    pattern, r = np.zeros(room + 1, int), room
    while r > 0:
        pattern[choice[r]] += choice[r] > 0
        r -= max(choice[r], 1)
    return float(best[room]), pattern


def cutting_patterns(demand: np.ndarray, gap: float = 1e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, together holding ``demand[s]`` pieces of every step s.

    Solves the linear program by column generation to within ``gap`` of its optimum, rounds
    the counts down, and fills further sequences with what is left, longest pieces first.
    """
    rows, room = np.flatnonzero(demand), len(demand) - 1
    left, used = demand.copy(), []
    if len(rows):
        columns = [np.where(np.arange(room + 1) == s, room // s, 0) for s in rows]
        inverse = np.diag(1 / (room // rows))
        amounts = inverse @ demand[rows]
        for _ in range(50 * len(rows)):
            prices = np.zeros(room + 1)
            prices[rows] = inverse.sum(axis=0)
            worth, pattern = knapsack(prices)
            # The optimum is at least the present value divided by the best pattern's worth.
            if worth <= 1 + gap:
                break
            change = inverse @ pattern[rows]
            ratios = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
            out = int(ratios.argmin())
            columns[out] = pattern
            pivot = inverse[out] / change[out]
            inverse = inverse - np.outer(change, pivot)
            inverse[out] = pivot
            amounts = np.maximum(inverse @ demand[rows], 0)
        for pattern, amount in zip(columns, amounts):
            held = pattern > 0
            count = min(int(amount + 1e-6), int((left[held] // pattern[held]).min()))
            if count:
                used.append((pattern, count))
                left = left - count * pattern
    while left.any():
        pattern, free = np.zeros(room + 1, int), room
        for s in np.flatnonzero(left)[::-1]:
            pattern[s] = min(left[s], free // s)
            free -= s * pattern[s]
        held = pattern > 0
        count = int((left[held] // pattern[held]).min())
        used.append((pattern, count))
        left = left - count * pattern
    return used


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", length: int = 4096, end: int = 2) -> DataFrame:
    """(key, start, length, ids_crc32, doc_tokens) for each piece of each document's ids, the ``end`` id included."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = per_worker(f"ids {tokenizer}", lambda: WordIds(tokenizer))
        for frame in frames:
            rows = []
            for name, body in zip(frame["_key"], frame["_text"]):
                data = words.encode(body or "") + end.to_bytes(4, "little")
                total = len(data) // 4
                rows += [(name, a, min(length, total - a), zlib.crc32(data[4 * a:4 * (a + length)]), total) for a in range(0, total, length)]
            yield pd.DataFrame(rows, columns=["_key", "start", "length", "ids_crc32", "doc_tokens"]).astype({"_key": frame["_key"].dtype})

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    schema = rows.select("_key").schema
    for name in ("start", "length", "ids_crc32", "doc_tokens"):
        schema = schema.add(name, "long")
    return rows.mapInPandas(cut, schema)


def bundled(counts: dict[int, int], length: int, step: int) -> dict[int, deque[tuple[int, int, int]]]:
    """Pieces of equal length in bundles that fill whole steps as well as possible, so that rounding wastes little.

    ``counts`` gives the number of pieces of each length, which are ranked by length. Returns, per size in
    steps, runs of bundles: (rank of the first piece, pieces in a bundle, bundles).
    """
    runs: dict[int, deque[tuple[int, int, int]]] = defaultdict(deque)
    rank = 0
    for size, count in sorted(counts.items()):
        pieces = min(range(1, max(1, min(count, length // 2 // size)) + 1), key=lambda k: (-k * size % step / (k * size), k))
        for each, bundles in ((pieces, count // pieces), (count % pieces, 1)):
            if each:
                runs[min(-(-each * size // step), length // step)].append((rank, each, bundles))
                rank += each * bundles
    return runs


def _take(runs: deque[tuple[int, int, int]], count: int) -> Iterator[tuple[int, int, int]]:
    """Remove ``count`` bundles from the front of ``runs``, run by run."""
    while count:
        rank, each, bundles = runs.popleft()
        taken = min(count, bundles)
        if taken < bundles:
            runs.appendleft((rank + each * taken, each, bundles - taken))
        yield rank, each, taken
        count -= taken


def pack_pieces(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, their place among sequences of ``length`` tokens."""
    step = -(-length // STEPS)
    pieces = cut_lineage(pieces)
    # At most one row for each possible length.
    runs = bundled(dict(map(tuple, pieces.groupBy("length").count().collect())), length, step)
    demand = np.zeros(length // step + 1, np.int64)
    for size, of_size in runs.items():
        demand[size] = sum(bundles for *_, bundles in of_size)

    # Each range of ranks fills one slot of one pattern's sequences, a bundle in each.
    ranges, sequence = [], 0
    for pattern, count in cutting_patterns(demand):
        for s in np.flatnonzero(pattern):
            for _ in range(pattern[s]):
                first = sequence
                for rank, each, bundles in _take(runs[s], count):
                    ranges.append((rank, each, first))
                    first += bundles
        sequence += count
    firsts, in_bundle, sequences = np.array(sorted(ranges), np.int64).reshape(-1, 3).T

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ranks = frame.pop("rank").to_numpy()
            at = np.searchsorted(firsts, ranks, side="right") - 1
            frame["sequence_id"] = sequences[at] + (ranks - firsts[at]) // in_bundle[at]
            yield frame

    ranked = global_positions(pieces, ["length", *[c for c in pieces.columns if c != "length"]], "rank")
    placed = ranked.mapInPandas(assign, pieces.schema.add("sequence_id", "long"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *[c for c in pieces.columns if c != "length"]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("offset", F.sum("length").over(before) - F.col("length"))


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", length: int = 4096, end: int = 2) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``length`` tokens.

    A document is its text's ids and the ``end`` id, so null and empty texts have one token. Returns
    the key, ``start`` (ids of the document before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Every repeated row is packed. An empty table
    gives no rows. ``tokenizer`` is a file that every worker can read.
    """
    packed = pack_pieces(token_pieces(docs, tokenizer, text, key, length, end), length)
    return packed.withColumnRenamed("_key", key)
