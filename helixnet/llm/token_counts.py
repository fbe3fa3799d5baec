"""Token counts of whole texts under a byte-level BPE tokenizer.

Texts are encoded in Arrow batches of about equal size in bytes, and only lengths come back.
Every text, long or short, is split at safe boundaries: places where the tokenizer always
starts a new piece, so that the parts have as many tokens as the whole. Each distinct part of a
batch is encoded once, and the first ones a task meets, which include the frequent ones, once per task.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import batches_by_size, map_texts, per_worker

BATCH_BYTES = 1 << 20
REMEMBERED = 400_000

# White space as the tokenizer sees it; Python counts four control characters more.
_BLANK, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PARTS = re.compile(rf"[ \n]?{_INK}+|{_BLANK}+(?!{_INK})|{_BLANK}")
# Parts that begin with a space or line feed, which a byte-level vocabulary writes as U+0120 and U+010A.
_OPENING = "\u0120\u010a"


class PartCounter:
    """Counts tokens with a ``tokenizers`` file of a byte-level BPE whose pieces carry the space before a word."""

    def __init__(self, path: str):
        os.environ["RAYON_NUM_THREADS"] = "1"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] in _OPENING]] = True
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.known: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch(texts, add_special_tokens=False)))

    def _learn(self, parts: list[str]) -> None:
        """Encode parts a hundred at a time: each one's tokens reach up to the next token that opens a part."""
        opening = [p for p in parts if p[0] in " \n" and len(p) > 1 and not p[1].isspace()]
        groups = [opening[i:i + 100] for i in range(0, len(opening), 100)]
        for group, found in zip(groups, self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)):
            starts = np.flatnonzero(self.opens[found.ids])
            self.known.update(zip(group, np.diff(starts, append=len(found.ids)).tolist()))
        other = [p for p in parts if p not in self.known]
        self.known.update(zip(other, self._lengths(other)))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text, as encoding it whole would give them."""
        # A special token's name in a text is one token, and changes what is white space before it.
        whole = {i for i, t in enumerate(texts) if self.special.search(t)}
        split = [[] if i in whole else _PARTS.findall(t) for i, t in enumerate(texts)]
        new = [p for p in set().union(*split) if p not in self.known]
        self._learn(new)
        counts = [sum(map(self.known.__getitem__, parts)) for parts in split]
        if len(self.known) > REMEMBERED:
            for part in new:
                del self.known[part]
        for i in whole:
            counts[i] = self._lengths([texts[i]])[0]
        return counts


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``tokenizer`` is the path of a byte-level BPE file that every worker can read. Null and empty
    texts have 0 bytes and tokens. Each row is judged alone, so repeated rows get equal results.
    """
    def count(texts: list[str | None]) -> list[pa.Array]:
        counter = per_worker(f"counts {tokenizer}", lambda: PartCounter(tokenizer))
        texts = [t or "" for t in texts]
        encoded = [t.encode() for t in texts]
        counts = [n for a, b in batches_by_size(encoded, BATCH_BYTES) for n in counter.count(texts[a:b])]
        return [pa.array(map(len, encoded), pa.int64()), pa.array(counts, pa.int64())]

    counted = map_texts(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", ("_key",), "n_bytes long, n_tokens long", count)
    return counted.select(F.col("_key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
