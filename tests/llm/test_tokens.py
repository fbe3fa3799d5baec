"""Token counts and packed sequences against the tokenizers' own output."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from helixnet.llm.packing import cutting_patterns, pack_documents, pack_pieces
from helixnet.llm.queries import tokenizer_file
from helixnet.llm.token_counts import count_tokens
from helixnet.sources.tables import read_table

ODD = [None, "", " ", "  a  b \n\n c", "a<|endoftext|>b  <|endoftext|> c", "it's I'll 'll IT'S", "日本 語\n語", "x" * 5000, "É ½²a_b__c ª",
       "İstanbul ΣΑΣ Σ", "éa 12a3", "a\x1cb !\x1c! c", "a\x85b \xa0 \xad soft", "a\tb \r\n c", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, small):
    texts = [r.text for r in read_table(spark, small, "documents").collect()] + ODD
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts


def test_counts_equal_whole_encoding(docs):
    frame, texts = docs
    path = tokenizer_file("byte_bpe_50k.json")
    wanted = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r for r in count_tokens(frame, path).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == wanted
    assert all(got[i].n_bytes == len((t or "").encode()) and got[i].over_limit == (wanted[i] > 512) for i, t in enumerate(texts))


def test_each_id_is_packed_once_and_sequences_have_no_gap(docs):
    frame, texts = docs
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in pack_documents(frame, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        ends = np.cumsum([r.length for r in sorted(rows, key=lambda r: r.offset)])
        assert ends[-1] <= 4096 and [0, *ends[:-1]] == sorted(r.offset for r in rows)


def test_patterns_hold_every_piece_with_little_waste():
    rng = np.random.default_rng(3)
    demand = np.bincount(np.minimum(rng.lognormal(3, 1, 20_000).astype(int) + 1, 256), minlength=257)
    used = cutting_patterns(demand)
    steps = np.arange(257)
    assert (sum(p * n for p, n in used) == demand).all() and all(p @ steps <= 256 for p, _ in used)
    assert sum(n for _, n in used) <= 1.002 * (demand @ steps) / 256 + 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert os.path.exists(tokenizer_file("byte_bpe_50k.json")) and count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("longest,share", [(1, 0.98), (40, 0.98), (700, 0.98), (5000, 0.97)])
def test_padding_is_small_whatever_the_lengths(spark, longest, share):
    """With many long pieces, the patterns that round down leave up to one sequence for each size."""
    lengths = np.minimum(np.random.default_rng(2).integers(1, longest + 1, 20_000), 4096).tolist()
    packed = pack_pieces(spark.createDataFrame(list(enumerate(lengths)), "id long, length long")).collect()
    filled = defaultdict(list)
    for r in packed:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 4096
    assert len(packed) == 20_000 and sum(lengths) >= share * 4096 * (len(filled) - 1)
