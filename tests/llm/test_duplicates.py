"""Exact and near duplicates against brute force, on texts made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helixnet.llm.exact_dedup import exact_duplicates, name_texts
from helixnet.llm.near_dedup import fingerprint, fingerprint_links, near_duplicates
from helixnet.llm.text import ascii_lower
from helixnet.operators.graph import connected_components

DOCS = "doc_id long, text string, kept string"


def test_equal_texts_keep_the_largest_id(spark):
    long = "abc" * 20_000
    rows = [(1, "One É"), (2, "one É"), (3, "one é"), (4, None), (5, ""), (6, long), (7, long.upper()), (8, long + "x"), (None, "one É"), (2, "one É")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spark.createDataFrame([(*r, "") for r in rows], DOCS)).collect()}
    assert got == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
                   (6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)}


def test_names_stand_for_contents_under_any_hash(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    named = name_texts(rows, ["id"], weigh=lambda block: F.length(block) % 3, size=4).collect()
    by_name, by_text = defaultdict(set), defaultdict(set)
    for r in named:
        by_name[r.blocks, r.name].add(texts[r.id])
        by_text[texts[r.id]].add((r.blocks, r.name))
    assert len(named) == 300 and all(len(v) == 1 for v in [*by_name.values(), *by_text.values()])


def test_only_a_to_z_are_lower_cased(spark):
    texts = ["ABC Éé ÄÖ ß", "abc", "ΣΑΣ X", "ǅ İ Z", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(ascii_lower(F.col("t"))).collect()]
    assert got == ["abc Éé ÄÖ ß", "abc", "ΣΑΣ x", "ǅ İ z", ""]


def brute_components(prints, bits):
    parent = {p: p for p in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= bits:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("longest_list", [1, 64])
def test_links_join_all_fingerprints_within_reach(spark, bits, longest_list):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) - 2 ** 63 for _ in range(5)}
    while len(prints) < 150:
        value = (rng.choice(sorted(prints)) + 2 ** 63) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
        prints.add(value - 2 ** 63)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = connected_components(spark, frame.withColumnRenamed("fp", "id"), fingerprint_links(frame, bits, longest_list))
    assert dict(map(tuple, found.collect())) == brute_components(prints, bits)


def test_near_duplicates_with_odd_rows(spark):
    body = " ".join(f"word{i}" for i in range(300))
    rows = [(9, body), (4, body.upper() + " "), (7, "something else entirely here"), (5, None), (6, " \n"), (None, body)]
    got = sorted(((r.doc_id or 0, r.component_id, r.fingerprint) for r in near_duplicates(spark.createDataFrame([(*r, "") for r in rows], DOCS)).collect()))
    assert [(i, c) for i, c, _ in got] == [(0, 4), (4, 4), (5, 5), (6, 5), (7, 7), (9, 4)]
    assert got[2][2] == "0" * 16 and got[1][2] == format(fingerprint(body, 3) % 2 ** 64, "016x")


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_duplicates(none).count() == 0 and near_duplicates(none).count() == 0
