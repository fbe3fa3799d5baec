"""Archives, secrets, source mixing, nearest neighbours and the corpus pipeline."""

import base64
import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from helixnet.llm import nearest, queries, warc
from helixnet.llm.mixing import mix_sources, word_count
from helixnet.llm.nearest import PrefixForest, nearest_neighbours
from helixnet.llm.secrets import find_secrets, peak_entropy
from helixnet.sources.tables import read_table


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>", "", None, "<p>é</p>", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.example/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/out")
    captures = {int(r.metadata.fields["key"]): r for r in warc.assemble_captures(warc.read_archives(spark, f"{scratch}/out")).collect()}
    assert {i: r.response.type for i, r in captures.items()} == {0: "revisit", 1: "revisit", 2: "response", 3: "response", 4: "response"}
    assert captures[0].response.refers_to == captures[3].capture_id and captures[0].request.target_uri == "http://a.example/0X: y"
    for i in (2, 3, 4):
        data = (html[i] or "").encode()
        assert bytes(captures[i].response.payload) == data
        assert captures[i].response.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archived_pages_have_their_lengths(spark, odd):
    lengths = {r.page_id: len((r.html or "").encode()) for r in read_table(spark, odd, "pages").collect()}
    assert {r.page_id: r.payload_bytes for r in queries.archived_pages(spark, odd).collect()} == lengths


def test_records_assemble_through_a_third(spark):
    """The metadata names the request, and the response names the request too; one request is alone."""
    rows = [("q", "request", []), ("r", "response", ["q"]), ("m", "metadata", ["q"]), ("alone", "request", ["lost"])]
    frame = spark.createDataFrame([(i, t, c, *[None] * 7) for i, t, c in rows], warc.RECORD)
    got = {r.capture_id: [p and p.record_id for p in (r.request, r.response, r.metadata)] for r in warc.assemble_captures(frame).collect()}
    assert got == {"r": ["q", "r", "m"], "lost": ["alone", None, None]}


def test_records_assemble_however_they_name_each_other(spark):
    """Metadata naming both other records, a chain over four records, two captures joined by their metadata, and no names."""
    rows = [("q1", "request", []), ("r1", "response", []), ("m1", "metadata", ["q1", "r1"]),
            ("a2", "metadata", ["b2"]), ("b2", "metadata", ["c2"]), ("c2", "request", ["d2"]), ("d2", "response", []),
            ("r3", "response", []), ("r4", "revisit", []), ("m3", "metadata", ["r4", "r3"]), ("r5", "response", [])]
    frame = spark.createDataFrame([(i, t, c, *[None] * 7) for i, t, c in rows], warc.RECORD)
    got = {r.capture_id: [p and p.record_id for p in (r.request, r.response, r.metadata)] for r in warc.assemble_captures(frame).collect()}
    assert got == {"r1": ["q1", "r1", "m1"], "d2": ["c2", "d2", "a2"], "r3": [None, "r3", "m3"], "r5": [None, "r5", None]}
    assert warc.assemble_captures(frame.limit(0)).collect() == []


def test_damaged_archive_is_an_error():
    import io

    with pytest.raises(ValueError, match="ends after 2 of 9 bytes"):
        list(warc.parse_records(io.BytesIO(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\nab")))


def test_secret_spans(spark):
    """All credentials here are made up for the test."""
    random_string = "q7Zt1Lm9Xc4Vb8Nk2Pw6"
    texts = ["é password: 'hunter22' x", "token=token:abcdefgh", "AKIA" + "Q" * 16 + " AKIAQQ", "0123456789abcdef01234567 abc", f"see {random_string} here",
             "a-very-long-hyphenated-name and unterdessenweitergehen", "", None]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [got[i].spans for i in range(8)] == ["assign:2:21", "", "access:0:20", "hex:0:24", "entropy:4:24", "", "", ""]
    assert got[0].base_sha256 == hashlib.sha256(b"assign:2:21").hexdigest() and got[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in map(got.get, range(4))] == [(1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1)]


def test_harmless_parts_do_not_hide_random_ones(spark):
    """All keys here are made up for the test."""
    found = ["users/example/keys/q7Zt1Lm9Xc4Vb8Nk2Pw6", "qZtLmXcVbNkPwRyTgUhJoAsD", "q7Zt1Lm9Xc4Vb8Nk2Pw6/example", "keys/qZtLmX-cVbNkPwRy_TgUhJoAsD"]
    harmless = ["users/example/keys/of-the-first-kind", "getElementsByClassNameFromDocument", "docs/README/Installation-Guide/2024", "your-example-token-goes-here",
                "example/123e4567-e89b-12d3-a456-426614174000", "abcdefgh0123456789ijklmn", "aB3dE5gH7jK9/mN1pQ3sT5vW7yZexEXAMPLEKEY", "THE_LONG_NAME_OF_A_SETTING"]
    got = {r.text: r.spans for r in find_secrets(spark.createDataFrame([(t,) for t in found + harmless], "text string"), key="text").collect()}
    assert got == {t: f"entropy:0:{len(t)}" for t in found} | dict.fromkeys(harmless, "")


def test_long_strings_are_scanned_in_time(spark):
    """A path of very many parts, random letters as in an embedded image, and words that never look random."""
    rng = random.Random(1)
    letters = string.ascii_letters + string.digits
    texts = {"ab/cd/" * 4000: "", "".join(rng.choice(letters) for _ in range(100_000)): "entropy:0:100000", "abcdg" * 20_000: "",
             "ghij1" * 20_000 + "q7Zt1Lm9Xc4Vb8Nk2Pw6": "entropy:0:100020"}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    began = time.time()
    assert {r.text: r.spans for r in find_secrets(frame, key="text").collect()} == texts
    assert time.time() - began < 30


def test_secret_counts_on_stored_texts(spark, medium):
    texts = {r.doc_id: r.text for r in read_table(spark, medium, "documents").collect()}
    pattern = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in queries.document_secrets(spark, medium).collect():
        text = texts[r.doc_id]
        assert r.n_assign == sum(len(m[1]) >= 6 for m in pattern.finditer(text))
        assert r.n_hex == sum(len(m) >= 24 for m in re.findall("[0-9a-f]+", text))


def test_sliding_entropy(spark):
    values = ["a", "ab" * 30, "abcdefghijklmnopqrstuvwxyz" * 2, "aaaaaaaaaaaaaaaaaaaaaaaaaaabcd"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", peak_entropy(F.col("v")).alias("e")).collect()
    for v, e in got:
        width = min(20, len(v))
        windows = [Counter(v[i:i + width]).values() for i in range(len(v) - width + 1)]
        assert e == pytest.approx(max(sum(n / width * math.log2(width / n) for n in w) for w in windows))


def test_mixture_meets_its_targets(spark):
    rows = [(i, "big" if i < 600 else f"small{i % 3}" if i < 690 else None, "w " * 10) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    free = mix_sources(docs, entropy=0.95, passes=None, block_tokens=500).collect()
    tokens = Counter()
    for r in free:
        tokens[r.source] += r.tokens
    shares = [n / sum(tokens.values()) for n in tokens.values()]
    assert -sum(s * math.log(s) for s in shares) == pytest.approx(0.95 * math.log(5), abs=0.02)
    assert {r.doc_id for r in free} == set(range(700)) and len({(r.doc_id, r["pass"]) for r in free}) == len(free)
    limited = Counter(r.doc_id for r in mix_sources(docs, entropy=1.0, passes=2.0, block_tokens=500).collect())
    assert set(limited) == set(range(700)) and max(limited.values()) == 2
    assert 1800 <= sum(r.tokens for r in mix_sources(docs, budget=2000, entropy=1.0, passes=None, block_tokens=100).collect()) <= 2000
    assert mix_sources(docs.limit(0)).count() == 0


def test_texts_without_spaces_have_many_tokens(spark):
    texts = {"two words": 2, "天地玄黄": 4, "ภาษาไทย": 7, "カタカナ and more": 6, "한국어 문장": 2, "𠀀𠀁": 2, " ": 1}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", word_count(F.col("t")).alias("n")).collect()
    assert dict(map(tuple, got)) == texts


def test_recall_of_nearest_neighbours(spark, data_root):
    rows = [r for r in read_table(spark, f"{data_root}/sf0.1", "embeddings").select("vec_id", "embedding").collect() if r.embedding]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = Counter()
    got = queries.nearest_vectors(spark, f"{data_root}/sf0.1").collect()
    place = {v: i for i, v in enumerate(ids)}
    asked = {r.query_id for r in got}
    assert asked == {int(i) for i in ids if i % 20 == 0} and len(got) == 20 * len(asked)
    for q in asked:
        products = vectors @ vectors[place[q]]
        best = {int(i) for i in ids[np.argsort(-products)][:21]} - {q}
        found[q] = len({r.vec_id for r in got if r.query_id == q} & best)
    assert sum(found.values()) >= 0.9 * 20 * len(asked)


@pytest.mark.parametrize("scale", [1e-150, 1.0, 1e150])
def test_only_close_candidates_are_scored_exactly(monkeypatch, scale):
    """The best candidates and their ties are those of exact products, most of which aren't computed."""
    rng, exact, scored = np.random.default_rng(0), np.einsum, []
    vectors = np.vstack([rng.standard_normal((2000, 16)), rng.integers(-1, 2, (500, 16))]) * scale
    vectors = vectors[vectors.any(axis=1)]
    monkeypatch.setattr(np, "einsum", lambda how, rows, query: scored.append(len(rows)) or exact(how, rows, query))
    with np.errstate(all="ignore"):
        found = list(PrefixForest(vectors).search(vectors[::100] / scale, 10, share=40))
    for query, (rows, products) in zip(vectors[::100] / scale, found, strict=True):
        every = exact("ij,j->i", vectors, query)
        best = np.flatnonzero(every >= np.sort(every)[-10])
        assert rows.tolist() == best.tolist() and products.tolist() == every[best].tolist()
    assert max(scored) < 100


def test_an_ascent_ends_at_the_first_depth_with_enough_matches(monkeypatch):
    """The end is that of a climb sign by sign, without looking up the matches of every depth."""
    rng, look_up, looked_up = np.random.default_rng(0), np.searchsorted, []
    forest, queries = PrefixForest(rng.standard_normal((300, 8)), trees=3), rng.standard_normal((20, 8))
    strings = forest._hash(np.column_stack([queries, np.zeros(20)]))
    monkeypatch.setattr(np, "searchsorted", lambda row, x: looked_up.append(1) or look_up(row, x))
    for matches in (0, 1, 40, 900, 901):
        low, high = forest.ranges(queries, matches)
        for q in range(20):
            for free in range(33):
                found = [np.flatnonzero(row >> free == strings[t, q] >> free) for t, row in enumerate(forest.sorted)]
                if sum(map(len, found)) >= matches or free == 32:
                    break
            assert [(b - a) for a, b in zip(low[:, q], high[:, q])] == [len(x) for x in found]
            assert all(a == x[0] for a, x in zip(low[:, q], found) if len(x))
    assert len(looked_up) <= 5 * 7 * 2 * 3


def test_equal_vectors_are_grouped_with_two_shuffles(spark, monkeypatch):
    """Repeated rows, keys with several vectors and both zeros count as they should, and the index needs no third shuffle."""
    plans, cut = [], nearest.cut_lineage
    monkeypatch.setattr(nearest, "cut_lineage", lambda df: plans.append(df) or cut(df))
    rows = [(0, [1.0, 1.0]), *[(i, [2.0, 0.0]) for i in range(30, 0, -1)] * 2, (31, [2.0, -0.0]), (31, [3.0, 0.0]), (32, [0.5, 0.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=100, count=4).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 31, 3.0), (2, 1, 2.0), (3, 2, 2.0), (4, 3, 2.0)]
    assert sorted(r.ids for r in plans[0].collect()) == [[0], [1, 2, 3, 4, 5], [31], [32]]
    assert plans[0]._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].count("Exchange hashpartitioning") == 2


def test_ties_and_unusable_vectors(spark):
    rows = [(0, [3.0, 0.0]), *[(i, [1.0, 0.0]) for i in range(1, 60)], (60, [0.0, 0.0]), (80, None), (100, [float("nan"), 1.0]), (61, [None, 1.0]), (None, [9.0, 9.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), count=5).collect()
    by_query = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in got}}
    assert by_query == {0: [(i, 3.0) for i in range(1, 6)], 20: [(0, 3.0), *[(i, 1.0) for i in range(1, 5)]], 40: [(0, 3.0), *[(i, 1.0) for i in range(1, 5)]]}


def test_pipeline_stages(spark, odd):
    import corpus_pipeline

    docs = read_table(spark, odd, "documents").withColumn("score", F.lit("extra"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        seen[name] = docs.count()
    assert seen["language"] > seen["exact_dedup"] >= seen["near_dedup"] and seen["mixing"] >= seen["near_dedup"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.filter("start = 0").count() == seen["mixing"]


def test_near_copies_take_no_other_rows_along(spark, odd):
    import corpus_pipeline

    body = " ".join(f"word{i}" for i in range(300))
    rows = [(1, body), (None, body + " "), (None, "a text of its own"), (None, "and one more"), (2, body + "\n"), (2, "the id again with another text")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[2], rows[3], rows[5]])


@pytest.mark.parametrize("stage", ["drop_exact_duplicates", "drop_near_duplicates"])
def test_one_row_is_left_of_repeated_rows(spark, odd, stage):
    import corpus_pipeline

    rows = [(1, "stored twice", "a"), (2, "STORED twice", "a"), (2, "stored twice", "b"), (None, "without id", "a"), (3, "only once", "a")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string")
    kept = getattr(corpus_pipeline, stage)(spark, docs, odd).collect()
    assert sorted(r.text.lower() for r in kept) == ["only once", "stored twice", "without id"]


def test_a_corpus_without_language_labels_stays(spark, odd):
    import corpus_pipeline

    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "一", None), (5, "", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), odd).collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[3]]
