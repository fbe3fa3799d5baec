"""Resampling towards target texts, vector codes and personal data, against brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helixnet.llm import personal_data, queries, vector_codes
from helixnet.llm.resampling import crc_buckets, resample
from helixnet.sources.tables import read_table


def _features(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _drawn(docs, target, percent=25, min_words=20):
    """doc_id -> (n_features, weight, score, rank), counted text by text."""
    found = {i: _features(text) for i, text in docs}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in _features(t)[1])
    above, below = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for i, (words, features) in found.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * above / ((corpus[b] + 1) * below))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    order = sorted((i for i, (words, _) in found.items() if words >= min_words), key=lambda i: (-rows[i][2], i))
    for place, i in enumerate(order[:len(order) * percent // 100]):
        rows[i][3] = place + 1
    return {i: tuple(row) for i, row in rows.items()}


def test_draw_equals_brute_force(spark, odd):
    docs = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    target = [r.text for r in read_table(spark, odd, "benchmark").collect()]
    assert {r[0]: tuple(r)[1:] for r in queries.documents_like_benchmark(spark, odd).collect()} == _drawn(docs, target)


def test_draw_on_odd_texts(spark):
    """Nulls, no words, one word of many bytes, characters outside ASCII, repeated rows and clashing columns."""
    texts = [None, "", "?!", "Ä" * 5000, "One TWO\x80 three", *[f"word{i % 3} " * 30 for i in range(20)], "x y " * 100_000]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], "doc_id long, text string, weight int, _key int, words int")
    target = spark.createDataFrame([("word1 word1",), (None,)], "text string")
    expected = _drawn(enumerate(texts), ["word1 word1"], 50)
    assert {r[0]: tuple(r)[1:] for r in resample(docs, target, percent=50).collect()} == expected
    twice = resample(docs.unionAll(docs), target, percent=100).collect()
    ranks = sorted(r["rank"] for r in twice if r["rank"])
    assert len(twice) == 2 * len(texts) and ranks == list(range(1, 43))
    assert resample(docs.limit(0), target).collect() == [] and resample(docs, target.limit(0)).count() == len(texts)
    assert resample(docs.withColumn("doc_id", F.lit(None)), target).count() == len(texts)


def test_checksums_of_all_lengths():
    pieces = [bytes(random.Random(n).randbytes(n)) for n in [*range(1, 80), 5000] * 2]
    ends = np.cumsum(list(map(len, pieces)))
    got = crc_buckets(np.frombuffer(b"".join(pieces), np.uint8), ends - list(map(len, pieces)), ends, 997)
    assert got.tolist() == [zlib.crc32(p) % 997 for p in pieces]


def _compressed(rows, rounds=2):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for *_, v in kept]).reshape(len(kept), 16, -1)
    books = vectors[sorted(range(len(kept)), key=lambda r: kept[r][0])[:64]].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, :, None] - books) ** 2).sum(axis=-1)
        codes = distances.argmin(axis=-1)
        for p, k in np.ndindex(books.shape[:2]) if step < rounds else ():
            if (members := vectors[codes[:, p] == k, p]).size:
                books[p, k] = members.sum(axis=0) // len(members)
    errors, by_label = distances.min(axis=-1).sum(axis=1), defaultdict(int)
    for (_, label, _), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    return Counter((i, bytes(code.tolist()).hex(), error, by_label[label], digest) for (i, label, _), code, error in zip(kept, codes, errors))


@pytest.mark.parametrize("rounds", [2, 5])
def test_vector_codes_equal_brute_force(spark, odd, rounds):
    vectors = read_table(spark, odd, "embeddings")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    assert Counter(map(tuple, vector_codes.compress_vectors(vectors, rounds=rounds).collect())) == _compressed(rows, rounds)


def test_vector_codes_with_ties_and_few_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int, code string, error int, row int"
    rows = [(i, [float(i % 3)] * 16, None if i % 2 else 5, "x", 1, 2) for i in range(9)]
    unusable = [(20, None, 1, "", 0, 0), (21, [None] * 16, 1, "", 0, 0), (22, [math.nan] * 16, 1, "", 0, 0), (23, [math.inf] * 16, 1, "", 0, 0)]
    frame = spark.createDataFrame(rows + rows[:2] + unusable, schema)
    got = Counter(map(tuple, vector_codes.compress_vectors(frame).collect()))
    assert got == _compressed([r[:3] for r in rows + rows[:2]])
    assert vector_codes.compress_vectors(frame.limit(0)).collect() == []
    assert vector_codes.compress_vectors(frame.limit(1)).first().code == "00" * 16


def test_bounds_settle_most_parts_once_entries_rest():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.standard_normal((500, 1, 4)) + 100 * rng.integers(0, 8, (500, 1, 1)))
    book = np.array([[[100.0 * k] * 4 for k in range(8)]])
    history = np.stack([book, book + 9, book + 1])
    first = vector_codes.assign(vectors, history[:1])
    *_, scanned = vector_codes.assign(vectors, history, *first[:3])
    # The moves add up to 34 or more, but the entries end 2 from where they were.
    assert first[4] == 500 and scanned == 0


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _known(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if (True, all(int(p) <= 255 for p in match[0].split(".")) if kind == 1 else True,
                    14 <= len(digits) <= 19 and total % 10 == 0, 10 <= len(digits) <= 15)[kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_known_forms_equal_plain_patterns(spark, medium):
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("@@..+-- ()0123456789a_é") for _ in range(rng.randint(1, 40)))
        assert personal_data.known_forms(text) == _known(text)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, medium, "documents").collect()}
    for r in queries.document_personal_data(spark, medium).collect():
        known = _known(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in known) for kind in range(4)]
        assert r.base_sha256 == hashlib.sha256(personal_data.written(known).encode()).hexdigest()
        assert set(filter(None, personal_data.written(known).split(","))) <= set(r.spans.split(","))


def test_other_mentions_share_the_label(spark):
    """All personal data here are made up for the test."""
    phones = [f"Call +1 ({i}) 555-7{i} now" for i in range(200, 260)]
    years = [f"In {y} we counted {y + 7} birds and 12 nests." for y in range(1900, 2000)]
    repeated = "Call +1 (487) 555-7209 now. In 2024 (487) 555-7209 was busy, 12 times. Mail jo.doe@mail.example.com or jo.doe@mail, and 555-0000."
    odd = [None, "", "4" * 100_000, "a@" * 50_000, "no personal data, only 555-7209 and 2024"]
    docs = spark.createDataFrame(list(enumerate([repeated, repeated, *odd, *phones, *years])), "doc_id long, text string").withColumn("base", F.lit(1))
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    found = [(kind, repeated[int(a):int(b)]) for kind, a, b in (s.split(":") for s in got[0].spans.split(","))]
    assert found == [("phone", "+1 (487) 555-7209"), ("phone", "(487) 555-7209"), ("email", "jo.doe@mail.example.com"), ("email", "jo.doe@mail")]
    assert got[1].spans == got[0].spans and all(got[i].spans == "" for i in [*range(2, 7), *range(67, 167)])
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
