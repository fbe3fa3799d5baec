"""Language mixtures and quality scores: held-out accuracy on the stored tables, and odd texts."""

import re
import zlib

import numpy as np
import pytest

from helixnet.llm import language, quality, queries
from helixnet.llm.quality import fit_quality, score_quality
from helixnet.sources.tables import read_table


def test_held_out_languages(spark, medium):
    actual = {r.doc_id: r.lang for r in read_table(spark, medium, "documents").collect()}
    rows = [r for r in queries.document_languages(spark, medium).collect() if r.held_out]
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 and 0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == actual[r.doc_id] for r in rows) >= 0.98 * len(rows)


@pytest.fixture(scope="module")
def profiles(spark, medium):
    return language.learn_profiles(read_table(spark, medium, "documents"))


def test_a_text_in_two_languages_has_both(spark, medium, profiles):
    docs = read_table(spark, medium, "documents").filter("length(text) between 800 and 2000").orderBy("doc_id").collect()
    english, german = (next(d.text for d in docs if d.lang == code) for code in ("en", "de"))
    frame = spark.createDataFrame([(1, english + "\n" + german), (2, english)], "doc_id long, text string")
    mixed, plain = (r.lang_mix for r in language.predict_languages(frame, profiles).orderBy("doc_id").collect())
    assert {"en", "de"} <= set(mixed) and min(mixed["en"], mixed["de"]) > 0.2 and abs(sum(mixed.values()) - 1) < 1e-6
    assert plain == {"en": 1.0}


def test_texts_without_letters_and_clashing_columns(spark, profiles):
    frame = spark.createDataFrame([(None, None, 1.5), (2, "", 1.5), (3, "12 !? 😀", 1.5), (4, "the " * 400_000, 1.5)], "doc_id long, text string, score double")
    got = language.predict_languages(frame, profiles, keep=("doc_id", "score")).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 3 + [("en", 1.0)]
    assert {r.lang_pred for r in language.predict_languages(frame, {}).collect()} == {"und"}


def test_held_out_quality(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in read_table(spark, tables, "labels").collect()}
    rows = [r for r in queries.document_quality(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in rows)


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert fit_quality(docs, labels) is None
    assert [r.score for r in score_quality(docs, None).collect()] == [0.5] * 3


def test_quality_scores_do_not_depend_on_the_sample_size(spark):
    """Nothing in these texts tells the labels apart, so the score is the share of label 1 among all rows."""
    docs = spark.range(4000).selectExpr("id AS doc_id", "'the same words everywhere' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 20 >= 3) AS quality")
    for per_label in (400, 4000):
        score = score_quality(docs.limit(1), fit_quality(docs, labels, per_label=per_label)).first().score
        assert abs(score - 0.85) < 0.04


def _tokens_one_by_one(text):
    pieces = [m[0] for m in re.finditer(rb"[A-Za-z\x80-\xff]+|[0-9]+|([^\x00-\x20\x7f])\1*", text)]
    found = [int(quality.tokens([piece])[0][0]) for piece in pieces]
    return [quality.REPEATED if token in found[max(0, i - 2):i] else token for i, token in enumerate(found)]


TEXTS = ["the end", "the end", "end of the, the 12 end...", "", None, " \n", "Éa é!! !! 3", "same same other same", "b" * 300_000 + " c", "word end. " * 40_000]


def test_each_text_is_pooled_by_itself(spark):
    vectors = np.random.default_rng(1).standard_normal((quality.BUCKETS, quality.WIDTH))
    data = [(t or "").encode() for t in TEXTS[:-2]]
    expected = [vectors[found].mean(axis=0) if (found := _tokens_one_by_one(t)) else np.zeros(quality.WIDTH) for t in data]
    assert np.allclose(quality.pool(data, vectors), expected)
    docs = spark.createDataFrame([(i, t, 0.1, 9) for i, t in enumerate(TEXTS * 2)], "doc_id int, text string, score double, predicted int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id int, quality int")
    model = fit_quality(docs, labels)
    together = {r.doc_id: r.score for r in score_quality(docs.coalesce(1), model).collect()}
    for i, text in enumerate(TEXTS):
        alone = score_quality(docs.filter(docs.doc_id == i), model).first().score
        assert together[i] == together[i + len(TEXTS)] == alone
    assert score_quality(docs.limit(0), model).collect() == [] and fit_quality(docs.limit(0), labels) is None


def test_word_vectors_sum_the_neighbours(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS[:-2]], "text string").repartition(3)
    rng = np.random.default_rng(7)
    place, sign = rng.integers(0, quality.WIDTH, (quality.BUCKETS, quality.NONZERO)), rng.choice([-1, 1], (quality.BUCKETS, quality.NONZERO))
    total = np.zeros((quality.BUCKETS, quality.WIDTH))
    for text in TEXTS[:-2]:
        found = _tokens_one_by_one((text or "").encode())
        for i, token in enumerate(found):
            for other in found[max(0, i - 2):i] + found[i + 1:i + 3]:
                np.add.at(total[token], place[other], sign[other])
    length = np.linalg.norm(total, axis=1, keepdims=True)
    assert np.allclose(quality.word_vectors(docs), total / np.maximum(length, 1e-9), atol=1e-6)
