import json

import pytest
from pyspark.sql import functions as F

from helixnet.operators import language
from helixnet.plans import export as plans
from helixnet.sources.tables import read_table
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_export_documents_match_sql_as_json(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.researcher_id: json.loads(r.document) for r in plans.export_posts_json(spark, tables).collect()}
    expected = {k[0]: json.loads(k[1]) for k in duckdb_rows(plans.EXPORT_POSTS_JSON_SQL, tables)}
    assert got == expected


def test_export_progress_from_0_to_100(spark, small, scratch):
    posts = read_table(spark, small, "posts")
    documents = plans.write_post_exports(spark, posts, scratch)
    times = {}
    for r in spark.read.parquet(f"{scratch}/progress").collect():
        times.setdefault(json.loads(r.payload_json)["progress"], []).append(r.timestamp)
    assert set(times) == {0, 100} and max(times[0]) < min(times[100])
    assert len(times[0]) == len(times[100]) == documents.count()


def test_very_active_authors_are_exported_whole(spark, scratch):
    """One author with over 20 million characters of posts, written in parts, and one with a single post as long."""
    posts = spark.range(3_001).selectExpr("id", "1L AS researcher_id", "timestamp_seconds(id DIV 2) AS timestamp", "repeat('word \"é\" ', 800) AS body") \
        .unionByName(spark.range(1).selectExpr("id", "2L AS researcher_id", "timestamp_seconds(5) AS timestamp", "repeat('x', 21000000) AS body"))
    documents = {r.researcher_id: json.loads(r.document)["posts"] for r in plans.write_post_exports(spark, posts, scratch).collect()}
    assert len(documents[1]) == 3_001 and {p["body"] for p in documents[1]} == {'word "é" ' * 800}
    assert [p["timestamp"] for p in documents[1]] == sorted(p["timestamp"] for p in documents[1])
    assert documents[2] == [{"body": "x" * 21_000_000, "timestamp": "1970-01-01T00:00:05Z"}]
    parts = spark.read.option("maxStringLen", plans.LONGEST_STRING).json(f"{scratch}/documents").filter("researcher_id = 1")
    assert sorted(len(json.loads(r.document)["posts"]) for r in parts.collect()) == [1, 1000, 1000, 1000]
    progress = spark.read.parquet(f"{scratch}/progress").collect()
    assert sorted((r.researcher_id, json.loads(r.payload_json)["progress"]) for r in progress) == [(1, 0), (1, 100), (2, 0), (2, 100)]


def test_language_held_out_accuracy(spark, medium):
    posts = read_table(spark, medium, "posts")
    labelled = posts.filter(F.col("language").isin("en", "es", "de"))
    hidden, kept = labelled.randomSplit([0.2, 0.8], seed=11)
    train = kept.unionByName(posts.filter(~F.col("language").isin("en", "es", "de") | F.col("language").isNull()))
    model = language.fit_language_model(train)
    got = language.predict_language(model, hidden.drop("language")).withColumnRenamed("language", "guess")
    scored = got.join(hidden.select("id", "language"), "id")
    accuracy = scored.filter(F.col("guess") == F.col("language")).count() / scored.count()
    assert accuracy >= 0.95


def test_language_ignores_case_and_padding(spark, medium):
    posts = read_table(spark, medium, "posts")
    model = language.fit_language_model(posts)
    sample = posts.filter(F.col("language") == "de").limit(20)
    shouted = sample.select("id", F.concat(F.lit("   "), F.upper("body"), F.lit("  ")).alias("body"))
    a = {r.id: r.language for r in language.predict_language(model, sample).collect()}
    b = {r.id: r.language for r in language.predict_language(model, shouted).collect()}
    assert a == b


def test_detect_covers_every_unlabelled_post(spark, odd):
    got = plans.detect_post_language(spark, odd)
    posts = read_table(spark, odd, "posts")
    missing = posts.filter(F.col("language").isNull() | (F.col("language") == "")).count()
    assert got.count() == missing
    assert {r.language for r in got.select("language").distinct().collect()} <= {"en", "es", "de"}
