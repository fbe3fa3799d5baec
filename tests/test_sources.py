import datetime as dt
import json
import os

from helixnet.sources import jdbc
from helixnet.sources.profiles_json import ingest_profiles, read_profiles


def test_ingest_profiles_document(spark, scratch):
    # Made-up profiles: an unknown followed name, a self-follow, a repeated follow and no lists.
    doc = [
        {"researcher_name": "susan", "email": "susan@example.com", "about_me": "bio",
         "following": ["john", "nobody", "susan", "john"], "posts": ["first", "second"]},
        {"researcher_name": "john", "email": "john@example.com", "following": ["susan"], "posts": ["hello"]},
        {"researcher_name": "mary", "email": "mary@example.com"}, {"researcher_name": "mary", "email": "other@example.com"},
        {"researcher_name": "joe"}, {"email": "nameless@example.com"},
    ]
    path = os.path.join(scratch, "profiles.json")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    empty = spark.createDataFrame([], "id long")
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    counts = ingest_profiles(spark, read_profiles(spark, path), empty, os.path.join(scratch, "store"), when)
    assert dict(map(tuple, counts.collect())) == {"researchers": 3, "posts": 3, "follows": 2, "refused": 3}
    refused = spark.read.parquet(os.path.join(scratch, "store", "refused")).collect()
    assert {(r.email, r.reason) for r in refused} == {("other@example.com", "repeated_name"), (None, "missing_email"), ("nameless@example.com", "missing_name")}
    people = {r.researcher_name: r for r in spark.read.parquet(os.path.join(scratch, "store", "researchers")).collect()}
    assert people["mary"].about_me == ""
    edges = {(r.follower_id, r.followed_id) for r in spark.read.parquet(os.path.join(scratch, "store", "follows")).collect()}
    assert edges == {(people["susan"].id, people["john"].id), (people["john"].id, people["susan"].id)}
    posts = spark.read.parquet(os.path.join(scratch, "store", "posts")).collect()
    assert sorted(p.body for p in posts if p.researcher_id == people["susan"].id) == ["first", "second"]
    again = ingest_profiles(spark, read_profiles(spark, path), spark.read.parquet(os.path.join(scratch, "store", "researchers")),
                            os.path.join(scratch, "store2"), when)
    assert again is None


def test_jdbc_read_options_split_on_id_range():
    opts = jdbc.read_options("jdbc:example://db", "post", (1, 1000), 8)
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("id", "1", "1001", "8")
    assert "partitionColumn" not in jdbc.read_options("jdbc:example://db", "followers", None, 8)


def test_jdbc_column_names_round_trip(spark):
    runs = spark.createDataFrame([(1, 7)], "id long, researcher_id long")
    db = jdbc.to_database_columns("runs", runs)
    assert db.columns == ["id", "fk_pipeline_run_researcher_id"]
    assert jdbc.from_database_columns("runs", db).columns == ["id", "researcher_id"]
