"""Boundary cases: cut-offs, read markers and report round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helixnet.operators import messaging, runs
from helixnet.sources.delimited import read_delimited, write_csv_report

UTC = dt.timezone.utc


def test_followed_run_activity_counts_run_at_cutoff(spark):
    as_of = dt.datetime(2025, 6, 1, 12, 0, tzinfo=UTC)
    cutoff = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)
    follows = spark.createDataFrame([(1, 2), (1, 3)], "follower_id long, followed_id long")
    run_rows = [(10, 1, "own", as_of), (11, 2, "a,b", cutoff), (12, 2, "x", as_of), (13, 2, "a,b", as_of),
                (14, 2, "old", cutoff - dt.timedelta(microseconds=1)), (15, 2, "none", None)]
    stored = spark.createDataFrame(run_rows, "id long, researcher_id long, pipeline_name string, timestamp timestamp")
    got = runs.followed_run_activity(follows, stored, as_of).collect()
    assert [(r.viewer_id, r.followed_id, r.run_count, list(r.pipeline_names)) for r in got] == [(1, 2, 3, ["a,b", "x"])]


def test_message_at_read_time_is_read(spark):
    t = dt.datetime(2024, 5, 1, 8, 0, tzinfo=UTC)
    people = spark.createDataFrame([(1, t), (2, None)], "id long, last_message_read_time timestamp")
    msgs = spark.createDataFrame([(1, 2, 1, "a", t), (2, 2, 1, "b", t + dt.timedelta(microseconds=1)),
                                  (3, 1, 2, "c", dt.datetime(1900, 1, 1, tzinfo=UTC))],
                                 "id long, sender_id long, recipient_id long, body string, timestamp timestamp")
    got = {r.id: r.unread for r in messaging.unread_counts(people, msgs).collect()}
    assert got == {1: 1, 2: 0}


def test_csv_report_round_trip(spark, scratch):
    # Made-up report rows with quotes, a line break, a tab, padding, an empty string and NULLs.
    rows = [("G1", 'say "hi"', True, " pad "), ("G2", "two\nlines", False, ""), ("G3", "tab\there", None, None)]
    df = spark.createDataFrame(rows, "gene_stable_id string, gene_description string, hgnc_id_exists boolean, pid_suffix string")
    path = os.path.join(scratch, "report")
    write_csv_report(df, path)
    back = read_delimited(spark, path, df.columns, ",", multiline=True)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("G1", 'say "hi"', "True", " pad "), ("G2", "two\nlines", "False", None), ("G3", "tab\there", None, None)]
    assert back.filter(F.col("gene_stable_id").isNull()).count() == 0
