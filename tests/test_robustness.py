"""Cases that stored tables seldom show: odd texts, empty results, reloads, other session zones, hot keys."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helixnet.functions.payloads import decode_payload
from helixnet.functions.times import iso_utc
from helixnet.operators import language, messaging, search
from helixnet.operators.paging import store_listing, stored_page
from helixnet.plans import catalog, maintenance, network, runs
from helixnet.sources.delimited import read_delimited
from helixnet.sources.tables import ANNOTATION_COLUMNS, GENE_COLUMNS, read_table
from helixnet.streaming.common import stream_table
from tests.compare import assert_same, duckdb_rows, rows_of

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query,sql", [
    (runs.run_results_page, runs.RUN_RESULTS_PAGE_SQL), (runs.gene_annotation_history, runs.GENE_ANNOTATION_HISTORY_SQL),
    (network.listing_pages, network.LISTING_PAGES_SQL), (network.unseen_activity, network.UNSEEN_ACTIVITY_SQL), (maintenance.orphan_references, maintenance.ORPHAN_REFERENCES_SQL)],
    ids=["run_results_page", "gene_annotation_history", "listing_pages", "unseen_activity", "orphan_references"])
def test_browsing_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def _rows_scanned(frame):
    """How many rows the scan under a collected frame gave to the rest of its plan."""
    plan = frame._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_any_page_of_a_stored_listing_reads_about_a_page(spark, small, scratch):
    network.store_researcher_directory(spark, small, f"{scratch}/directory")
    for page in (1, 2, 99):
        assert_same(rows_of(stored_page(spark, f"{scratch}/directory", page).withColumn("rank", F.col("rank").cast("int"))),
                    rows_of(network.researcher_directory_page(spark, small, page)))
    store_listing(spark.range(2_000_000).select((F.col("id") * 7 % 2_000_000).alias("id")), [F.col("id")], f"{scratch}/ids")
    rows = stored_page(spark, f"{scratch}/ids", 100_000)
    assert [r.id for r in rows.collect()] == list(range(999_990, 1_000_000))
    assert _rows_scanned(rows) <= 50_000


def test_single_pages(spark, small):
    everything = network.listing_pages(spark, small)
    assert_same(rows_of(network.listing_pages(spark, small, page=2)), rows_of(everything.filter("page = 2")))
    pages = catalog.annotation_catalog_page(spark, small).collect()
    assert sorted(r["rank"] for r in pages) == list(range(1, len(pages) + 1)) and {r.total_items for r in pages} == {len(pages)}
    assert_same(rows_of(catalog.annotation_catalog_page(spark, small, page=3)), rows_of(catalog.annotation_catalog_page(spark, small).filter("page = 3")))


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_find_folders_and_files_by_address(spark, scratch, as_folder):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/made")
    if as_folder:
        spark.range(5).write.parquet(f"{scratch}/rows.parquet")
    else:
        part = next(f for f in os.listdir(f"{scratch}/made") if f.startswith("part-"))
        os.link(f"{scratch}/made/{part}", f"{scratch}/rows.parquet")
    stream = stream_table(spark, f"file://{scratch}", "rows", spark.range(1).schema)
    name = f"found_{as_folder}"
    stream.writeStream.format("memory").queryName(name).option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start().awaitTermination()
    assert spark.table(name).count() == 5


def test_line_break_in_a_gene_file(spark, scratch):
    with open(f"{scratch}/genes.csv", "w") as f:
        f.write(",".join(GENE_COLUMNS) + '\nG1,type,"two\nlines",n,H\nG2,type,one,n,H\n')
    assert {r.gene_name for r in read_delimited(spark, f"{scratch}/genes.csv", GENE_COLUMNS).collect()} == {"two\nlines", "one"}


def test_checks_of_empty_tables(spark, scratch, small):
    for name in ("posts", "messages", "researchers"):
        read_table(spark, small, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for check in (maintenance.validate_posts, maintenance.validate_messages, maintenance.validate_profiles):
        assert check(spark, scratch).count() == 0


def test_a_reload_replaces_the_catalog_whatever_its_time(spark, scratch):
    genes = spark.createDataFrame([(f"G{i}", "t", None, None, None) for i in range(5)], ", ".join(f"{c} string" for c in GENE_COLUMNS))
    notes = spark.createDataFrame([("G1", *[None] * 5)], ", ".join(f"{c} string" for c in ANNOTATION_COLUMNS))
    for count, time in ((5, T0), (2, T0), (3, T0 - dt.timedelta(days=1))):
        loaded = dict(map(tuple, catalog.load_catalog_into(spark, genes.limit(count), notes, scratch, time).collect()))
        assert loaded["gene"] == count == catalog.current_catalog(spark, scratch)[0].count()


def test_only_whole_json_values_are_decoded(spark):
    texts = ["12", "12 34", '{"task_id": "a", "progress": 3}', '{"task_id": "a"} junk', "12] x", "12} x", "12,3", "", None]
    got = [tuple(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decode_payload(F.col("t"))).collect()]
    assert got == [(12, None, None), (None, None, None), (None, "a", 3), *[(None, None, None)] * 6]


def test_null_bodies(spark):
    posts = spark.createDataFrame([(1, "a b c d", "en"), (2, None, "en"), (3, "ich du", "de")], "id long, body string, language string")
    assert search.collection_stats(posts).first().avg_len == 2.0
    assert language.predict_language(language.fit_language_model(posts), posts).count() == 3


def test_times_are_utc_when_summer_time_ends(spark):
    moments = [dt.datetime(2024, 10, 27, h, 30, tzinfo=dt.timezone.utc) for h in (0, 1, 2)]
    frame = spark.createDataFrame([(m,) for m in moments], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r[0] for r in frame.select(iso_utc(F.col("t"))).collect()] == [f"2024-10-27T0{h}:30:00+00:00" for h in (0, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_busy_inbox_is_counted_in_parts(spark):
    messages = spark.range(5000).select("id", F.lit(7).cast("long").alias("recipient_id"), F.timestamp_seconds(F.col("id")).alias("timestamp"))
    people = spark.createDataFrame([(7, dt.datetime.fromtimestamp(999, dt.timezone.utc)), (8, None)], "id long, last_message_read_time timestamp")
    assert sorted(map(tuple, messaging.unread_counts(people, messages).collect())) == [(7, 4000), (8, 0)]
