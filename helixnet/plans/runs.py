"""Run history: folder times, listings, per-run comparisons, and the jobs that store runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.functions.missing import NA_TOKENS
from helixnet.functions.times import folder_of, parse_run_time, stamp_folder
from helixnet.operators import enrichment
from helixnet.operators import runs as ops
from helixnet.operators.ordering import global_positions
from helixnet.operators.paging import all_pages
from helixnet.plans.genes import FINAL_GENE_ANNOTATIONS_SQL, final_gene_annotations
from helixnet.session import cut_lineage, new_output_dir
from helixnet.sources import run_store
from helixnet.sources.tables import RESULT_COLUMNS, read_table

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2025, 6, 1, tzinfo=UTC)
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=UTC)

# ---------------------------------------------------------------- equivalent SQL

_FOLDER_TIME = """
CASE WHEN stamp SIMILAR TO '[0-9]{6}T[0-9]{6}' THEN try_strptime(
  (CASE WHEN CAST(substr(stamp, 5, 2) AS INT) >= 69 THEN '19' ELSE '20' END) || substr(stamp, 5, 2)
  || substr(stamp, 1, 4) || substr(stamp, 7), '%Y%m%dT%H%M%S') END"""
_STAMP_OF = """
split_part(CASE WHEN string_split(folder, '/')[-1] = 'results' THEN string_split(folder, '/')[-2]
                ELSE string_split(folder, '/')[-1] END, '_', 2)"""
RUN_FOLDER_TIMES_SQL = f"""
WITH f AS (SELECT output_dir AS folder FROM runs
           UNION SELECT CASE WHEN file_path LIKE '%/%' THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END
           FROM run_result_files),
s AS (SELECT folder, {_STAMP_OF} AS stamp FROM f)
SELECT folder, CAST({_FOLDER_TIME} AS TIMESTAMPTZ) AS run_time FROM s"""
LATEST_RUN_SQL = """
SELECT id, output_dir, timestamp FROM runs ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1"""
RUN_TIME_LABELS_SQL = """
SELECT id, strftime(timestamp, '%m%d%yT%H%M%S') AS label, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS display,
  strftime(timestamp, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(timestamp) % 1000000 <> 0
     THEN '.' || lpad(CAST(epoch_us(timestamp) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS iso,
  strftime(timestamp, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(timestamp) % 1000000 <> 0
     THEN '.' || lpad(CAST(epoch_us(timestamp) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS iso_z
FROM runs"""
RUNS_WITH_OWNERS_SQL = """
SELECT u.id, u.researcher_id, r.researcher_name FROM runs u LEFT JOIN researchers r ON r.id = u.researcher_id"""
RESEARCHER_RUNS_FIRST_PAGE_SQL = """
SELECT researcher_id, CAST(rank AS INTEGER) AS rank, id AS run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY researcher_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rank
  FROM runs) WHERE rank <= 10"""
FOLLOWED_RUN_ACTIVITY_SQL = """
WITH recent AS (SELECT * FROM runs WHERE timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
per AS (SELECT researcher_id, count(*) AS run_count, list_sort(list(DISTINCT pipeline_name)) AS pipeline_names
        FROM recent GROUP BY researcher_id)
SELECT f.follower_id AS viewer_id, f.followed_id, p.run_count, p.pipeline_names
FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f JOIN per p ON p.researcher_id = f.followed_id"""
RUN_HISTORY_SUMMARY_SQL = """
SELECT researcher_id, count(*) AS runs, count(*) FILTER (WHERE status = 'pending') AS pending,
       max(timestamp) AS last_run FROM runs GROUP BY researcher_id"""
RUN_RESULTS_FIRST_PAGE_SQL = """
SELECT file_path, CAST(rank AS INTEGER) AS rank, row_index, gene_stable_id FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY gene_stable_id, row_index) AS rank
  FROM run_result_files) WHERE rank <= 50"""

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_TIMED_FILES = f"""
f AS (SELECT *, CASE WHEN file_path LIKE '%/%' THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder
      FROM run_result_files),
s AS (SELECT *, {_STAMP_OF} AS stamp FROM f),
t AS (SELECT *, CAST({_FOLDER_TIME} AS TIMESTAMPTZ) AS run_time FROM s WHERE stamp IS NOT NULL)"""
RUN_RESULT_TYPE_COUNTS_SQL = f"""
SELECT file_path, gene_type, count(*) AS rows FROM run_result_files
WHERE gene_type IS NOT NULL AND gene_type NOT IN ({_NA_LIST}) GROUP BY file_path, gene_type"""
RUN_TO_RUN_CHANGES_SQL = f"""
WITH {_TIMED_FILES},
g AS (SELECT DISTINCT folder, gene_stable_id FROM t WHERE run_time IS NOT NULL),
o AS (SELECT folder, lag(folder) OVER (ORDER BY run_time, folder) AS previous_folder
      FROM (SELECT DISTINCT folder, run_time FROM t WHERE run_time IS NOT NULL))
SELECT o.folder, o.previous_folder, g.gene_stable_id, 'added' AS change
FROM o JOIN g ON g.folder = o.folder
WHERE o.previous_folder IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM g p WHERE p.folder = o.previous_folder AND p.gene_stable_id = g.gene_stable_id)
UNION ALL
SELECT o.folder, o.previous_folder, p.gene_stable_id, 'removed'
FROM o JOIN g p ON p.folder = o.previous_folder
WHERE NOT EXISTS (SELECT 1 FROM g c WHERE c.folder = o.folder AND c.gene_stable_id = p.gene_stable_id)"""
_STORED = ", ".join(f"CASE WHEN {c} IS NULL OR {c} IN ({_NA_LIST}) THEN '' ELSE {c} END AS {c}" for c in RESULT_COLUMNS)
IMPORT_NEW_RUNS_SQL = f"""
WITH {_TIMED_FILES},
latest AS (SELECT max(timestamp) AS l, coalesce(max(id), 0) AS m FROM runs),
new AS (SELECT t.* FROM t, latest WHERE t.run_time IS NOT NULL AND (latest.l IS NULL OR t.run_time > latest.l)),
ids AS (SELECT folder, (SELECT m FROM latest) + row_number() OVER (ORDER BY run_time, folder) AS run_id
        FROM (SELECT DISTINCT folder, run_time FROM new))
SELECT ids.run_id, new.folder, new.run_time, new.row_index, {_STORED} FROM new JOIN ids USING (folder)"""
RECORDED_RUN_SQL = FINAL_GENE_ANNOTATIONS_SQL.replace(
    "SELECT * FROM joined WHERE", "SELECT (SELECT coalesce(max(id), 0) + 1 FROM runs) AS run_id, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in RESULT_COLUMNS) + " FROM joined WHERE")


def _t(spark: SparkSession, tables_dir: str, *names: str):
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- queries


def run_folder_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, files = _t(spark, tables_dir, "runs", "run_result_files")
    return ops.run_folder_times(runs, files)


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    (runs,) = _t(spark, tables_dir, "runs")
    return ops.latest_run(runs)


def run_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    (runs,) = _t(spark, tables_dir, "runs")
    return ops.run_time_labels(runs)


def runs_with_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, researchers = _t(spark, tables_dir, "runs", "researchers")
    return ops.runs_with_owners(runs, researchers)


def researcher_runs_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    (runs,) = _t(spark, tables_dir, "runs")
    return ops.researcher_runs_first_page(runs)


def followed_run_activity(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    follows, runs = _t(spark, tables_dir, "follows", "runs")
    return ops.followed_run_activity(follows, runs, as_of)


def run_result_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (files,) = _t(spark, tables_dir, "run_result_files")
    return ops.run_result_type_counts(files)


def run_results_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    (files,) = _t(spark, tables_dir, "run_result_files")
    return ops.run_results_first_page(files)


def run_to_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (files,) = _t(spark, tables_dir, "run_result_files")
    return ops.run_to_run_changes(files)


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    (runs,) = _t(spark, tables_dir, "runs")
    return ops.run_history_summary(runs)


# ---------------------------------------------------------------- jobs that store runs


def import_run_folders(spark: SparkSession, store: str, files: DataFrame, researcher_id: int | None = None,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """Import every result folder stamped strictly after the store's latest run; returns the imported rows as stored."""
    latest = run_store.read_runs(spark, store).agg(F.max("timestamp")).first()[0]
    return store_run_folders(spark, store, ops.folders_after(files, latest), researcher_id, loaded_at)


def store_run_folders(spark: SparkSession, store: str, timed: DataFrame, researcher_id: int | None = None,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """Store result rows (with ``folder`` and ``run_time``) as one new run per folder.

    Run ids continue after the largest stored id, in (time, folder) order. Each folder's rows are
    written before its run record (type CLI, status complete, timestamp = folder time). Returns the
    rows as stored.
    """
    max_id = run_store.read_runs(spark, store).agg(F.max("id")).first()[0]
    folders = global_positions(timed.select("folder", "run_time").distinct(), ["run_time", "folder"])
    folders = folders.select("folder", "run_time", (F.col("pos") + F.lit((max_id or 0) + 1)).alias("run_id"))
    rows = ops.result_rows_as_stored(timed.join(folders.drop("run_time"), "folder")
                                      .select("run_id", "folder", "run_time", "row_index", *RESULT_COLUMNS))
    attempt = run_store.new_attempt()
    run_store.write_results(rows, store, attempt)
    loaded = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    run_store.register_runs(folders.select(
        F.col("run_id").alias("id"), F.element_at(F.split("folder", "/"), -1).alias("pipeline_name"),
        F.lit("CLI").alias("pipeline_type"), F.lit(researcher_id).cast("bigint").alias("researcher_id"),
        F.col("run_time").alias("timestamp"), F.col("folder").alias("output_dir"), loaded.alias("loaded_at"),
        F.lit("complete").alias("status"), F.lit(attempt).alias("results_attempt")), store)
    new_ids = folders.select("run_id")
    return run_store.visible_results(spark, store).join(new_ids, "run_id", "left_semi").select(
        "run_id", "folder", "run_time", "row_index", *RESULT_COLUMNS)


def read_result_files(spark: SparkSession, paths) -> DataFrame:
    """Rows of final-results CSV files as result-file rows: file_path, row_index and the report columns.

    Every file is read by its own header, so files may order or leave out columns differently. The
    unnamed first column is the row index when present; otherwise rows are numbered in file order.
    Every value is read as text.
    """
    # Only header lines name this column, so they bound how many columns any file has.
    headers = spark.read.text(paths).filter(F.col("value").contains("gene_stable_id"))
    width = headers.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    raw = spark.read.schema(", ".join(f"c{i} string" for i in range(width))).option("escape", '"').option("multiLine", True).csv(paths)
    # A file with line breaks in its values is read by one task, so its rows have adjacent numbers.
    rows = cut_lineage(raw.select(F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("_at"),
                                  F.array(*[F.coalesce(c, F.lit("")) for c in raw.columns]).alias("_values")))
    header = rows.groupBy("file_path").agg(F.min("_at").alias("_top"), F.min_by("_values", "_at").alias("_names"))

    def value(name: str) -> Column:
        return F.get("_values", F.array_position("_names", F.lit(name)).cast("int") - 1)

    number = F.when(F.get("_names", F.lit(0)) == "", F.get("_values", F.lit(0)).try_cast("bigint")).otherwise(F.col("_at") - F.col("_top") - 1)
    return rows.join(header, "file_path").filter("_at > _top").select("file_path", number.alias("row_index"), *[value(c).alias(c) for c in RESULT_COLUMNS])


def load_files_as_runs(spark: SparkSession, store: str, files: DataFrame, researcher_id: int | None = None, after_id: int = 0) -> DataFrame:
    """Register one run per result file, however old, unless its output folder is stored already; report on every file.

    Of several files of one folder the first by path is loaded. Run ids continue after the largest
    stored one and ``after_id``. Rows are written before the run records, and since these name the
    output folders, loading the same files again loads nothing.
    """
    runs = run_store.read_runs(spark, store)
    start = max(runs.agg(F.max("id")).first()[0] or 0, after_id) + 1
    folder = folder_of(F.col("file_path"))
    found = files.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")).select(
        "*", F.regexp_replace(folder, "(^|/)results$", "").alias("output_dir"), parse_run_time(folder).alias("run_time"))
    stored = runs.select(F.regexp_replace("output_dir", "/results$", "").alias("output_dir")).distinct()
    chosen = found.join(stored, "output_dir", "left_anti").groupBy("output_dir").agg(F.min("file_path").alias("file_path"))
    ids = global_positions(chosen.select("file_path"), ["file_path"]).select("file_path", (F.col("pos") + start).alias("run_id"))
    report = cut_lineage(found.join(ids, "file_path", "left").select(
        "file_path", "output_dir", "run_time", F.col("run_id").isNotNull().alias("loaded"), "rows", "run_id"))
    loaded = report.filter("loaded")
    rows = files.join(loaded.select("file_path", "run_id", folder.alias("folder"), "run_time"), "file_path") \
        .select("run_id", "folder", "run_time", "row_index", *RESULT_COLUMNS)
    attempt = run_store.new_attempt()
    run_store.write_results(ops.result_rows_as_stored(rows), store, attempt)
    run_store.register_runs(loaded.select(
        F.col("run_id").alias("id"), F.element_at(F.split("output_dir", "/"), -1).alias("pipeline_name"), F.lit("UI").alias("pipeline_type"),
        F.lit(researcher_id).alias("researcher_id"), F.col("run_time").alias("timestamp"), "output_dir", F.current_timestamp().alias("loaded_at"),
        F.lit("complete").alias("status"), F.lit(attempt).alias("results_attempt")), store)
    return report


def load_run_results(spark: SparkSession, store: str, paths, researcher_id: int | None = None) -> DataFrame:
    """Load the given final-results CSV files into the run history; one row per file says what became of it."""
    return load_files_as_runs(spark, store, read_result_files(spark, paths), researcher_id)


LOAD_RESULT_FILES_SQL = f"""
WITH f AS (SELECT file_path, count(*) AS rows, CASE WHEN file_path LIKE '%/%' THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder
           FROM run_result_files GROUP BY file_path),
s AS (SELECT *, {_STAMP_OF} AS stamp, regexp_replace(folder, '(^|/)results$', '') AS output_dir FROM f),
d AS (SELECT *, CAST({_FOLDER_TIME} AS TIMESTAMPTZ) AS run_time, file_path = min(file_path) OVER (PARTITION BY output_dir)
                AND output_dir NOT IN (SELECT regexp_replace(output_dir, '/results$', '') FROM runs) AS loaded FROM s)
SELECT file_path, output_dir, run_time, loaded, rows, CASE WHEN loaded THEN row_number() OVER (PARTITION BY loaded ORDER BY file_path)
       + greatest((SELECT coalesce(max(id), 0) FROM runs), (SELECT coalesce(max(run_id), 0) FROM run_results)) END AS run_id FROM d"""


def load_result_files(spark: SparkSession, tables_dir: str, researcher_id: int = 1) -> DataFrame:
    """Load every result file into a fresh run store seeded with the stored runs."""
    runs, results, files = _t(spark, tables_dir, "runs", "run_results", "run_result_files")
    store = new_output_dir(spark, "run_store")
    run_store.seed_runs(store, runs)
    return load_files_as_runs(spark, store, files, researcher_id, results.agg(F.max("run_id")).first()[0] or 0)


def import_new_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a fresh run store with the stored runs, then import every newer result folder."""
    runs, files = _t(spark, tables_dir, "runs", "run_result_files")
    store = new_output_dir(spark, "run_store")
    run_store.seed_runs(store, runs)
    return import_run_folders(spark, store, files)


def record_run(spark: SparkSession, store: str, final_rows: DataFrame, run_time: dt.datetime,
               researcher_id: int, pipeline_name: str) -> DataFrame:
    """Store ``final_rows`` under a new run id, then register the run; return the stored rows."""
    max_id = run_store.read_runs(spark, store).agg(F.max("id")).first()[0]
    run_id = (max_id or 0) + 1
    # Missing values are NULL by now; text that looks like a missing-value marker is real.
    rows = final_rows.select(F.lit(run_id).cast("bigint").alias("run_id"), *[F.coalesce(c, F.lit("")).alias(c) for c in RESULT_COLUMNS])
    attempt = run_store.new_attempt()
    run_store.write_results(rows, store, attempt)
    t = F.lit(run_time).cast("timestamp")
    record = spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("id"), F.lit(pipeline_name).alias("pipeline_name"),
        F.lit("UI").alias("pipeline_type"), F.lit(researcher_id).cast("bigint").alias("researcher_id"),
        F.date_trunc("second", t).alias("timestamp"), stamp_folder("runs/output_", t).alias("output_dir"),
        t.alias("loaded_at"), F.lit("complete").alias("status"), F.lit(attempt).alias("results_attempt"))
    run_store.register_runs(record, store)
    return run_store.visible_results(spark, store).filter(F.col("run_id") == run_id).select("run_id", *RESULT_COLUMNS)


def recorded_run(spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                 researcher_id: int = 1, pipeline_name: str = "gene_annotation") -> DataFrame:
    """Run the gene ETL as a recorded run in a fresh store seeded with the stored runs."""
    (runs,) = _t(spark, tables_dir, "runs")
    store = new_output_dir(spark, "run_store")
    run_store.seed_runs(store, runs)
    return record_run(spark, store, final_gene_annotations(spark, tables_dir), run_time, researcher_id, pipeline_name)


# ---------------------------------------------------------------- browsing stored results


_RESULT_LIST = ", ".join(RESULT_COLUMNS)
RUN_RESULTS_PAGE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY gene_stable_id, id) AS rank,
                  count(*) OVER (PARTITION BY run_id) AS total_items
           FROM run_results WHERE run_id IN (SELECT id FROM runs)),
p AS (SELECT *, CAST(ceil(rank / 50.0) AS INTEGER) AS page, CAST(ceil(total_items / 50.0) AS BIGINT) AS total_pages FROM r)
SELECT run_id, page, CAST(rank AS INTEGER), id, {_RESULT_LIST}, total_items, total_pages, page < total_pages, page > 1 FROM p"""
GENE_ANNOTATION_HISTORY_SQL = """
WITH o AS (SELECT id, row_number() OVER (ORDER BY timestamp NULLS FIRST, id) AS n FROM runs WHERE status IN ('complete', 'completed')),
h AS (SELECT DISTINCT gene_stable_id AS g, coalesce(panther_id, '') AS p, coalesce(tigrfam_id, '') AS t,
             coalesce(wikigene_name, '') AS w, coalesce(gene_description, '') AS d, n, o.id AS run
      FROM run_results JOIN o ON o.id = run_id),
a AS (SELECT g, p, t, w, d, count(*) AS runs, arg_min(run, n) AS first_run, arg_max(run, n) AS last_run, max(n) AS n FROM h GROUP BY ALL),
l AS (SELECT g, max(n) AS n FROM h GROUP BY g)
SELECT g, p, t, w, d, runs, first_run, last_run, a.n = l.n FROM a JOIN l USING (g)"""


def run_results_page(spark: SparkSession, tables_dir: str, run_id: int | None = None, page: int | None = None, size: int = 50) -> DataFrame:
    """The stored results of every run (or of ``run_id``) in pages by gene stable id, with paging totals."""
    runs, results = _t(spark, tables_dir, "runs", "run_results")
    results = results if run_id is None else results.filter(F.col("run_id") == run_id)
    stored = results.join(runs.select(F.col("id").alias("run_id")), "run_id", "left_semi").select("run_id", "id", *RESULT_COLUMNS)
    paged = all_pages(stored, "run_id", [F.col("gene_stable_id"), F.col("id")], size, page)
    return paged.select("run_id", "page", "rank", "id", *RESULT_COLUMNS, "total_items", "total_pages",
                        (F.col("page") < F.col("total_pages")).alias("has_next"), (F.col("page") > 1).alias("has_prev"))


def gene_annotation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each annotation of each gene first and last appeared in a finished run, and whether it is still current."""
    runs, results = _t(spark, tables_dir, "runs", "run_results")
    return ops.annotation_history(runs, results)


def run_family_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The protein families over-represented among the genes of each finished run."""
    return enrichment.family_enrichment(*_t(spark, tables_dir, "runs", "run_results"))
