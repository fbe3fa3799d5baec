"""Stored ETL runs and the result files found in run folders."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.functions.missing import missing_to_empty, missing_to_null
from helixnet.functions.times import display_time, folder_of, iso_utc, parse_run_time, run_label
from helixnet.operators.ordering import previous_in_order
from helixnet.operators.paging import page_per_key
from helixnet.sources.tables import RESULT_COLUMNS


def months_before(t: dt.datetime, months: int) -> dt.datetime:
    """Calendar months back, time of day kept, day clamped to the month's end."""
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    day = min(t.day, calendar.monthrange(year, month + 1)[1])
    return t.replace(year=year, month=month + 1, day=day)


def file_folders(files: DataFrame) -> DataFrame:
    """Result rows with ``folder`` (the file path without its last component) and its ``run_time``."""
    return files.withColumn("folder", folder_of(F.col("file_path"))) \
        .withColumn("run_time", parse_run_time(F.col("folder")))


def folders_after(files: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """The rows of folders with a time strictly after ``latest``, or of all folders with a time if it is None."""
    timed = file_folders(files).filter(F.col("run_time").isNotNull())
    return timed if latest is None else timed.filter(F.col("run_time") > F.lit(latest).cast("timestamp"))


def run_folder_times(runs: DataFrame, files: DataFrame) -> DataFrame:
    folders = runs.select(F.col("output_dir").alias("folder")).unionByName(
        files.select(folder_of(F.col("file_path")).alias("folder"))).distinct()
    return folders.select("folder", parse_run_time(F.col("folder")).alias("run_time"))


def latest_run(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(1) \
        .select("id", "output_dir", "timestamp")


def run_time_labels(runs: DataFrame) -> DataFrame:
    ts = F.col("timestamp")
    return runs.select("id", F.when(ts.isNotNull(), run_label(ts)).alias("label"),
                       F.when(ts.isNotNull(), display_time(ts)).alias("display"),
                       iso_utc(ts, "+00:00").alias("iso"), iso_utc(ts, "Z").alias("iso_z"))


def runs_with_owners(runs: DataFrame, researchers: DataFrame) -> DataFrame:
    owners = researchers.select(F.col("id").alias("researcher_id"), "researcher_name")
    return runs.select("id", "researcher_id").join(owners, "researcher_id", "left") \
        .select("id", "researcher_id", "researcher_name")


def researcher_runs_first_page(runs: DataFrame, size: int = 10) -> DataFrame:
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]
    return page_per_key(runs, "researcher_id", order, 1, size) \
        .select("researcher_id", F.col("rank").cast("int"), F.col("id").alias("run_id"))


def followed_run_activity(follows: DataFrame, runs: DataFrame, as_of: dt.datetime, months: int = 3) -> DataFrame:
    """Per follow edge, the followed researcher's runs since ``as_of`` minus ``months`` calendar months.

    Runs are aggregated per researcher first (names deduplicated per researcher before the
    set is built), so the edge join attaches one small row per followed researcher. Each
    viewer's rows come with the largest run count first.
    """
    cutoff = months_before(as_of, months)
    recent = runs.filter(F.col("timestamp") >= F.lit(cutoff).cast("timestamp"))
    counts = recent.groupBy(F.col("researcher_id").alias("followed_id")).agg(F.count(F.lit(1)).alias("run_count"))
    names = (recent.select(F.col("researcher_id").alias("followed_id"), "pipeline_name").distinct()
             .groupBy("followed_id").agg(F.sort_array(F.collect_list("pipeline_name")).alias("pipeline_names")))
    per_researcher = counts.join(names, "followed_id")
    edges = follows.select(F.col("follower_id").alias("viewer_id"), "followed_id").dropDuplicates()
    return edges.join(per_researcher, "followed_id").select("viewer_id", "followed_id", "run_count", "pipeline_names") \
        .orderBy("viewer_id", F.desc("run_count"), "followed_id")


def run_history_summary(runs: DataFrame) -> DataFrame:
    return runs.groupBy("researcher_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.max("timestamp").alias("last_run"))


def run_result_type_counts(files: DataFrame) -> DataFrame:
    typed = files.select("file_path", missing_to_null(F.col("gene_type")).alias("gene_type"))
    return typed.filter(F.col("gene_type").isNotNull()).groupBy("file_path", "gene_type") \
        .agg(F.count(F.lit(1)).alias("rows"))


def run_results_first_page(files: DataFrame, size: int = 50) -> DataFrame:
    order = [F.col("gene_stable_id").asc(), F.col("row_index").asc()]
    return page_per_key(files.select("file_path", "row_index", "gene_stable_id"), "file_path", order, 1, size) \
        .select("file_path", F.col("rank").cast("int"), "row_index", "gene_stable_id")


def run_to_run_changes(files: DataFrame) -> DataFrame:
    """Genes added and removed between consecutive timed folders (ordered by time, then folder).

    Folders are linked to their predecessor through distributed global positions; the gene
    sets are compared with anti joins on (folder, gene), never by collecting a folder.
    """
    timed = file_folders(files).filter(F.col("run_time").isNotNull())
    genes = timed.select("folder", "gene_stable_id").distinct()
    folders = timed.select("folder", "run_time").distinct()
    links = previous_in_order(folders, "folder", ["run_time", "folder"], "previous_folder")
    current = genes.join(links, "folder")
    prev_genes = genes.select(F.col("folder").alias("previous_folder"), "gene_stable_id")
    added = current.join(prev_genes, ["previous_folder", "gene_stable_id"], "left_anti") \
        .select("folder", "previous_folder", "gene_stable_id", F.lit("added").alias("change"))
    before = prev_genes.join(links, "previous_folder")
    removed = before.join(genes, ["folder", "gene_stable_id"], "left_anti") \
        .select("folder", "previous_folder", "gene_stable_id", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def result_rows_as_stored(df: DataFrame) -> DataFrame:
    """The ten stored result columns, with NULL or any missing-value token made ''."""
    return df.select(*[c for c in df.columns if c not in RESULT_COLUMNS and c != "hgnc_id_exists"],
                     *[missing_to_empty(F.col(c).cast("string")).alias(c) for c in RESULT_COLUMNS])


def annotation_history(runs: DataFrame, results: DataFrame) -> DataFrame:
    """One row per gene and annotation found in finished runs: how many, the first and last, and whether it is current.

    Runs are ordered by time (unknown times first), then id. An annotation is current when the last
    run that holds any row of its gene holds it.
    """
    parts = ("panther_id", "tigrfam_id", "wikigene_name", "gene_description")
    finished = runs.filter(F.col("status").isin("complete", "completed")).select(F.col("id").alias("run_id"), F.struct("timestamp", "id").alias("run"))
    held = results.select("run_id", "gene_stable_id", *[F.coalesce(c, F.lit("")).alias(c) for c in parts]).distinct().join(finished, "run_id")
    history = held.groupBy("gene_stable_id", *parts).agg(F.count(F.lit(1)).alias("runs"), F.min("run").alias("first"), F.max("run").alias("last"))
    latest = history.groupBy("gene_stable_id").agg(F.max("last").alias("latest"))
    return history.join(latest, "gene_stable_id").select(
        "gene_stable_id", *parts, "runs", F.col("first.id").alias("first_run_id"), F.col("last.id").alias("last_run_id"),
        (F.col("last.id") == F.col("latest.id")).alias("current"))
