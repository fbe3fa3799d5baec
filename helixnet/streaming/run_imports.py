"""Import run result folders as they appear."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from helixnet.operators.runs import folders_after, result_rows_as_stored
from helixnet.plans.runs import store_run_folders
from helixnet.session import cut_lineage, glob_paths
from helixnet.sources import run_store
from helixnet.sources.tables import RESULT_COLUMNS
from helixnet.streaming.common import run_until_caught_up, stream_table

FILE_SCHEMA = StructType([StructField("file_path", StringType()), StructField("row_index", LongType())] + [
    StructField(c, StringType()) for c in ("gene_stable_id", "gene_type", "gene_name", "hgnc_name", "hgnc_id",
                                           "hgnc_id_exists", "panther_id", "tigrfam_id", "wikigene_name",
                                           "gene_description", "pid_suffix")])


START_SCHEMA = "latest timestamp, max_id long"


def _start(spark: SparkSession, store: str) -> Row:
    """The latest run time and the largest run id when the stream first started, which its own imports don't change."""
    def written() -> list[str]:
        return sorted(glob_paths(spark, f"{store}/import_start/*/_SUCCESS"))

    if not written():
        stored = run_store.read_runs(spark, store).agg(F.max("timestamp").alias("latest"), F.coalesce(F.max("id"), F.lit(0)).alias("max_id"))
        stored.write.parquet(f"{store}/import_start/{uuid.uuid4().hex}")
    return spark.read.schema(START_SCHEMA).parquet(written()[0].rsplit("/", 1)[0]).first()


def run_import_stream(spark: SparkSession, source_root: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Import result folders newer than the latest run that was stored before the stream began, one run per folder.

    A folder's rows may arrive over several micro-batches. The first of them register its run, and
    later ones join it. Rows that are stored already, from a replay or a batch that broke off, are passed over.
    """
    start = _start(spark, store)
    files = stream_table(spark, source_root, "run_result_files", FILE_SCHEMA, max_files_per_trigger)

    def import_batch(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(folders_after(batch, start.latest).dropDuplicates(["folder", "row_index"]))
        runs = run_store.read_runs(spark, store).filter((F.col("id") > start.max_id) & F.col("results_attempt").isNotNull()) \
            .select(F.col("output_dir").alias("folder"), F.col("id").alias("run_id"), F.col("results_attempt").alias("attempt"))
        runs = cut_lineage(runs.join(rows.select("folder").distinct(), "folder", "left_semi"))
        stored = run_store.visible_results(spark, store).select("run_id", "row_index")
        more = rows.join(runs, "folder").join(stored, ["run_id", "row_index"], "left_anti") \
            .select("run_id", "folder", "run_time", "row_index", *RESULT_COLUMNS, "attempt")
        run_store.write_results(result_rows_as_stored(cut_lineage(more)), store, F.col("attempt"))
        store_run_folders(spark, store, rows.join(runs, "folder", "left_anti"))

    run_until_caught_up(files, f"{checkpoint}/unused", checkpoint, "append", import_batch)


def imported_rows(spark: SparkSession, store: str) -> DataFrame:
    """Result rows of the runs that the stream imported."""
    return run_store.visible_results(spark, store).filter(F.col("run_id") > _start(spark, store).max_id)
