"""Stream sources and the per-batch sink shared by the stream jobs.

Every job writes each micro-batch's emitted rows to ``<sink>/batch_id=<n>/attempt=<id>/``;
an attempt counts once its commit marker exists, and a replayed batch that already
committed writes nothing, so output is exactly once and nothing is ever deleted. Readers
fold the committed batches into the current state. Progress and state live in the query's
checkpoint folder, so a restarted query resumes without losing or recounting rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from helixnet.session import glob_paths, is_folder
from helixnet.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to table ``name`` under ``root`` as a stream.

    A table stored as a folder of files is watched as that folder; a table stored as one
    file is watched through its parent folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(folder)


def committed_batches(spark: SparkSession, sink: str) -> dict[int, str]:
    """Batch id -> folder of its committed attempt (the first by name when a batch committed twice)."""
    chosen: dict[int, str] = {}
    for marker in sorted(glob_paths(spark, f"{sink}/batch_id=*/attempt=*/_SUCCESS")):
        folder = marker.rsplit("/", 1)[0]
        batch = int(folder.rsplit("/", 2)[-2].split("=", 1)[1])
        chosen.setdefault(batch, folder)
    return chosen


def write_batch_once(spark: SparkSession, df: DataFrame, sink: str, batch_id: int) -> None:
    """Write a micro-batch's rows unless that batch already committed.

    Each attempt writes its own folder, which becomes visible only with its commit marker,
    so a replayed batch neither duplicates rows nor removes anything.
    """
    if batch_id in committed_batches(spark, sink):
        return
    df.write.parquet(f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.sparkSession, batch, sink, batch_id)
    return write


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                available_now: bool = True, foreach=None) -> StreamingQuery:
    """Start ``stream`` writing each micro-batch under ``sink`` (or through ``foreach``)."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(foreach or batch_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update", foreach=None) -> None:
    """Process everything available now, then stop (a scheduled or restartable run)."""
    query = run_to_sink(stream, sink, checkpoint, output_mode, True, foreach)
    query.awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, on the executors' disks, which state with many entries per key needs."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def latest_snapshot(spark: SparkSession, sink: str) -> tuple[int, str] | None:
    """(up-to batch id, folder) of the newest committed compaction snapshot, or None."""
    best = None
    for marker in glob_paths(spark, f"{sink}/_snapshot/upto=*/attempt=*/_SUCCESS"):
        folder = marker.rsplit("/", 1)[0]
        upto = int(folder.rsplit("/", 2)[-2].split("=", 1)[1])
        if best is None or upto > best[0] or (upto == best[0] and folder < best[1]):
            best = (upto, folder)
    return best


def read_batches(spark: SparkSession, sink: str, schema: StructType, up_to: int | None = None,
                 after: int | None = None) -> DataFrame:
    """Rows of the newest snapshot plus every later committed batch, with ``batch_id``.

    ``up_to`` ignores batches (and snapshots) past it; ``after`` reads only batches after
    it, without any snapshot.
    """
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    snap = latest_snapshot(spark, sink) if after is None else None
    if snap is not None and up_to is not None and snap[0] > up_to:
        snap = None
    if after is None:
        after = snap[0] if snap else -1
    chosen = {b: f for b, f in committed_batches(spark, sink).items() if b > after and (up_to is None or b <= up_to)}
    parts = []
    if snap is not None:
        parts.append(spark.read.schema(full).parquet(snap[1]))
    if chosen:
        rows = (spark.read.schema(schema).parquet(*chosen.values())
                .withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)/", 1)
                            .cast("long")))
        parts.append(rows.select(*[f.name for f in full.fields]))
    if not parts:
        return spark.createDataFrame([], full)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact(spark: SparkSession, sink: str, schema: StructType, fold=None) -> int | None:
    """Fold every committed batch into a new snapshot; returns the batch id it covers.

    ``fold`` reduces rows (with ``batch_id``) to the state they describe, keeping the
    schema and a ``batch_id``; it must give the same state when applied again to its own
    output plus later batches. Without ``fold`` the snapshot keeps every row. Readers switch
    to the snapshot once it commits; older batch folders are left in place, unread.
    """
    batches = committed_batches(spark, sink)
    if not batches:
        return None
    upto = max(batches)
    snap = latest_snapshot(spark, sink)
    if snap is not None and snap[0] >= upto:
        return snap[0]
    rows = read_batches(spark, sink, schema, up_to=upto)
    folded = fold(rows) if fold else rows
    folded.write.parquet(f"{sink}/_snapshot/upto={upto}/attempt={uuid.uuid4().hex}")
    return upto
