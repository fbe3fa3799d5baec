"""Unread message counts kept current as messages and inbox reads stream in."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from helixnet.operators.messaging import NEVER_READ
from helixnet.streaming.common import compact, read_batches, run_until_caught_up, state_on_disk, stream_table
from helixnet.streaming.follows import ACTIVITY_SCHEMA

MESSAGE_SCHEMA = StructType([
    StructField("id", LongType()), StructField("sender_id", LongType()), StructField("recipient_id", LongType()),
    StructField("body", StringType()), StructField("timestamp", TimestampType()),
])
COUNT_SCHEMA = StructType([StructField("id", LongType()), StructField("unread", LongType())])
FLOOR_MICROS = int((NEVER_READ.timestamp()) * 1_000_000)

# The processor below runs in Python workers; ship this module's code with the task so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnreadMessages(StatefulProcessor):
    """Per researcher: when they last read their inbox, how many messages are newer, and an entry for each of these.

    A new message touches its own entry only, however many are unread; it counts once, however
    often it arrives. A read removes the entries up to its time, so a message at or before it is read
    whenever it arrives. A read older than the last one changes nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.summary = handle.getValueState("summary", "read long, unread long")
        self.times = handle.getMapState("times", "id long", "t long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, unread = self.summary.get() if self.summary.exists() else (FLOOR_MICROS, 0)
        read, messages = last, {}
        for frame in rows:
            reads = pd.concat([frame["stored_read"], frame.loc[frame["kind"] == "r", "t"]]).dropna()
            read = max(read, int(reads.max())) if len(reads) else read
            sent = frame[frame["kind"] == "m"]
            messages.update(zip(sent["id"].astype(int), sent["t"].astype(int)))
        if read > last and unread:
            for (message,) in [k for k, (t,) in self.times.iterator() if t <= read]:
                self.times.removeKey((message,))
                unread -= 1
        for message, t in messages.items():
            if t > read and not self.times.containsKey((message,)):
                self.times.updateValue((message,), (t,))
                unread += 1
        self.summary.update((read, unread))
        yield pd.DataFrame({"id": [int(key[0])], "unread": [unread]})

    def close(self) -> None:
        pass


def run_unread_stream(spark: SparkSession, source_root: str, researchers: DataFrame, out_dir: str) -> None:
    """Messages and inbox reads, joined to the static researchers table, kept per recipient."""
    messages = stream_table(spark, source_root, "messages", MESSAGE_SCHEMA).select(
        F.col("recipient_id").alias("rid"), F.lit("m").alias("kind"), "id", F.unix_micros("timestamp").alias("t"))
    reads = stream_table(spark, source_root, "activity_events", ACTIVITY_SCHEMA).filter(F.col("kind") == "inbox_read") \
        .select(F.col("researcher_id").alias("rid"), F.lit("r").alias("kind"), "id", F.unix_micros("ts").alias("t"))
    stored = researchers.select(F.col("id").alias("rid"), F.unix_micros("last_message_read_time").alias("stored_read"))
    events = messages.unionByName(reads).join(stored, "rid")
    counts = events.groupBy("rid").transformWithStateInPandas(UnreadMessages(), COUNT_SCHEMA, "Update", "None")
    with state_on_disk(spark):
        run_until_caught_up(counts, f"{out_dir}/changes", f"{out_dir}/_checkpoint")


def current_unread(spark: SparkSession, out_dir: str, researchers: DataFrame) -> DataFrame:
    latest = read_batches(spark, f"{out_dir}/changes", COUNT_SCHEMA).groupBy("id").agg(
        F.max_by("unread", "batch_id").alias("unread"))
    return researchers.select("id").join(latest, "id", "left").select(
        "id", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"))


def compact_unread(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the emitted counts into the latest count per researcher."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.max_by("unread", "batch_id").alias("unread"), F.max("batch_id").alias("batch_id"))
    return compact(spark, f"{out_dir}/changes", COUNT_SCHEMA, fold)
