"""Messages: inboxes, unread counts and the unread-count notification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixnet.functions.payloads import count_payload
from helixnet.functions.rules import is_blank, too_long
from helixnet.functions.times import epoch_seconds
from helixnet.operators.ordering import global_positions
from helixnet.operators.paging import page_per_key
from helixnet.operators.quality import BODY_LIMIT
from helixnet.session import cut_lineage

# A researcher who never opened the inbox has read everything before this instant.
NEVER_READ = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
UNREAD_NAME = "unread_message_count"
SHARES = 16


def read_floor():
    return F.lit(NEVER_READ).cast("timestamp")


def inbox_first_page(messages: DataFrame, size: int = 10) -> DataFrame:
    ranked = page_per_key(messages, "recipient_id", [F.col("timestamp").desc(), F.col("id").desc()], 1, size)
    return ranked.select("recipient_id", F.col("rank").cast("int"), F.col("id").alias("message_id"), "sender_id")


def unread_per_recipient(messages: DataFrame, read_times: DataFrame) -> DataFrame:
    """(id, unread, newest) for recipients in ``read_times`` (id, read_time) with any message.

    Each recipient's messages are dealt into ``SHARES`` parts that are joined and counted apart,
    so a recipient with very many messages occupies several tasks; the parts are then added up.
    """
    m = messages.select(F.col("recipient_id").alias("id"), "timestamp", F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("_share"))
    reads = read_times.select("id", F.coalesce("read_time", read_floor()).alias("_read"),
                              F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SHARES - 1).cast("bigint"))).alias("_share"))
    parts = m.join(reads, ["id", "_share"]).groupBy("id", "_share").agg(
        F.count_if(F.col("timestamp") > F.col("_read")).alias("unread"), F.max("timestamp").alias("newest"))
    return parts.groupBy("id").agg(F.sum("unread").alias("unread"), F.max("newest").alias("newest"))


def unread_counts(researchers: DataFrame, messages: DataFrame) -> DataFrame:
    reads = researchers.select("id", F.col("last_message_read_time").alias("read_time"))
    counts = unread_per_recipient(messages, reads)
    return researchers.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"))


def unread_count_notifications(researchers: DataFrame, messages: DataFrame) -> DataFrame:
    """The notification each recipient's newest message leaves behind, carrying the unread count."""
    reads = researchers.select("id", F.col("last_message_read_time").alias("read_time"))
    counts = unread_per_recipient(messages, reads)
    return counts.select(F.col("id").alias("researcher_id"), F.lit(UNREAD_NAME).alias("name"),
                         count_payload(F.col("unread")).alias("payload_json"),
                         epoch_seconds(F.col("newest")).alias("timestamp"))


def messages_with_parties(messages: DataFrame, researchers: DataFrame) -> DataFrame:
    senders = researchers.select(F.col("id").alias("sender_id"), F.col("researcher_name").alias("sender_name"))
    recipients = researchers.select(F.col("id").alias("recipient_id"),
                                    F.col("researcher_name").alias("recipient_name"))
    return (messages.select("id", "sender_id", "recipient_id")
            .join(senders, "sender_id", "left").join(recipients, "recipient_id", "left")
            .select("id", "sender_id", "sender_name", "recipient_id", "recipient_name"))


def screen_new_messages(messages: DataFrame, researchers: DataFrame, new: DataFrame) -> DataFrame:
    """New messages (id, sender_id, recipient_id, body, timestamp) with ``refusal`` (NULL when accepted).

    Refused: blank or overlong body, unknown sender or recipient, or an id already stored or
    used by an earlier accepted message in the batch (earliest timestamp, then position by id).
    """
    known = researchers.select("id")
    stored = messages.select("id", F.lit(True).alias("_stored"))
    m = (new.join(known.select(F.col("id").alias("sender_id"), F.lit(True).alias("_s")), "sender_id", "left")
         .join(known.select(F.col("id").alias("recipient_id"), F.lit(True).alias("_r")), "recipient_id", "left")
         .join(stored, "id", "left"))
    base = (F.when(is_blank(F.col("body")), F.lit("blank_body"))
            .when(too_long(F.col("body"), BODY_LIMIT), F.lit("body_too_long"))
            .when(F.col("_s").isNull(), F.lit("unknown_sender"))
            .when(F.col("_r").isNull(), F.lit("unknown_recipient"))
            .when(F.col("_stored").isNotNull(), F.lit("duplicate_id")))
    w = Window.partitionBy("id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_base", base)
    earlier = F.count_if(F.col("_base").isNull()).over(w)
    return m.select("id", "sender_id", "recipient_id", "body", "timestamp",
                    F.coalesce("_base", F.when(earlier > 0, F.lit("duplicate_id"))).alias("refusal"))


def append_messages(messages: DataFrame, screened: DataFrame) -> DataFrame:
    """The messages table plus the accepted new messages."""
    cols = ["id", "sender_id", "recipient_id", "body", "timestamp"]
    return messages.select(*cols).unionByName(screened.filter(F.col("refusal").isNull()).select(*cols))


def running_unread(screened: DataFrame, researchers: DataFrame) -> DataFrame:
    """Requests with ``sent`` and ``unread``: how many unread messages the recipient has right after this one.

    Messages count in order of (timestamp, id), so a message's number among its recipient's unread ones is
    its place in one sorted sequence of all of them, less the place of the recipient's first: a recipient
    with very many messages is spread over many tasks.
    """
    order = ["recipient_id", "timestamp", "id"]
    sent = F.col("refusal").isNull()
    reads = researchers.select(F.col("id").alias("recipient_id"), F.coalesce("last_message_read_time", read_floor()).alias("_read"))
    counted = global_positions(screened.filter(sent).join(reads, "recipient_id").filter(F.col("timestamp") > F.col("_read")).select(*order), order)
    # Stored, so that the join can split a busy inbox.
    first = cut_lineage(counted.groupBy("recipient_id").agg(F.min("pos").alias("_first")))
    numbers = counted.join(first, "recipient_id").select("id", (F.col("pos") - F.col("_first") + 1).alias("_number"))
    return screened.join(numbers, "id", "left").select(
        "id", "recipient_id", "timestamp", sent.alias("sent"), F.when(sent, F.coalesce("_number", F.lit(0))).cast("bigint").alias("unread"))


def last_unread_notifications(handled: DataFrame) -> DataFrame:
    """The unread-count notification that each recipient's last sent message leaves behind."""
    last = handled.filter("sent").groupBy("recipient_id").agg(F.max(F.struct("timestamp", "id", "unread")).alias("_last"))
    return last.select(F.col("recipient_id").alias("researcher_id"), F.lit(UNREAD_NAME).alias("name"),
                       count_payload(F.col("_last.unread")).alias("payload_json"), epoch_seconds(F.col("_last.timestamp")).alias("timestamp"))


def refreshed_unread_notifications(researchers: DataFrame, messages: DataFrame, screened: DataFrame) -> DataFrame:
    """After appending messages: the unread-count notification of every recipient of an accepted one."""
    recipients = screened.filter(F.col("refusal").isNull()).select(F.col("recipient_id").alias("id")).distinct()
    after = append_messages(messages, screened).join(recipients.withColumnRenamed("id", "recipient_id"), "recipient_id",
                                                   "left_semi")
    return unread_count_notifications(researchers.join(recipients, "id", "left_semi"), after)
