"""Record rules over whole tables: each row gets ``valid`` and its ordered ``reasons``."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.functions.payloads import json_member
from helixnet.functions.rules import bad_email, is_blank, reasons, too_long, with_verdict

# Field limits of posts, messages and profiles, in Unicode code points.
BODY_LIMIT = 140
NAME_LIMIT = 64
EMAIL_LIMIT = 120
ABOUT_LIMIT = 140
PROFILE_FIELDS = ("researcher_name", "email")


def _verdict(df: DataFrame, found) -> DataFrame:
    valid, joined = with_verdict(found)
    return df.select("id", valid.alias("valid"), joined.alias("reasons"))


def body_checks():
    body = F.col("body")
    return [(is_blank(body), "blank_body"), (too_long(body, BODY_LIMIT), "body_too_long")]


def validate_posts(posts: DataFrame) -> DataFrame:
    return _verdict(posts, reasons(*body_checks()))


def validate_messages(messages: DataFrame, researchers: DataFrame) -> DataFrame:
    known = researchers.select(F.col("id").alias("recipient_id"), F.lit(True).alias("_known"))
    m = messages.join(known, "recipient_id", "left")
    return _verdict(m, reasons(*body_checks(), (F.col("_known").isNull(), "unknown_recipient")))


def validate_profiles(researchers: DataFrame) -> DataFrame:
    name, email, about = F.col("researcher_name"), F.col("email"), F.col("about_me")
    return _verdict(researchers, reasons(
        (is_blank(name), "blank_name"), (too_long(name, NAME_LIMIT), "name_too_long"),
        (is_blank(email), "blank_email"), (~is_blank(email) & bad_email(email), "bad_email"),
        (too_long(email, EMAIL_LIMIT), "email_too_long"), (too_long(about, ABOUT_LIMIT), "about_too_long")))


def profile_patches(change_log: DataFrame) -> DataFrame:
    """Profile patches, each seq once: seq, researcher_id and (present, value) per patchable field."""
    cols = ["seq", "researcher_id"]
    for f in ("researcher_name", "email", "about_me"):
        present, value = json_member(F.col("fields_json"), f)
        cols += [present.alias(f"has_{f}"), value.alias(f)]
    return change_log.filter(F.col("entity") == "researcher").dropDuplicates(["seq"]).select(*cols)


def profile_edit_conflicts(researchers: DataFrame, patches: DataFrame) -> DataFrame:
    """Patch fields that would take a name or email held by another researcher or set earlier in the batch.

    One row per (patch, field, value): 'taken' when another researcher holds the value,
    else 'batch_duplicate' when an earlier patch of another researcher sets it. Both checks
    are aggregates and joins, so a value set by a huge number of patches is never gathered
    into one task.
    """
    patches = patches.join(researchers.select(F.col("id").alias("researcher_id")), "researcher_id", "left_semi")
    sets = None
    for f in PROFILE_FIELDS:
        part = patches.filter(F.col(f"has_{f}") & F.col(f).isNotNull()).select(
            "seq", "researcher_id", F.lit(f).alias("field"), F.col(f).alias("value"))
        sets = part if sets is None else sets.unionByName(part)
    holders = None
    for f in PROFILE_FIELDS:
        part = researchers.select(F.lit(f).alias("field"), F.col(f).alias("value"), F.col("id").alias("_holder"))
        holders = part if holders is None else holders.unionByName(part)
    taken = (sets.join(holders, ["field", "value"])
             .filter(F.col("_holder") != F.col("researcher_id"))
             .select("seq", "field").distinct().withColumn("_taken", F.lit(True)))
    # Each value's two earliest distinct setters, from partially aggregated summaries: a patch
    # by r has an earlier setter other than r iff the earliest setter other than r came first.
    firsts = sets.groupBy("field", "value", "researcher_id").agg(F.min("seq").alias("_first"))
    top = firsts.groupBy("field", "value").agg(F.min(F.struct("_first", "researcher_id")).alias("_a"))
    runner_up = (firsts.join(top, ["field", "value"])
                 .filter(F.col("researcher_id") != F.col("_a.researcher_id"))
                 .groupBy("field", "value").agg(F.min("_first").alias("_b_seq")))
    summary = top.join(runner_up, ["field", "value"], "left")
    flagged = sets.join(summary, ["field", "value"])
    earlier_other_seq = F.when(F.col("researcher_id") != F.col("_a.researcher_id"), F.col("_a._first")) \
        .otherwise(F.col("_b_seq"))
    earlier_other = F.coalesce(earlier_other_seq < F.col("seq"), F.lit(False))
    out = flagged.join(taken, ["seq", "field"], "left").select(
        "seq", "researcher_id", "field", "value",
        F.when(F.col("_taken"), F.lit("taken")).when(earlier_other, F.lit("batch_duplicate")).alias("reason"))
    return out.filter(F.col("reason").isNotNull())


def orphan_references(tables: dict[str, DataFrame], references: Iterable[tuple[str, str, str]]) -> DataFrame:
    """(table, column, missing_id, rows) for every non-null value of a referring column that is no id of its target.

    Values are counted before they are looked up, so a frequent one is a single row by then.
    """
    found = [tables[table].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows"))
             .join(tables[target].select(F.col("id").alias("missing_id")), "missing_id", "left_anti")
             .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "missing_id", "rows") for table, column, target in references]
    return reduce(DataFrame.unionByName, found)
