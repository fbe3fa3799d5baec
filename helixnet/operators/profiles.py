"""Profile patches applied in commit order under the unique-name and unique-email rules."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixnet.operators.ordering import running_totals
from helixnet.operators.quality import PROFILE_FIELDS
from helixnet.session import cut_lineage

FIELDS = ("researcher_name", "email", "about_me")
# Times before the first patch and after the last one.
START, END = -(1 << 63), (1 << 63) - 1


def _claims(rows: DataFrame, seq: Column, who: str, open_: bool) -> DataFrame:
    """(field, value, seq, who, open) for every name and email in ``rows`` (that a patch sets)."""
    parts = [(rows.filter(f"has_{f}") if open_ else rows).select(
        F.lit(f).alias("field"), F.col(f).alias("value"), seq.alias("seq"), F.col(who).alias("who"), F.lit(open_).alias("open")) for f in PROFILE_FIELDS]
    return functools.reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())


def _holdings(claims: DataFrame) -> DataFrame:
    """The spans of time in which each claim's researcher holds, or may hold, its value, as start and end events.

    A span is certain (``sure``), or it holds if patch ``on`` is applied (``applied`` = 1) or refused (0), or it
    depends on more than one patch (``single`` = 0). ``asks`` marks the moment at which an open claim is made.
    """
    later = Window.partitionBy("field", "who").orderBy(F.desc("seq"))
    following = F.struct("seq", "open")
    c = claims.select("*", F.lag(following, 1).over(later).alias("n1"), F.lag(following, 2).over(later).alias("n2"),
                      F.min(F.when(~F.col("open"), F.col("seq"))).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("gone"))

    is_open, n1, n2, gone = F.col("open"), F.col("n1.seq"), F.col("n2.seq"), F.col("gone")
    left_maybe = F.coalesce(F.col("n1.open"), F.lit(False))
    left_twice = left_maybe & F.coalesce(F.col("n2.open"), F.lit(False))

    def span(exists, start, end, turn=2, sure=0, on=None, applied=0, asks=False):
        def event(at, turn, step, asks):
            return F.when(exists, F.struct(
                F.coalesce(at, F.lit(END)).alias("at"), F.lit(turn).alias("turn"), F.lit(step).alias("step"), F.lit(sure).alias("sure"),
                F.lit(int(on is not None)).alias("single"), (F.lit(0).cast("long") if on is None else on).alias("on"),
                F.lit(applied).alias("applied"), F.lit(asks).alias("asks")))
        # At one moment, spans end before a claim is judged, and later spans of other claims start after it.
        return [event(start, turn, 1, asks), event(end, 0, -1, False)]

    events = F.array(
        *span(~is_open, F.col("seq"), n1, sure=1),
        *span(~is_open & left_maybe, n1, n2, on=n1),
        *span(~is_open & left_twice, n2, gone),
        *span(is_open, F.col("seq"), n1, turn=1, on=F.col("seq"), applied=1, asks=True),
        *span(is_open & left_maybe, n1, gone))
    events = F.filter(events, lambda e: e.isNotNull())
    return c.select("field", "value", "who", F.col("seq").alias("claim"), F.explode(events).alias("e")) \
        .select("field", "value", "who", "claim", "e.*")


def _judge(claims: DataFrame) -> DataFrame:
    """(seq, applied, reason, on, same) for every open patch.

    ``applied`` is null while open. Then ``on`` may name the one patch that decides it, which it follows (``same``) or opposes.
    """
    step = F.col("step")
    sums = {"n": step, "n_sure": step * F.col("sure"), "n_single": step * F.col("single"), "n_applied": step * F.col("applied")}
    # What a researcher's own claims on a value add up to; they never stand in each other's way.
    before = Window.partitionBy("field", "value", "who").orderBy("at", "turn", "claim").rowsBetween(Window.unboundedPreceding, -1)
    own = _holdings(claims).select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"own_{n}") for n, c in sums.items()],
                                   F.coalesce(F.bit_xor("on").over(before), F.lit(0)).alias("own_decider"))
    # Every span ends within its value's events, so running totals over all values start from zero at each value.
    at = running_totals(own, ["field", "value", "at", "turn", "who", "claim"], sums=sums, xors={"decider": F.col("on")}).filter("asks")
    others = {n: F.col(n) - F.col(f"own_{n}") for n in sums}
    free, taken = others["n"] == 0, others["n_sure"] > 0
    # An exclusive or over the others' spans is the value of the only one, when there is one.
    decider = F.col("decider").bitwiseXOR(F.col("own_decider"))
    follows = (others["n"] == 1) & (others["n_single"] == 1)
    link = F.when(follows, F.struct(decider.alias("on"), (others["n_applied"] == 0).alias("same")))
    per_patch = at.select(F.col("claim").alias("seq"), "field", free.alias("free"), taken.alias("taken"), link.alias("link")).groupBy("seq").agg(
        F.bool_and("free").alias("free"), F.max(F.when(F.col("taken"), F.col("field"))).alias("taken"),
        F.bool_and(F.col("free") | F.col("link").isNotNull()).alias("simple"), F.min("link").alias("low"), F.max("link").alias("high"),
        F.max(F.when(F.col("link").isNotNull(), F.col("field"))).alias("linked"))
    open_ = F.col("taken").isNull() & ~F.col("free")
    link = F.when(open_ & F.col("simple") & (F.col("low") == F.col("high")), F.col("low"))
    return per_patch.select("seq", F.when(~open_, F.col("taken").isNull()).alias("applied"), F.coalesce("taken", "linked").alias("reason"),
                            link["on"].alias("on"), link["same"].alias("same"))


def _follow_links(judged: DataFrame) -> DataFrame:
    """Decide patches through those that they depend on. Each pass doubles the links' reach, so a chain of n takes about log2(n)."""
    while True:
        decider = judged.select(F.col("seq").alias("on"), F.col("applied").alias("_applied"), F.col("on").alias("_on"), F.col("same").alias("_same"))
        linked = judged.filter("applied IS NULL AND on IS NOT NULL").join(decider, "on").filter("_applied IS NOT NULL OR _on IS NOT NULL")
        moved = cut_lineage(linked.select("seq", (F.col("_applied") == F.col("same")).alias("applied"), "reason", F.col("_on").alias("on"),
                                          (F.col("_same") == F.col("same")).alias("same")))
        if moved.isEmpty():
            return judged
        judged = cut_lineage(judged.join(moved.select("seq"), "seq", "left_anti").unionByName(moved))


def patch_profiles(spark: SparkSession, researchers: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply profile patches in ascending seq; returns (new profiles, refused patches with reason).

    A patch is refused if it clears a name or email, or if another researcher holds the value that it wants at that
    moment. All patches are judged at once, in rounds. A round decides each patch whose value is certainly held or
    certainly free whatever becomes of the open ones, and each that depends on a single other patch, through whole
    chains of these. The first open patch is always decided, so the rounds end; few are needed unless patches
    depend on several others each, over and over. Patches for unknown researchers are ignored.
    """
    known = cut_lineage(patches.join(researchers.select(F.col("id").alias("researcher_id")), "researcher_id", "left_semi"))
    cleared = F.coalesce(*[F.when(F.col(f"has_{f}") & F.col(f).isNull(), f"null_{f}") for f in PROFILE_FIELDS])
    refused = known.select("seq", cleared.alias("reason")).filter(F.col("reason").isNotNull())
    known = known.filter(cleared.isNull())

    claims = _claims(researchers, F.lit(START), "id", False).unionByName(_claims(known, F.col("seq"), "researcher_id", True))
    while True:
        # Only values that an open patch wants matter, and what their claimants did with the same field.
        wanted = claims.filter("open").select("field", "value").distinct()
        claimants = claims.join(wanted, ["field", "value"], "left_semi").select("field", "who").distinct()
        claims = cut_lineage(claims.join(claimants, ["field", "who"], "left_semi"))
        if claims.isEmpty():
            break
        decided = _follow_links(cut_lineage(_judge(claims))).filter("applied IS NOT NULL")
        refused = refused.unionByName(decided.filter("NOT applied").select("seq", F.concat("reason", F.lit("_taken")).alias("reason")))
        claims = claims.join(decided.select("seq", "applied"), "seq", "left").filter("applied IS NULL OR applied") \
            .select("field", "value", "seq", "who", (F.col("open") & F.col("applied").isNull()).alias("open"))

    last = known.join(refused, "seq", "left_anti").groupBy(F.col("researcher_id").alias("id")).agg(*[
        F.max(F.when(F.col(f"has_{f}"), F.struct("seq", F.col(f).alias("v")))).alias(f"_{f}") for f in FIELDS])
    snapshot = researchers.join(last, "id", "left").select(
        "id", *[F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)).alias(f) for f in FIELDS])
    return snapshot, refused
