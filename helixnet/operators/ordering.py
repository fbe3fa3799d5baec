"""Global positions without funnelling a table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixnet.session import cut_lineage


def global_positions(df: DataFrame, order: list[str | Column], pos_col: str = "pos") -> DataFrame:
    """``df`` plus ``pos_col`` = 0..N-1 in ``order`` (which must be unique), computed distributedly.

    Rows are range-partitioned and sorted on ``order``; each partition's row count (one row
    per partition) gives its offset, and a row's position is that offset plus its index in
    the partition. The tagged rows are checkpointed so every reader sees one placement.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_idx"))
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    # One row per partition: a bounded broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + F.col("_idx")).alias(pos_col)))


def previous_in_order(df: DataFrame, key: str, order: list[str], prev_col: str) -> DataFrame:
    """(key, prev_col) pairs linking each row's ``key`` to the ``key`` just before it in ``order``."""
    placed = global_positions(df.select(*dict.fromkeys(order + [key])), order)
    before = placed.select(F.col(key).alias(prev_col), (F.col("pos") + 1).alias("pos"))
    return placed.join(before, "pos").select(key, prev_col)


def running_totals(df: DataFrame, order: list[str], sums: dict[str, Column], xors: dict[str, Column]) -> DataFrame:
    """``df`` plus running sums and exclusive ors over all rows before each one in ``order``, computed distributedly.

    Rows are range-partitioned on ``order``; each partition adds what the partitions before it came to.
    """
    tagged = cut_lineage(df.select("*", *[c.alias(n) for n, c in {**sums, **xors}.items()])
                         .repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))

    def before(window) -> list[Column]:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(total(n).over(window), F.lit(0)).alias(f"_{n}") for total, names in ((F.sum, sums), (F.bit_xor, xors)) for n in names]

    parts = tagged.groupBy("_part").agg(*[F.sum(n).alias(n) for n in sums], *[F.bit_xor(n).alias(n) for n in xors])
    offsets = parts.select("_part", *before(Window.orderBy("_part")))
    within = tagged.select("_part", *df.columns, *before(Window.partitionBy("_part").orderBy(*order)))
    # One row per partition: a bounded broadcast.
    placed = within.alias("w").join(F.broadcast(offsets).alias("o"), "_part")
    return placed.select(*[F.col(f"w.{c}") for c in df.columns], *[(F.col(f"w._{n}") + F.col(f"o._{n}")).alias(n) for n in sums],
                         *[F.col(f"w._{n}").bitwiseXOR(F.col(f"o._{n}")).alias(n) for n in xors])
