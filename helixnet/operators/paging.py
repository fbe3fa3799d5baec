"""Ordered listings: one page per parent key, or one page of a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixnet.operators.ordering import global_positions
from helixnet.session import cut_lineage


def page_per_key(df: DataFrame, key, order: list[Column], page: int = 1, size: int = 10,
                 rank_col: str = "rank") -> DataFrame:
    """Rows at positions ((page-1)*size, page*size] of every ``key`` group under ``order``.

    ``row_number() <= k`` right after the window lets Spark insert a partial per-group limit
    before the shuffle (WindowGroupLimit), so a hot group ships at most k rows per task.
    """
    page = max(page, 1)
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= page * size)
    if page > 1:
        ranked = ranked.filter(F.col(rank_col) > (page - 1) * size)
    return ranked


def all_pages(df: DataFrame, key: str | list[str], order: list[Column], size: int = 10, page: int | None = None) -> DataFrame:
    """Every page of every ``key`` group under ``order`` (unique in a group), or only page ``page`` of each.

    Adds ``page``, ``rank`` (in the whole group), ``total_items`` and ``total_pages``. Ranks come
    from positions in one distributed sort, so a very large group is shared out over many tasks.
    """
    keys = [key] if isinstance(key, str) else key
    placed = global_positions(df, [*map(F.col, keys), *order], "_pos")
    # Stored, so that the join can split a large group.
    groups = cut_lineage(placed.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("total_items")))
    rank = F.col("_pos") - F.col("_first") + 1
    paged = placed.join(groups, keys).select(
        *df.columns, F.ceil(rank / size).cast("int").alias("page"), rank.cast("int").alias("rank"), "total_items",
        F.ceil(F.col("total_items") / size).alias("total_pages"))
    return paged if page is None else paged.filter(F.col("page") == max(page, 1))


def page_of_table(df: DataFrame, order: list[Column], page: int = 1, size: int = 10,
                  rank_col: str = "rank") -> DataFrame:
    """Positions ((page-1)*size, page*size] of the whole table under ``order`` (a unique order).

    A distributed top-k (TakeOrderedAndProject) keeps page*size rows; only those are numbered. For
    deep pages, or many of them, ``store_listing`` sorts the table once.
    """
    page = max(page, 1)
    top = df.orderBy(*order).limit(page * size)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) > (page - 1) * size)


def store_listing(df: DataFrame, order: list[Column], folder: str) -> None:
    """Write ``df`` in ``order`` (a unique order) with every row's ``rank``, so that ``stored_page`` can start at any page."""
    placed = global_positions(df, order, "_pos").select((F.col("_pos") + 1).alias("rank"), *df.columns)
    placed.repartitionByRange("rank").sortWithinPartitions("rank").write.parquet(folder)


def stored_page(spark: SparkSession, folder: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of a stored listing, with paging totals. Any page costs the same.

    The files know the ranks they hold, part by part, so the scan reads little more than the page.
    """
    page, rows = max(page, 1), spark.read.parquet(folder)
    return page_summary(rows.filter(F.col("rank").between((page - 1) * size + 1, page * size)), rows.count(), page, size)


def page_summary(page_rows: DataFrame, total_items: int, page: int, size: int) -> DataFrame:
    """Attach total_items, total_pages, has_next and has_prev (from the table's row count)."""
    page = max(page, 1)
    total_pages = -(-total_items // size)
    return page_rows.select("*", F.lit(total_items).cast("bigint").alias("total_items"),
                            F.lit(total_pages).cast("bigint").alias("total_pages"),
                            F.lit(page < total_pages).alias("has_next"), F.lit(page > 1).alias("has_prev"))
