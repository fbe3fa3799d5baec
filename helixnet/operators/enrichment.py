"""Protein families that are over-represented among the genes of a run."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The function that runs in Python workers is sent with its code, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FINISHED = ("complete", "completed")
FAMILY = "PTHR[0-9]+"
COUNTS = "run_id long, family string, hits long, run_genes long, family_genes long, all_genes long"


def upper_tail(hits: np.ndarray, drawn: np.ndarray, marked: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The chance of at least ``hits`` marked items when ``drawn`` of ``total`` are taken and ``marked`` are marked.

    The first term comes from log-factorials, and each further one from the one before it. Terms stay
    logarithms, because the first can be too small for a double where the sum is near 1.
    """
    def log_choices(n: np.ndarray, k: np.ndarray) -> np.ndarray:
        return np.array([math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1) for a, b in zip(n, k)])

    k, most = hits.astype(float), np.minimum(drawn, marked)
    term = log_choices(marked, hits) + log_choices(total - marked, drawn - hits) - log_choices(total, drawn)
    tail = term.copy()
    open_ = k < most
    while open_.any():
        ratio = (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))
        term = np.where(open_, term + np.log(np.where(open_, ratio, 1.0)), -np.inf)
        tail = np.logaddexp(tail, term)
        k += 1
        # Once terms shrink, they do so ever faster.
        open_ = open_ & (k < most) & ((ratio > 0.9) | (term > tail - 45))
    return np.minimum(np.exp(tail), 1.0)


def family_enrichment(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per finished run and protein family: its genes, those of the run and of all runs, and how unlikely their number is.

    ``p_value`` is the chance of at least as many genes of the family if the run's genes were drawn from
    those of all runs. ``q_value`` adjusts it for the number of families tested in the run (Benjamini-Hochberg).
    """
    finished = runs.filter(F.col("status").isin(*FINISHED)).select(F.col("id").alias("run_id"))
    rows = results.select("run_id", "gene_stable_id", F.regexp_extract("panther_id", FAMILY, 0).alias("family")) \
        .filter("family != ''").join(finished, "run_id", "left_semi").distinct()

    def genes(*keys: str) -> DataFrame:
        return rows.select(*keys, "gene_stable_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    total = genes().first()[0]
    counted = genes("run_id", "family").withColumnRenamed("n", "hits").join(genes("run_id").withColumnRenamed("n", "run_genes"), "run_id") \
        .join(genes("family").withColumnRenamed("n", "family_genes"), "family") \
        .select("run_id", "family", "hits", "run_genes", "family_genes", F.lit(total).cast("bigint").alias("all_genes"))

    def add_chance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(p_value=upper_tail(*(frame[c].to_numpy() for c in ("hits", "run_genes", "family_genes", "all_genes"))))

    tested = counted.mapInPandas(add_chance, COUNTS + ", p_value double")
    of_run, by_chance = Window.partitionBy("run_id"), Window.partitionBy("run_id").orderBy("p_value")
    ranked = tested.withColumn("_adjusted", F.col("p_value") * F.count(F.lit(1)).over(of_run) / F.count(F.lit(1)).over(by_chance.rangeBetween(Window.unboundedPreceding, 0)))
    return ranked.withColumn("q_value", F.min("_adjusted").over(by_chance.rangeBetween(0, Window.unboundedFollowing))).drop("_adjusted")
