"""Tables that many small updates reach: kept in hash buckets, of which an update reads and rewrites the touched ones."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.session import glob_paths

BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """Rows of ``keys`` and ``last``, the newest thing known about the keys; the first key decides the bucket.

    ``last`` is a struct that starts with what orders it. Of equal keys the greatest ``last`` stays, so updates may
    arrive late, in any order or repeatedly. Replaced files stay in place, unread. One job at a time may update a table.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]
    schema: str
    buckets: int = BUCKETS

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")

    def _steps(self) -> list[str]:
        return sorted(path.rsplit("/", 1)[0] for path in glob_paths(self.spark, f"{self.folder}/*/_SUCCESS"))

    def _read(self, keys: DataFrame) -> DataFrame:
        """All rows in the buckets of ``keys``."""
        touched = {r[0] for r in keys.select(self._bucket()).distinct().collect()}
        complete = set(self._steps())
        newest = {}
        for path in sorted(glob_paths(self.spark, f"{self.folder}/*/bucket=*")):
            if path.rsplit("/", 1)[0] in complete:
                newest[int(path.rsplit("=", 1)[1])] = path
        files = [path for bucket, path in newest.items() if bucket in touched]
        return self.spark.read.schema(self.schema).parquet(*files) if files else self.spark.createDataFrame([], self.schema)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows whose first key is among ``keys`` (a column of that name, each value once)."""
        return self._read(keys).join(keys.select(self.keys[0]), self.keys[0], "left_semi")

    def update(self, rows: DataFrame) -> None:
        """Merge ``rows`` in. If that breaks off, the table stays as it was."""
        steps = self._steps()
        number = int(steps[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if steps else 0
        rows = rows.select(*self.keys, "last")
        merged = (self._read(rows).unionByName(rows) if steps else rows).groupBy(*self.keys).agg(F.max("last").alias("last"))
        merged.withColumn("bucket", self._bucket()).repartitionByRange("bucket", *self.keys) \
            .write.partitionBy("bucket").parquet(f"{self.folder}/{number:010d}-{uuid.uuid4().hex}")
