"""Helpers shared by the text operators: ASCII lower-casing, bounded text batches, samples."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

# A character other than A-Z that has a lower-case form, or may have one in a newer Unicode version.
_OTHER_UPPER = r"[\p{javaUpperCase}\p{Lt}\p{Cn}&&[^A-Z]]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    The built-in ``lower`` does the same, and is far faster than a character map, unless the
    text holds other upper-case letters.
    """
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(_OTHER_UPPER), mapped).otherwise(F.lower(text))


def crc_bucket(column: Column, buckets: int) -> Column:
    """CRC-32 of the value's text form, modulo ``buckets``: a repeatable split into folds."""
    return F.pmod(F.crc32(F.encode(column.cast("string"), "UTF-8")), F.lit(buckets))


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int, rate: str | None = None) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, chosen by a hash of ``key``.

    Labels must be few: their counts are read to set one sampling rate for each. With ``rate``, a
    column of that name holds the share of their label's rows that were taken.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn(rate, F.lit(1.0)) if rate else rows
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    limit = F.coalesce(*[F.when(F.col(label) == F.lit(value), F.lit(min(1_000_000, per_label * 1_000_000 // n + 1)))
                         for value, n in counts.items()])
    sample = rows.filter(place < limit)
    return sample.withColumn(rate, limit / 1_000_000) if rate else sample


def batches_by_size(texts: Sequence[str | bytes], limit: int) -> Iterator[tuple[int, int]]:
    """(start, end) ranges of ``texts`` whose lengths add up to ``limit`` at most, or that hold one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def per_worker(name: str, make: Callable[[], T]) -> T:
    """The object ``make`` returns, made once in each Python worker process and kept between its tasks."""
    kept = sys.modules.setdefault("helixnet_worker_state", ModuleType("helixnet_worker_state")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def map_texts(docs: DataFrame, text: str, keep: tuple[str, ...], added: str,
              compute: Callable[[list[str | None]], list[pa.Array]]) -> DataFrame:
    """``keep`` columns of every row, unchanged, plus the ``added`` columns (a DDL schema) that ``compute`` makes from texts.

    ``compute`` gets the texts of one Arrow batch and returns an array for each added column.
    An added column replaces one of its name.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.names]
    names = [*kept, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *same, texts = batch.columns
            yield pa.RecordBatch.from_arrays([*same, *compute(texts.to_pylist())], names)

    schema = StructType([*docs.select(*kept).schema.fields, *new.fields])
    return docs.select(*kept, F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)
