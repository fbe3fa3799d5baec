"""Compare a Spark result with rows from DuckDB SQL or a brute-force computation, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = ("gene_records", "annotation_records", "researchers", "follows", "posts", "messages",
          "notification_events", "tasks", "runs", "run_result_files", "activity_events", "change_log", "run_results")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
    con.close()
    return out


def assert_same(actual: Counter, expected: Counter):
    if actual != expected:
        missing = expected - actual
        extra = actual - expected
        raise AssertionError(
            f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
            f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
