import datetime as dt
import math
import os
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from helixnet.functions.payloads import decode_payload
from helixnet.functions.times import parse_run_time
from helixnet.operators import runs as run_ops
from helixnet.operators.enrichment import upper_tail
from helixnet.plans import notifications, runs
from helixnet.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows, rows_of

ORACLE_CASES = [
    (runs.run_folder_times, runs.RUN_FOLDER_TIMES_SQL),
    (runs.latest_run, runs.LATEST_RUN_SQL),
    (runs.run_time_labels, runs.RUN_TIME_LABELS_SQL),
    (runs.runs_with_owners, runs.RUNS_WITH_OWNERS_SQL),
    (runs.researcher_runs_first_page, runs.RESEARCHER_RUNS_FIRST_PAGE_SQL),
    (runs.followed_run_activity, runs.FOLLOWED_RUN_ACTIVITY_SQL),
    (runs.run_history_summary, runs.RUN_HISTORY_SUMMARY_SQL),
    (runs.run_results_first_page, runs.RUN_RESULTS_FIRST_PAGE_SQL),
    (notifications.latest_notifications, notifications.LATEST_NOTIFICATIONS_SQL),
    (notifications.notifications_since, notifications.NOTIFICATIONS_SINCE_SQL),
    (notifications.decode_notification_payloads, notifications.DECODE_NOTIFICATION_PAYLOADS_SQL),
    (notifications.open_tasks, notifications.OPEN_TASKS_SQL),
    (notifications.task_progress, notifications.TASK_PROGRESS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def test_parse_run_time_cases(spark):
    paths = ["output_042224T102030", "etl/output_042224T102030/results", "invalid_directory", "output_invalid",
             "x/output_123124T000000", "x/output_010125T000000", "output_022923T000000", "output_010170T000060",
             "results", "output_010169T235959"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string")
           .select(parse_run_time(F.col("p"))).collect()]
    assert got == [dt.datetime(2024, 4, 22, 10, 20, 30), dt.datetime(2024, 4, 22, 10, 20, 30), None, None,
                   dt.datetime(2024, 12, 31), dt.datetime(2025, 1, 1), None, None, None,
                   dt.datetime(1969, 1, 1, 23, 59, 59)]


def test_decode_payload_types(spark):
    # Made-up payloads covering every accepted and refused shape.
    payloads = ["5", " 7 ", "5.0", '"5"', '{"task_id": "t1", "progress": 40}', '{"task_id": 3, "progress": 2.5}',
                '{"progress": 10}', "[1]", "nonsense", "true"]
    got = [tuple(r[0]) for r in spark.createDataFrame([(p,) for p in payloads], "p string")
           .select(decode_payload(F.col("p"))).collect()]
    assert got == [(5, None, None), (7, None, None), (None, None, None), (None, None, None), (None, "t1", 40),
                   (None, None, None), (None, None, 10), (None, None, None), (None, None, None), (None, None, None)]


def test_months_before_clamps_day():
    assert run_ops.months_before(dt.datetime(2025, 5, 31, 12, 30), 3) == dt.datetime(2025, 2, 28, 12, 30)
    assert run_ops.months_before(dt.datetime(2025, 1, 15), 3) == dt.datetime(2024, 10, 15)


def _brute_changes(files):
    pat = re.compile(r"^([0-9]{2})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})$")

    def when(folder):
        parts = folder.split("/")
        name = parts[-2] if parts[-1] == "results" and len(parts) > 1 else (None if parts[-1] == "results" else parts[-1])
        pieces = (name or "").split("_")
        if len(pieces) < 2 or not pat.match(pieces[1]):
            return None
        m, d, y, hh, mm, ss = (int(x) for x in pat.match(pieces[1]).groups())
        try:
            return dt.datetime(1900 + y if y >= 69 else 2000 + y, m, d, hh, mm, ss)
        except ValueError:
            return None
    genes = {}
    for r in files:
        folder = r.file_path.rsplit("/", 1)[0] if "/" in r.file_path else ""
        if when(folder):
            genes.setdefault(folder, set()).add(r.gene_stable_id)
    order = sorted(genes, key=lambda f: (when(f), f))
    out = set()
    for prev, cur in zip(order, order[1:]):
        out |= {(cur, prev, g, "added") for g in genes[cur] - genes[prev]}
        out |= {(cur, prev, g, "removed") for g in genes[prev] - genes[cur]}
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_run_to_run_changes_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = runs.run_to_run_changes(spark, tables).collect()
    assert len(got) == len(set(map(tuple, got)))
    files = runs._t(spark, tables, "run_result_files")[0].collect()
    assert set(map(tuple, got)) == _brute_changes(files)


def test_run_result_type_counts(spark, odd):
    got = {(r.file_path, r.gene_type): r.rows for r in runs.run_result_type_counts(spark, odd).collect()}
    from helixnet.functions.missing import NA_TOKENS
    expected = {}
    for r in runs._t(spark, odd, "run_result_files")[0].collect():
        if r.gene_type is not None and r.gene_type not in NA_TOKENS:
            expected[(r.file_path, r.gene_type)] = expected.get((r.file_path, r.gene_type), 0) + 1
    assert got == expected


MORE_SQL = [
    (runs.run_result_type_counts, runs.RUN_RESULT_TYPE_COUNTS_SQL),
    (runs.run_to_run_changes, runs.RUN_TO_RUN_CHANGES_SQL),
    (runs.import_new_runs, runs.IMPORT_NEW_RUNS_SQL),
    (runs.recorded_run, runs.RECORDED_RUN_SQL),
    (runs.load_result_files, runs.LOAD_RESULT_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", MORE_SQL, ids=[q.__name__ for q, _ in MORE_SQL])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_more_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def test_stored_run_ids_are_bigint(spark, small):
    assert runs.recorded_run(spark, small).schema["run_id"].dataType.simpleString() == "bigint"
    assert runs.import_new_runs(spark, small).schema["run_id"].dataType.simpleString() == "bigint"


def test_fresh_notification_replaces_same_name(spark):
    from helixnet.operators import notifications as ops

    current = spark.createDataFrame([(1, "test1", 5, 1.0, '"a"'), (1, "test2", 6, 2.0, '"b"')],
                                    "researcher_id long, name string, id long, timestamp double, payload_json string")
    fresh = spark.createDataFrame([(1, "test1", 3.0, '"c"')], "researcher_id long, name string, timestamp double, payload_json string")
    got = sorted((r.name, r.payload_json) for r in ops.replace_notifications(current, fresh).collect())
    assert got == [("test1", '"c"'), ("test2", '"b"')]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_family_enrichment_equals_exact_fractions(spark, request, folder):
    tables = request.getfixturevalue(folder)
    finished = {r.id for r in read_table(spark, tables, "runs").collect() if r.status in ("complete", "completed")}
    held = {(r.run_id, m[0], r.gene_stable_id) for r in read_table(spark, tables, "run_results").collect()
            if r.run_id in finished and (m := re.search("PTHR[0-9]+", r.panther_id or ""))}
    of_run, of_family, hits = defaultdict(set), defaultdict(set), defaultdict(set)
    for run, family, gene in held:
        of_run[run].add(gene), of_family[family].add(gene), hits[run, family].add(gene)
    everything = len({gene for *_, gene in held})
    chances = {}
    for (run, family), genes in hits.items():
        drawn, marked = len(of_run[run]), len(of_family[family])
        ways = sum(math.comb(marked, k) * math.comb(everything - marked, drawn - k) for k in range(len(genes), min(drawn, marked) + 1))
        chances[run, family] = float(Fraction(ways, math.comb(everything, drawn)))
    got = {(r.run_id, r.family): r for r in runs.run_family_enrichment(spark, tables).collect()}
    assert set(got) == set(chances)
    for (run, family), r in got.items():
        mine = [p for (other, _), p in chances.items() if other == run]
        assert (r.hits, r.run_genes, r.family_genes, r.all_genes) == (len(hits[run, family]), len(of_run[run]), len(of_family[family]), everything)
        assert r.p_value == pytest.approx(chances[run, family], rel=1e-8)
        adjusted = min(p * len(mine) / sum(q <= p * (1 + 1e-9) for q in mine) for p in mine if p >= chances[run, family] * (1 - 1e-9))
        assert r.q_value == pytest.approx(adjusted, rel=1e-6)


def test_chances_of_common_families():
    """The first term is far below the smallest double, though the sum is near 1."""
    assert upper_tail(*(np.array([n]) for n in (1, 9000, 9000, 20000)))[0] == pytest.approx(1.0)
