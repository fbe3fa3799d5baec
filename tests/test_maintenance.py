import datetime as dt
import json
from collections import Counter
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helixnet.functions.missing import NA_TOKENS
from helixnet.operators import dedup, quality
from helixnet.operators import genes as gene_ops
from helixnet.operators import maintenance as ops
from helixnet.operators import profiles
from helixnet.operators.profiles import patch_profiles
from helixnet.plans import catalog, maintenance
from helixnet.plans.catalog import annotation_catalog
from helixnet.plans.genes import gene_inputs
from helixnet.sources.tables import ANNOTATION_COLUMNS, read_table
from tests.compare import assert_same, duckdb_rows, rows_of

ORACLE_CASES = [
    (maintenance.validate_posts, maintenance.VALIDATE_POSTS_SQL),
    (maintenance.validate_messages, maintenance.VALIDATE_MESSAGES_SQL),
    (maintenance.advance_markers, maintenance.ADVANCE_MARKERS_SQL),
    (catalog.table_counts, catalog.TABLE_COUNTS_SQL),
    (catalog.load_catalog, catalog.LOAD_CATALOG_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def _log(spark, tables, entity):
    rows = read_table(spark, tables, "change_log").filter(F.col("entity") == entity).collect()
    return sorted({r.seq: r for r in rows}.values(), key=lambda r: r.seq)


def _fields(r):
    return json.loads(r.fields_json) if r.fields_json else {}


def test_validate_profiles_rules(spark, odd):
    got = {r.id: r.reasons for r in maintenance.validate_profiles(spark, odd).collect()}
    ws = re.compile(r"\s")
    for r in read_table(spark, odd, "researchers").collect():
        name, email, about = r.researcher_name, r.email, r.about_me
        rs = []
        if name is None or not name.strip():
            rs.append("blank_name")
        if name is not None and len(name) > 64:
            rs.append("name_too_long")
        if email is None or not email.strip():
            rs.append("blank_email")
        if email is not None and email.strip():
            local, _, domain = email.partition("@")
            if email.count("@") != 1 or not local or "." not in domain or ws.search(email):
                rs.append("bad_email")
        if email is not None and len(email) > 120:
            rs.append("email_too_long")
        if about is not None and len(about) > 140:
            rs.append("about_too_long")
        assert got[r.id] == ",".join(rs), r


def _replay_profiles(people, patches):
    state = {r.id: {"researcher_name": r.researcher_name, "email": r.email, "about_me": r.about_me} for r in people}
    refused = {}
    for p in patches:
        if p.researcher_id not in state:
            continue
        f = _fields(p)
        reason = None
        for k in ("researcher_name", "email"):
            if k in f and f[k] is None:
                reason = reason or "null"
            elif k in f and any(o != p.researcher_id and v[k] == f[k] for o, v in state.items()):
                reason = reason or "taken"
        if reason:
            refused[p.seq] = reason
            continue
        for k in ("researcher_name", "email", "about_me"):
            if k in f:
                state[p.researcher_id][k] = f[k]
    return state, refused


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_patch_profiles_equals_sequential_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    people = read_table(spark, tables, "researchers")
    patches = quality.profile_patches(read_table(spark, tables, "change_log"))
    snapshot, refused = patch_profiles(spark, people, patches)
    state, expected_refused = _replay_profiles(people.collect(), _log(spark, tables, "researcher"))
    got = {r.id: {"researcher_name": r.researcher_name, "email": r.email, "about_me": r.about_me}
           for r in snapshot.collect()}
    assert got == state
    assert {r.seq for r in refused.collect()} == set(expected_refused)


def test_patch_profiles_contested_swap(spark):
    people = spark.createDataFrame([(1, "ann", "a@x.org", None), (2, "bob", "b@x.org", None), (3, "cy", "c@x.org", "hi")],
                                   "id long, researcher_name string, email string, about_me string")
    # Made-up patches: bob cannot take ann's name until ann gives it up; cy's bio becomes an explicit null.
    log = spark.createDataFrame([
        (1, "researcher", "update", 2, '{"researcher_name": "ann"}'),
        (2, "researcher", "update", 1, '{"researcher_name": "anna"}'),
        (3, "researcher", "update", 2, '{"researcher_name": "ann"}'),
        (4, "researcher", "update", 3, '{"about_me": null, "email": "c@x.org"}'),
        (5, "researcher", "update", 3, '{"email": null}'),
        (6, "researcher", "update", 9, '{"email": "z@x.org"}')],
        "seq long, entity string, op string, researcher_id long, fields_json string")
    snapshot, refused = patch_profiles(spark, people, quality.profile_patches(log))
    assert sorted(map(tuple, snapshot.collect())) == [(1, "anna", "a@x.org", None), (2, "ann", "b@x.org", None),
                                                      (3, "cy", "c@x.org", None)]
    assert sorted(r.seq for r in refused.collect()) == [1, 5]


def _replay_values(people, patches):
    """Apply (seq, researcher, name or None, email or None) in order, with a map of holders."""
    state = {i: [name, email] for i, name, email in people}
    holder = {(f, v[f]): i for i, v in state.items() for f in (0, 1)}
    refused = set()
    for seq, who, *values in sorted(patches):
        sets = {f: v for f, v in enumerate(values) if v is not None}
        if any(holder.get((f, v), who) != who for f, v in sets.items()):
            refused.add(seq)
            continue
        for f, v in sets.items():
            del holder[f, state[who][f]]
            holder[f, v] = who
            state[who][f] = v
    return {i: tuple(v) for i, v in state.items()}, refused


def _patched(spark, people, patches):
    profiles = spark.createDataFrame(pd.DataFrame(people, columns=["id", "researcher_name", "email"])).withColumn("about_me", F.lit(None).cast("string"))
    rows = spark.createDataFrame(patches, "seq long, researcher_id long, researcher_name string, email string").select(
        "*", F.lit(None).cast("string").alias("about_me"), F.lit(False).alias("has_about_me"),
        F.col("researcher_name").isNotNull().alias("has_researcher_name"), F.col("email").isNotNull().alias("has_email"))
    snapshot, refused = patch_profiles(spark, profiles, rows)
    return {r.id: (r.researcher_name, r.email) for r in snapshot.collect()}, {r.seq for r in refused.collect()}


def test_patch_profiles_tangled_claims_equal_replay(spark):
    # Made-up groups of six people who keep taking each other's names and addresses, and free ones.
    draw = random.Random(5)
    people, patches = [], []
    for group in range(150):
        people += [(group * 10 + i, f"{group}-n{i}", f"{group}-e{i}") for i in range(6)]
        for _ in range(25):
            fields = draw.choice([(1, 0), (0, 1), (1, 1)])
            values = [f"{group}-{letter}{draw.randrange(9)}" if used else None for letter, used in zip("ne", fields)]
            patches.append((len(patches) + 1, group * 10 + draw.randrange(6), *values))
    assert _patched(spark, people, patches) == _replay_values(people, patches)


def test_patch_profiles_long_chains_equal_replay(spark):
    # Everyone takes the name of the one before. In the first chain that name has just become free; in the second the first one keeps it.
    n = 50_000
    people = [(i, f"n{i}", f"e{i}") for i in range(2 * n)]
    patches = [(i + 1, i, "free" if i == 0 else f"n{i - 1}", None) for i in range(2 * n) if i != n]
    state, refused = _patched(spark, people, patches)
    assert (state, refused) == _replay_values(people, patches)
    assert len(refused) == n - 1


def test_patch_profiles_repeated_own_values_take_few_rounds(spark, monkeypatch):
    # Made-up patches: one person keeps setting the same address and two names of their own; all ask for an address that stays taken.
    people = [(i, f"n{i}", f"e{i}") for i in range(5)]
    patches = [(10 * i, 0, f"own{i % 2}" if i % 3 else None, "own") for i in range(1, 13)]
    patches += [(10 * i + 5, i % 4, None, "e4") for i in range(1, 13)]
    rounds, judge = [], profiles._judge
    monkeypatch.setattr(profiles, "_judge", lambda claims: rounds.append(1) or judge(claims))
    assert _patched(spark, people, patches) == _replay_values(people, patches)
    assert len(rounds) <= 2


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_profile_edit_conflicts_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r.seq, r.field): (r.researcher_id, r.value, r.reason) for r in maintenance.profile_edit_conflicts(spark, tables).collect()}
    people = read_table(spark, tables, "researchers").collect()
    ids = {r.id for r in people}
    expected = {}
    patches = [p for p in _log(spark, tables, "researcher") if p.researcher_id in ids]
    for i, p in enumerate(patches):
        f = _fields(p)
        for k in ("researcher_name", "email"):
            v = f.get(k)
            if v is None:
                continue
            if any(getattr(r, k) == v and r.id != p.researcher_id for r in people):
                expected[(p.seq, k)] = (p.researcher_id, v, "taken")
            elif any(_fields(q).get(k) == v and q.researcher_id != p.researcher_id for q in patches[:i]):
                expected[(p.seq, k)] = (p.researcher_id, v, "batch_duplicate")
    assert got == expected


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_apply_follow_events_equals_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = set(map(tuple, maintenance.apply_follow_events(spark, tables).collect()))
    ids = {r.id for r in read_table(spark, tables, "researchers").collect()}
    edges = {(r.follower_id, r.followed_id) for r in read_table(spark, tables, "follows").collect()}
    events = {r.id: r for r in read_table(spark, tables, "activity_events").collect() if r.kind in ("follow", "unfollow")}
    for e in sorted(events.values(), key=lambda e: (e.ts, e.id)):
        pair = (e.researcher_id, e.target_id)
        if e.kind == "follow" and e.researcher_id in ids and e.target_id in ids and e.researcher_id != e.target_id:
            edges.add(pair)
        elif e.kind == "unfollow":
            edges.discard(pair)
    assert got == edges


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_append_posts_equals_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.id: tuple(r) for r in maintenance.append_posts(spark, tables).collect()}
    posts = {r.id: (r.id, r.body, r.language, r.timestamp, r.researcher_id) for r in read_table(spark, tables, "posts").collect()}
    ids = {r.id for r in read_table(spark, tables, "researchers").collect()}
    for a in _log(spark, tables, "post"):
        if a.op != "add":
            continue
        f = _fields(a)
        body = f.get("body")
        if body is None or not body.strip() or len(body) > 140 or f.get("researcher_id") not in ids:
            continue
        if a.post_id is None or a.post_id in posts:
            continue
        posts[a.post_id] = (a.post_id, body, f.get("language"), a.ts, f.get("researcher_id"))
    assert len(got) == len(posts)
    assert got == {k: (v[0], v[1], v[2], v[3].replace(tzinfo=None), v[4]) for k, v in posts.items()}


def _replay_upserts(catalog_rows, requests):
    rows = [dict(r) for r in catalog_rows]
    values = ("panther_id", "tigrfam_id", "wikigene_name", "gene_description")
    report = {}
    for q in requests:
        f = _fields(q)
        g, h = f.get("gene_stable_id"), f.get("hgnc_id")
        if h is not None and not str(h).strip():
            h = None
        new = {v: f.get(v) for v in values}
        if g is None or not g.strip():
            report[q.seq] = (g, h, "refused", 0)
            continue
        hits = [r for r in rows if r["gene_stable_id"] == g and r["hgnc_id"] == h]
        if not hits:
            rows.append({"gene_stable_id": g, "hgnc_id": h, **new, "updated_at": q.ts.replace(tzinfo=None)})
            report[q.seq] = (g, h, "added", 0)
        else:
            changed = any(any(r[v] != new[v] for v in values) for r in hits)
            for r in hits:
                r.update(new, updated_at=r["updated_at"] if all(r[v] == new[v] for v in values) else q.ts.replace(tzinfo=None))
            report[q.seq] = (g, h, "updated" if changed else "unchanged", len(hits))
    return rows, report


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_upsert_annotations_equals_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    g, a = maintenance.gene_inputs(spark, tables)
    cat = catalog.annotation_catalog(a, dt.datetime(2023, 1, 1))
    requests = ops.annotation_requests(read_table(spark, tables, "change_log"))
    report, snapshot = ops.upsert_annotations(cat.drop("pid_suffix"), requests)
    cols = ("gene_stable_id", "hgnc_id", "panther_id", "tigrfam_id", "wikigene_name", "gene_description", "updated_at")
    start = [{c: r[c] for c in cols} for r in cat.collect()]
    rows, expected = _replay_upserts(start, _log(spark, tables, "annotation"))
    assert {r.seq: (r.gene_stable_id, r.hgnc_id, r.action, r.matched) for r in report.collect()} == expected
    snap = snapshot.collect()
    assert len(snap) == len(rows) and len({r.id for r in snap}) == len(snap)
    assert Counter(tuple(r[c] for c in cols) for r in snap) == Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("slots", [1, ops.KEY_SLOTS])
def test_unnamed_catalog_rows_bypass_the_join(spark, scratch, monkeypatch, slots):
    """Rows that no request can match come straight from the stored catalog; sharing a slot with a requested key changes nothing."""
    monkeypatch.setattr(ops, "KEY_SLOTS", slots)
    then, now = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    rows = [("G1", "H1", "a"), ("G1", "H1", "b"), ("G1", None, "a"), ("G2", None, "a"), (None, "H1", "a"), (None, None, "a"), ("", "", "a")]
    fields = "gene_stable_id string, hgnc_id string, panther_id string, tigrfam_id string, wikigene_name string, gene_description string"
    spark.createDataFrame([(i, g, h, p, None, None, None, then, then) for i, (g, h, p) in enumerate(rows, 1)],
                          f"id long, {fields}, created_at timestamp, updated_at timestamp").write.parquet(f"{scratch}/catalog")
    requests = spark.createDataFrame([(1, now, "G1", "H1", "b", None, None, None), (2, now, "G2", None, "c", None, None, None),
                                      (3, now, "G3", None, "d", None, None, None), (4, now, None, "H1", "e", None, None, None)], f"seq long, ts timestamp, {fields}")
    report, snapshot = ops.upsert_annotations(spark.read.parquet(f"{scratch}/catalog"), requests)
    assert sorted((r.seq, r.action, r.matched) for r in report.collect()) == [(1, "updated", 2), (2, "updated", 1), (3, "added", 0), (4, "refused", 0)]
    assert {r.id: (r.gene_stable_id, r.hgnc_id, r.panther_id, r.updated_at) for r in snapshot.collect()} == {
        1: ("G1", "H1", "b", now), 2: ("G1", "H1", "b", then), 3: ("G1", None, "a", then), 4: ("G2", None, "c", now),
        5: (None, "H1", "a", then), 6: (None, None, "a", then), 7: ("", "", "a", then), 8: ("G3", None, "d", now)}
    assert snapshot.inputFiles()


def test_requests_are_applied_once(spark, small, scratch):
    _, a = maintenance.gene_inputs(spark, small)
    catalog.annotation_catalog(a, dt.datetime(2023, 1, 1)).write.parquet(f"{scratch}/step={0:010d}/gene_annotation")
    requests = ops.annotation_requests(read_table(spark, small, "change_log"))
    first, rest = requests.filter("seq % 2 = 0"), requests.count()
    assert maintenance.update_annotation_catalog(spark, scratch, first).count() == first.count()
    assert maintenance.update_annotation_catalog(spark, scratch, requests).count() == rest - first.count()
    assert maintenance.update_annotation_catalog(spark, scratch, requests).count() == 0
    assert len(os.listdir(scratch)) == 3


def test_catalog_ids_unique_and_reload_replaces(spark, odd, scratch):
    g, a = maintenance.gene_inputs(spark, odd)
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    folder = os.path.join(scratch, "catalog")
    first = sorted(map(tuple, catalog.load_catalog_into(spark, g, a, folder, when).collect()))
    gene_rows = sorted(map(tuple, catalog.current_catalog(spark, folder)[0].collect()))
    second = sorted(map(tuple, catalog.load_catalog_into(spark, g, a, folder, when).collect()))
    assert first == second
    assert sorted(map(tuple, catalog.current_catalog(spark, folder)[0].collect())) == gene_rows
    assert len({r[0] for r in gene_rows}) == len(gene_rows)
    assert all(v not in NA_TOKENS for r in gene_rows for v in r[1:6] if isinstance(v, str))


SQL_CASES = [
    (maintenance.apply_follow_events, maintenance.APPLY_FOLLOW_EVENTS_SQL),
    (maintenance.append_posts, maintenance.APPEND_POSTS_SQL),
    (maintenance.profile_edit_conflicts, maintenance.PROFILE_EDIT_CONFLICTS_SQL),
    (maintenance.send_messages, maintenance.SEND_MESSAGES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_replays_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unread_after_reads_sql(spark, request, folder):
    from helixnet.operators import messaging

    tables = request.getfixturevalue(folder)
    researchers = read_table(spark, tables, "researchers")
    advanced = ops.advance_markers(researchers, read_table(spark, tables, "activity_events"))
    got = messaging.unread_counts(advanced, read_table(spark, tables, "messages"))
    assert_same(rows_of(got), duckdb_rows(maintenance.UNREAD_AFTER_READS_SQL, tables))


def test_gene_catalog_pages_cover_the_catalog(spark, odd):
    first = catalog.gene_catalog_page(spark, odd, page=1, size=50).collect()
    total = first[0].total_items
    g, _ = maintenance.gene_inputs(spark, odd)
    assert total == g.dropDuplicates().count()
    assert [r.rank for r in first] == list(range(1, 51))
    assert first[0].has_next and not first[0].has_prev
    ids = [r.id for r in first]
    assert ids == sorted(ids, reverse=True) and ids[0] == total
    last_page = first[0].total_pages
    tail = catalog.gene_catalog_page(spark, odd, page=last_page, size=50).collect()
    assert len(tail) == total - 50 * (last_page - 1) and not tail[0].has_next
    assert catalog.gene_catalog_page(spark, odd, page=last_page + 1, size=50).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refreshed_gene_report_equals_a_new_one(spark, request, folder, scratch):
    """The old report less the lost rows plus the gained ones is the report of the updated catalog; a second time changes nothing."""
    tables = request.getfixturevalue(folder)
    genes, annotations = gene_inputs(spark, tables)
    requests = ops.annotation_requests(read_table(spark, tables, "change_log"))
    _, catalog = ops.upsert_annotations(annotation_catalog(annotations, maintenance.DEFAULT_LOAD_TIME).drop("pid_suffix"), requests)

    def report(of):
        return gene_ops.final_rows(gene_ops.join_genes_annotations(dedup.distinct_rows(genes), dedup.distinct_rows(gene_ops.clean_annotations(of.select(*ANNOTATION_COLUMNS)))))

    old, new = rows_of(report(annotations)), rows_of(report(catalog))
    changes = {kind: rows_of(maintenance.refresh_gene_results(spark, tables).filter(F.col("change") == kind).drop("change")) for kind in ("gained", "lost")}
    assert changes == {"gained": new - old, "lost": old - new} and changes["gained"]
    _, updated = maintenance.refresh_report(genes, annotations, requests, report(annotations), f"{scratch}/first")
    written = spark.read.parquet(f"{scratch}/first/final_results")
    assert rows_of(written) == new
    again, _ = maintenance.refresh_report(genes, updated, requests, written, f"{scratch}/second")
    assert again.count() == 0
