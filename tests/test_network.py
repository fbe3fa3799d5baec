import datetime as dt

import numpy as np
import pytest

from helixnet.operators import graph, network
from helixnet.plans import network as plans
from helixnet.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows, rows_of

ORACLE_CASES = [
    (plans.home_feed_page, plans.HOME_FEED_FIRST_PAGE_SQL),
    (plans.author_posts_first_page, plans.AUTHOR_POSTS_FIRST_PAGE_SQL),
    (plans.inbox_first_page, plans.INBOX_FIRST_PAGE_SQL),
    (plans.unread_counts, plans.UNREAD_COUNTS_SQL),
    (plans.unread_count_notifications, plans.UNREAD_COUNT_NOTIFICATIONS_SQL),
    (plans.messages_with_parties, plans.MESSAGES_WITH_PARTIES_SQL),
    (plans.posts_with_authors, plans.POSTS_WITH_AUTHORS_SQL),
    (plans.foreign_language_posts, plans.FOREIGN_LANGUAGE_POSTS_SQL),
    (plans.follow_degrees, plans.FOLLOW_DEGREES_SQL),
    (plans.post_counts, plans.POST_COUNTS_SQL),
    (plans.researcher_profiles, plans.RESEARCHER_PROFILES_SQL),
    (plans.avatar_urls, plans.AVATAR_URLS_SQL),
    (plans.follower_lists, plans.FOLLOWER_LISTS_SQL),
    (plans.following_lists, plans.FOLLOWING_LISTS_SQL),
    (plans.message_pair_follow_flags, plans.MESSAGE_PAIR_FOLLOW_FLAGS_SQL),
    (plans.follow_candidate_counts, plans.FOLLOW_CANDIDATE_COUNTS_SQL),
    (plans.mutual_follows, plans.MUTUAL_FOLLOWS_SQL),
    (plans.friends_of_friends, plans.FRIENDS_OF_FRIENDS_SQL),
    (plans.follow_components, plans.FOLLOW_COMPONENTS_SQL),
    (plans.researcher_directory_page, plans.RESEARCHER_DIRECTORY_PAGE_SQL),
    (plans.researcher_activity_summary, plans.RESEARCHER_ACTIVITY_SUMMARY_SQL),
    (plans.lookup_target_researchers, plans.LOOKUP_TARGET_RESEARCHERS_SQL),
    (plans.daily_activity_counts, plans.DAILY_ACTIVITY_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_network_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def t(s):
    return dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc)


def test_feed_order_for_four_researchers(spark):
    people = spark.createDataFrame([(1, "john"), (2, "susan"), (3, "mary"), (4, "david")], "id long, researcher_name string")
    posts = spark.createDataFrame([(10, 1, t(1)), (20, 2, t(4)), (30, 3, t(3)), (40, 4, t(2))],
                                  "id long, researcher_id long, timestamp timestamp")
    follows = spark.createDataFrame([(1, 2), (1, 4), (2, 3), (3, 4)], "follower_id long, followed_id long")
    feed = network.home_feed(people, follows, posts).collect()
    by_viewer = {}
    for r in sorted(feed, key=lambda r: (r.viewer_id, r.rank)):
        by_viewer.setdefault(r.viewer_id, []).append(r.post_id)
    assert by_viewer == {1: [20, 40, 10], 2: [20, 30], 3: [30, 40], 4: [40]}


def test_feed_later_page_uses_whole_history(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b")], "id long, researcher_name string")
    posts = spark.createDataFrame([(i, 2, t(i)) for i in range(1, 26)], "id long, researcher_id long, timestamp timestamp")
    follows = spark.createDataFrame([(1, 2)], "follower_id long, followed_id long")
    page3 = network.home_feed(people, follows, posts, page=3).filter("viewer_id = 1").collect()
    assert [(r.rank, r.post_id) for r in sorted(page3, key=lambda r: r.rank)] == [(21, 5), (22, 4), (23, 3), (24, 2), (25, 1)]


def test_follow_suggestions_are_valid_complete_and_seeded(spark, small):
    researchers, follows = plans._t(spark, small, "researchers", "follows")
    got = graph.follow_suggestions(researchers, follows, seed=3).collect()
    ids = {r.id for r in researchers.collect()}
    followed = {}
    for e in follows.collect():
        followed.setdefault(e.follower_id, set()).add(e.followed_id)
    per = {}
    for r in got:
        per.setdefault(r.viewer_id, []).append(r.candidate_id)
    for v in ids:
        cands = ids - {v} - followed.get(v, set())
        chosen = per.get(v, [])
        assert len(chosen) == len(set(chosen)) == min(5, len(cands))
        assert set(chosen) <= cands
    again = graph.follow_suggestions(researchers, follows, seed=3).collect()
    assert sorted(again) == sorted(got)
    other = graph.follow_suggestions(researchers, follows, seed=4).collect()
    assert sorted(other) != sorted(got)


def test_follow_suggestions_when_few_candidates(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, researcher_name string")
    follows = spark.createDataFrame([(1, 2), (1, 1)], "follower_id long, followed_id long")
    got = sorted(map(tuple, graph.follow_suggestions(people, follows, seed=1).collect()))
    assert got == [(1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]


def _brute_components(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_follow_components_match_union_find(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.id: r.component_id for r in plans.follow_components(spark, tables).collect()}
    researchers, follows = plans._t(spark, tables, "researchers", "follows")
    ids = [r.id for r in researchers.collect()]
    expected = _brute_components(ids, [(e.follower_id, e.followed_id) for e in follows.collect()])
    assert got == expected


def test_components_on_a_long_path(spark):
    """A path whose smallest node hangs at the far end: 1, n, n-1, ..., 2."""
    n = 1000
    nodes = spark.range(1, n + 3)
    edges = spark.createDataFrame([(1, n), *[(i + 1, i) for i in range(2, n)], (n + 1, n + 2)], "src long, dst long")
    got = {r.id: r.component_id for r in graph.connected_components(spark, nodes, edges).collect()}
    assert got == {**{i: 1 for i in range(1, n + 1)}, n + 1: n + 1, n + 2: n + 1}


@pytest.mark.parametrize("folder", ["small", "odd", "chain"])
def test_influence_solves_its_equation(spark, request, folder):
    if folder == "chain":
        ids, edges = list(range(1, 8)), {(1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (6, 1), (6, 4)}
        people = spark.createDataFrame([(i,) for i in ids], "id long")
        follows = spark.createDataFrame(sorted(edges), "follower_id long, followed_id long")
    else:
        people, follows = (read_table(spark, request.getfixturevalue(folder), t) for t in ("researchers", "follows"))
        ids, edges = sorted({r.id for r in people.collect()}), {(r.follower_id, r.followed_id) for r in follows.collect()}
    at = {v: i for i, v in enumerate(ids)}
    links = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        if a in at and b in at and a != b:
            links[at[b], at[a]] = 1
    out = links.sum(axis=0)
    spread = np.where(out > 0, links / np.maximum(out, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * spread, np.full(len(ids), 0.15 / len(ids)))
    got = {r.id: r.score for r in graph.influence(people, follows).collect()}
    assert len(got) == len(ids)
    np.testing.assert_allclose([got[i] for i in ids], exact, rtol=1e-3)
