import pytest
from pyspark.sql import functions as F

from helixnet.functions.text import terms
from helixnet.operators import search as ops
from helixnet.plans import post_index, search
from tests.compare import assert_same, duckdb_rows, rows_of

ORACLE_CASES = [
    (search.current_postings, search.POST_INDEX_SQL),
    (search.build_search_index, search.POST_INDEX_SQL),
    (search.update_search_index, search.UPDATED_POST_INDEX_SQL),
    (search.search_posts, search.SEARCH_POSTS_SQL),
    (search.search_post_rows, search.SEARCH_POST_ROWS_SQL),
    (search.search_posts_batch, search.SEARCH_POSTS_BATCH_SQL),
    (search.search_stored_index, search.SEARCH_STORED_INDEX_SQL),
    (search.approx_frequent_terms, search.FREQUENT_TERMS_EXACT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_search_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def test_terms_split_on_punctuation(spark):
    got = spark.createDataFrame([("It's 3.5 Über-Gene",)], "b string").select(terms(F.col("b"))).first()[0]
    assert got == ["it", "s", "3", "5", "über", "gene"]


def test_search_totals_and_paging(spark):
    posts = spark.createDataFrame([(i, "gene word" if i <= 5 else "other") for i in range(1, 9)], "id long, body string")
    page2 = ops.search(spark, posts, "GENE", page=2, size=2).collect()
    assert [(r.rank, r.total) for r in page2] == [(3, 5), (4, 5)]
    assert ops.search(spark, posts, "absent", 1, 2).count() == 0
    assert ops.search(spark, posts, "!!", 1, 2).count() == 0


def _replay(posts, changes):
    state = {r.id: r.body for r in posts}
    for c in sorted(changes, key=lambda c: c.seq):
        if c.post_id is None:
            continue
        if c.op == "add":
            state[c.post_id] = c.body
        elif c.op == "update":
            if c.post_id in state and c.has_body:
                state[c.post_id] = c.body
        elif c.op == "delete":
            state.pop(c.post_id, None)
    return state


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_applied_changes_equal_a_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    posts = search._posts(spark, tables)
    changes = ops.post_changes(search.read_table(spark, tables, "change_log"))
    got = {r.id: r.body for r in ops.apply_post_changes(posts, changes).collect()}
    assert got == _replay(posts.collect(), changes.collect())


def test_updated_index_equals_fresh_index(spark, odd):
    posts = search._posts(spark, odd)
    changes = ops.post_changes(search.read_table(spark, odd, "change_log"))
    updated = search.update_search_index(spark, odd)
    fresh = ops.postings(ops.apply_post_changes(posts, changes))
    assert_same(rows_of(updated), rows_of(fresh))


def test_late_update_does_not_revive_deleted_post(spark):
    posts = spark.createDataFrame([(1, "old text")], "id long, body string")
    # Made-up change rows: an update arriving after a delete, and an add after that.
    log = spark.createDataFrame([
        (3, "post", "update", 1, '{"body": "late"}'), (2, "post", "delete", 1, None),
        (4, "post", "add", 2, '{"body": "new"}'), (5, "post", "update", 2, '{"language": "en"}'),
        (6, "post", "update", 2, '{"body": null}')],
        "seq long, entity string, op string, post_id long, fields_json string")
    got = {r.id: r.body for r in ops.apply_post_changes(posts, ops.post_changes(log)).collect()}
    assert got == {2: None}


def test_stored_index_search_equals_direct_search(spark, small, scratch):
    posts = search._posts(spark, small)
    post_index.create_index(posts, scratch)
    queries = ["variant assay", "proben daten", "zzz", "!!", "PROBEN daten"]
    for page in (1, 3):
        got = post_index.search_index(spark, scratch, queries, page, 4)
        for query in queries:
            assert_same(rows_of(got.filter(F.col("query") == query).drop("query")), rows_of(ops.search(spark, posts, query, page, 4)))


FIELDS = "seq long, post_id long, op string, has_body boolean, body string"


def test_blocks_that_cannot_reach_the_page_are_skipped(spark, scratch):
    """The best posts lie together; the other blocks hold the common word only, in long posts."""
    posts = spark.range(40 * post_index.BLOCK_POSTS).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare common' WHEN id % 64 = 0 THEN concat('common ', repeat('filler ', 1 + id % 7)) ELSE 'nothing' END AS body")
    post_index.create_index(posts, scratch, buckets=0)
    stored = post_index.StoredSearch(spark, scratch, ["common rare"])
    hits, scored = stored.top(10)
    assert_same(rows_of(hits.join(stored.totals(), "query").select("rank", "post_id", "score", "total")), rows_of(ops.search(spark, posts, "common rare")))
    postings = stored.lists.withColumn("n", F.size("posts"))
    of_scored = postings.join(scored, "block", "left_semi").agg(F.sum("n")).first()[0]
    assert of_scored * 10 < postings.agg(F.sum("n")).first()[0]


def test_an_update_indexes_changed_posts_only(spark, scratch):
    posts = spark.createDataFrame([(i, f"post {i}") for i in range(10, 40)] + [(1, "one gene"), (2, "two genes"), (3, "three")], "id long, body string")
    changes = spark.createDataFrame([(1, 2, "update", True, "new words"), (2, 3, "delete", False, None), (3, 4, "add", True, "gene")], FIELDS)
    post_index.create_index(posts, scratch)
    assert post_index.update_index(spark, scratch, changes) == 3
    added = post_index.current_version(spark, scratch).segments[-1]
    assert {r.post_id for r in spark.read.parquet(f"{added.folder}/blocks").select(F.inline("posts")).collect()} == {2, 4}
    assert post_index.update_index(spark, scratch, changes) == 0
    # A late change takes its place before those applied already.
    more = changes.unionByName(spark.createDataFrame([(4, 2, "update", True, "gene"), (0, 3, "update", True, "late")], FIELDS))
    assert post_index.update_index(spark, scratch, more) == 2
    after = ops.apply_post_changes(posts, more)
    assert_same(rows_of(post_index.stored_postings(spark, scratch)), rows_of(ops.postings(after)))
    got = post_index.search_index(spark, scratch, ["gene"]).drop("query")
    assert_same(rows_of(got), rows_of(ops.search(spark, after, "gene")))


def test_segments_are_merged_as_they_grow(spark, scratch):
    """After every update the index equals a new one, segments stay few, and only touched buckets are rewritten."""
    posts = spark.createDataFrame([(i, f"word{i % 7} common") for i in range(64)], "id long, body string")
    post_index.create_index(posts, scratch, buckets=16)
    changes, seen = [], []
    for step in range(8):
        before = post_index.current_version(spark, scratch).buckets
        new = [(10 * step + i, (step * 5 + i) % 70, op, op != "delete", f"step{step} common") for i, op in enumerate(["update", "delete", "add"])]
        changes += new
        post_index.update_index(spark, scratch, spark.createDataFrame(new, FIELDS))
        version = post_index.current_version(spark, scratch)
        seen.append(len(version.segments))
        assert sum(a != b for a, b in zip(version.buckets, before)) <= 3
    after = ops.apply_post_changes(posts, spark.createDataFrame(changes, FIELDS))
    for _ in range(2):
        assert_same(rows_of(post_index.stored_postings(spark, scratch)), rows_of(ops.postings(after)))
        assert_same(rows_of(post_index.search_index(spark, scratch, ["common step3"]).drop("query")), rows_of(ops.search(spark, after, "common step3")))
        post_index.merge_segments(spark, scratch)
    assert max(seen) <= 5 and len(post_index.current_version(spark, scratch).segments) == 1


def test_index_types(spark, small):
    assert [(f.name, f.dataType.simpleString()) for f in search.current_postings(spark, small).schema.fields] == [
        ("post_id", "bigint"), ("term", "string"), ("tf", "bigint"), ("doc_len", "bigint")]
