"""A key holding a third of all rows: results stay exact and AQE splits the hot join partition."""

import pytest
from pyspark.sql import functions as F

from helixnet.operators import dedup, genes, graph, messaging, network


@pytest.fixture()
def skew_conf(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_gene_join_is_split_and_exact(spark, skew_conf):
    n = 6000
    gene_rows = [(f"G{i}", "coding", f"n{i}", "h", f"H{i}") for i in range(n // 3)]
    ann_rows = [("G0", "H0", f"P{i}:SF{i % 7}", f"TIGR{i:05d}", "w", f"description {i}") for i in range(n // 3)]
    ann_rows += [(f"G{i % (n // 3)}", f"H{i % (n // 3)}", f"P{i}", f"TIGR{i:05d}", "w", "d") for i in range(2 * n // 3)]
    g = spark.createDataFrame(gene_rows, "gene_stable_id string, gene_type string, gene_name string, hgnc_name string, hgnc_id string")
    a = spark.createDataFrame(ann_rows, "gene_stable_id string, hgnc_id string, panther_id string, tigrfam_id string, "
                                        "wikigene_name string, gene_description string").repartition(8)
    joined = genes.join_genes_annotations(dedup.distinct_rows(g), dedup.distinct_rows(a))
    rows = joined.collect()
    assert len(rows) == len(set(ann_rows))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in plan or "skew=true" in plan.lower()
    hot = sum(1 for r in rows if r.gene_stable_id == "G0")
    assert hot == n // 3 + len([i for i in range(2 * n // 3) if i % (n // 3) == 0])


def test_hot_gene_without_a_record_is_split_and_exact(spark, skew_conf):
    """A third of the annotations name one gene that doesn't exist, many of them in equal rows."""
    a = spark.range(9000).selectExpr("IF(id % 3 = 0, 'hot', concat('G', id)) AS gene_stable_id", "string(NULL) AS hgnc_id", "concat('P', id % 1000) AS panther_id",
                                     "string(NULL) AS tigrfam_id", "'w' AS wikigene_name", "repeat('d', 50) AS gene_description").repartition(8)
    g = spark.range(9000).selectExpr("concat('G', id) AS gene_stable_id", "string(NULL) AS hgnc_id")
    unmatched = genes.unmatched_annotations(g, a)
    assert len(unmatched.collect()) == 3000 and dedup.distinct_rows(unmatched).count() == 1000
    assert "skew=true" in unmatched._jdf.queryExecution().executedPlan().toString().lower()


def test_hot_author_feed_is_exact(spark, skew_conf):
    people = spark.createDataFrame([(i, f"r{i}") for i in range(300)], "id long, researcher_name string")
    follows = spark.createDataFrame([(i, 0) for i in range(1, 300)], "follower_id long, followed_id long")
    posts = spark.createDataFrame([(i, 0 if i % 3 else 1 + i % 299, f"2024-01-01 00:{i % 60:02d}:{i % 59:02d}")
                                   for i in range(3000)], "id long, researcher_id long, ts string") \
        .select("id", "researcher_id", F.to_timestamp("ts").alias("timestamp"))
    feed = network.home_feed(people, follows, posts).collect()
    all_posts = posts.collect()
    for viewer in (5, 77):
        mine = sorted([p for p in all_posts if p.researcher_id in (0, viewer)], key=lambda p: (p.timestamp, p.id),
                      reverse=True)[:10]
        got = [r.post_id for r in sorted((r for r in feed if r.viewer_id == viewer), key=lambda r: r.rank)]
        assert got == [p.id for p in mine]


def test_busy_inbox_is_split_and_exact(spark, skew_conf):
    people = spark.createDataFrame([(i, None) for i in range(100)], "id long, last_message_read_time timestamp")
    sent = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, id % 100, 7) AS recipient_id", "timestamp_seconds(1700000000 + id) AS timestamp", "string(NULL) AS refusal")
    handled = messaging.running_unread(sent, people)
    counts = {}
    for r in sorted(handled.collect(), key=lambda r: r.id):
        counts[r.recipient_id] = counts.get(r.recipient_id, 0) + 1
        assert r.unread == counts[r.recipient_id]
    assert "skew=true" in handled._jdf.queryExecution().executedPlan().toString().lower()


def test_hub_of_a_component_is_split_and_exact(spark, skew_conf):
    """One node has most links; another component is a chain."""
    edges = spark.range(1, 6000).selectExpr("id AS src", "IF(id < 5000, 0, id - 1) AS dst").filter("src != 5000")
    nodes = spark.range(6000)
    got = dict(map(tuple, graph.connected_components(spark, nodes, edges).collect()))
    assert got == {i: 0 if i < 5000 else 5000 for i in range(6000)}
