import os

import pytest
from pyspark.sql import functions as F

from helixnet.functions.genes import panther_suffix
from helixnet.operators import dedup, genes
from helixnet.plans import genes as plans
from tests.compare import assert_same, duckdb_rows, rows_of

GENE_SCHEMA = "gene_stable_id string, gene_type string, gene_name string, hgnc_name string, hgnc_id string"
ANNOTATION_SCHEMA = ("gene_stable_id string, hgnc_id string, panther_id string, tigrfam_id string, "
                     "wikigene_name string, gene_description string")


def edge_genes(spark):
    rows = [("G1", "coding", "n", "h", "H1")] * 3 + [("G2", "coding", "n", "h", None)] * 2
    rows += [("G3", None, "n", "h", "H3"), ("G4", "lnc", "n", "h", "H4")]
    return spark.createDataFrame(rows, GENE_SCHEMA)


def edge_annotations(spark):
    rows = [
        ("G1", "H1", "P1:SF1", "TIGR00001", "w", "d"),
        ("G1", "H1", "P1", "TIGR00658", "w", "d"),
        ("G2", None, "a:b:c", "TIGR00002", "w", "d"),
        ("G3", "H3", None, None, "w", "d"),
        ("G3", "H3", "P3:", "TIGR00936", "w", "d"),
        ("G4", None, "P4", "TIGR00003", "w", "d"),
    ]
    return spark.createDataFrame(rows, ANNOTATION_SCHEMA)


def test_duplicates_counted_once_per_surplus_copy(spark):
    df = spark.createDataFrame([("gene1",), ("gene2",), ("gene1",)], "gene string")
    counted = dedup.row_copies(df)
    assert dedup.surplus_copies(counted).collect() == [("gene1",)]
    assert dedup.distinct_rows(df).count() == 2
    audit = dedup.copy_audit(counted, "x").first()
    assert (audit.duplicate_rows, audit.unique_rows) == (1, 2)


def test_panther_suffix_cases(spark):
    df = spark.createDataFrame([("PANTHER:001",), ("PANTHER:002",), (None,), ("P3:",), ("a:b:c",), ("P1",)],
                               "panther_id string")
    got = [r[0] for r in df.select(panther_suffix(F.col("panther_id"))).collect()]
    assert got == ["001", "002", None, "", "c", "P1"]


def test_missing_tokens_become_null_and_other_text_is_kept(spark):
    df = spark.createDataFrame([("NA", " NA", "nan", "", "n/a")], "gene_stable_id string, gene_type string, "
                               "gene_name string, hgnc_name string, hgnc_id string")
    row = genes.clean_genes(df).first()
    assert tuple(row) == (None, " NA", None, None, None)


def test_edge_case_join_split(spark):
    g = genes.clean_genes(edge_genes(spark))
    a = genes.clean_annotations(edge_annotations(spark))
    counted = dedup.row_copies(g)
    audit = dedup.copy_audit(counted, "genes").first()
    assert (audit.duplicate_rows, audit.unique_rows) == (3, 4)
    dg, da = dedup.distinct_rows(g), dedup.distinct_rows(a)
    assert sorted(map(tuple, genes.gene_type_counts(dg).collect())) == [("coding", 2), ("lnc", 1)]
    joined = genes.join_genes_annotations(dg, da)
    assert joined.count() == 5
    final = genes.final_rows(joined)
    assert sorted((r.gene_stable_id, r.pid_suffix) for r in final.collect()) == [("G1", "SF1"), ("G2", "c")]
    excluded = genes.excluded_rows(joined)
    assert sorted([(r.gene_stable_id, r.pid_suffix) for r in excluded.collect()],
                  key=lambda t: (t[0], t[1] or "")) == [("G1", "P1"), ("G3", ""), ("G3", None)]
    unmatched = genes.unmatched_annotations(dg, da).collect()
    assert [r.gene_stable_id for r in unmatched] == ["G4"]
    reasons = dict(map(tuple, genes.excluded_reason_counts(joined).collect()))
    assert reasons == {"missing": 1, "TIGR00658": 1, "TIGR00936": 1}


def test_only_unmatched_annotations_are_made_distinct(spark, scratch):
    """Missing keys and repeated rows count as they should, and rows that have a gene are shuffled for the join only."""
    extra = [("G4", "N/A", "P4", "TIGR00003", "w", "d"), (None, None, "P5", None, "w", "d"), (None, None, "P5", "NA", "w", "d"), ("G5", "H1", None, None, None, None)]
    edge_genes(spark).union(spark.createDataFrame([(None, "coding", None, None, None)], GENE_SCHEMA)).write.parquet(f"{scratch}/gene_records.parquet")
    edge_annotations(spark).union(spark.createDataFrame(extra, ANNOTATION_SCHEMA)).write.parquet(f"{scratch}/annotation_records.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = plans.unmatched_annotations(spark, scratch)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect()), key=str) == sorted(
            [("G4", None, "P4", "TIGR00003", "w", "d"), (None, None, "P5", None, "w", "d"), ("G5", "H1", None, None, None, None)], key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1


def test_validate_gene_records_orders_reasons(spark):
    rows = [("  ", "t", "n", "h", "x" * 51), ("G1", "t" * 51, "n", "h", "H1"), ("G2", "t", "n", "h", "H2")]
    out = genes.validate_gene_records(spark.createDataFrame(rows, GENE_SCHEMA)).collect()
    assert [(r.valid, r.reasons) for r in out] == [
        (False, "missing_gene_stable_id,too_long:hgnc_id"), (False, "too_long:gene_type"), (True, "")]


ORACLE_CASES = [
    (plans.join_genes_annotations, plans.JOINED_GENE_ANNOTATIONS_SQL),
    (plans.final_gene_annotations, plans.FINAL_GENE_ANNOTATIONS_SQL),
    (plans.excluded_gene_annotations, plans.EXCLUDED_GENE_ANNOTATIONS_SQL),
    (plans.excluded_reason_counts, plans.EXCLUDED_REASON_COUNTS_SQL),
    (plans.gene_type_counts, plans.GENE_TYPE_COUNTS_SQL),
    (plans.gene_record_audit, plans.GENE_RECORD_AUDIT_SQL),
    (plans.duplicate_gene_rows, plans.DUPLICATE_GENE_ROWS_SQL),
    (plans.duplicate_annotation_rows, plans.DUPLICATE_ANNOTATION_ROWS_SQL),
    (plans.unmatched_annotations, plans.UNMATCHED_ANNOTATIONS_SQL),
    (plans.conflicting_gene_rows, plans.CONFLICTING_GENE_ROWS_SQL),
    (plans.annotation_counts_per_gene, plans.ANNOTATION_COUNTS_PER_GENE_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_gene_queries_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, tables)), duckdb_rows(sql, tables))


def test_etl_job_writes_reports_and_counts_add_up(spark, odd, scratch):
    g, a = plans.gene_inputs(spark, odd)
    out = plans.run_gene_etl(spark, g, a, os.path.join(scratch, "run"))
    joined, final, excluded = out["joined"].count(), out["final"].count(), out["excluded"].count()
    assert joined == final + excluded
    audit = {r.input: r for r in out["audit"].collect()}
    assert audit["genes"].duplicate_rows + audit["genes"].unique_rows == g.count()
    assert audit["final"].unique_rows == final
    written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(
        os.path.join(scratch, "run", "results", "final_results"))
    assert written.count() == final
    assert set(written.columns) == set(out["final"].columns)
    assert {r[0] for r in written.select("hgnc_id_exists").distinct().collect()} <= {"True", "False"}


def test_etl_reads_delimited_files_by_header_name(spark, scratch):
    gdir, adir = os.path.join(scratch, "g.csv"), os.path.join(scratch, "a.tsv")
    with open(gdir, "w") as f:
        # Columns in another order; a quoted NA, a doubled quote and a padded value.
        f.write('hgnc_id,gene_stable_id,gene_type,gene_name,hgnc_name\n')
        f.write('H1,G1,coding,"say ""hi""", pad \n"NA",G2,coding,n,h\n')
    with open(adir, "w") as f:
        f.write("gene_stable_id\thgnc_id\tpanther_id\ttigrfam_id\twikigene_name\tgene_description\n")
        f.write("G1\tH1\tP1:SF1\tTIGR00001\tw\td\nG2\t\tP2\tTIGR00002\tw\td\n")
    out = plans.annotate_gene_files(spark, gdir, adir, os.path.join(scratch, "out"))
    rows = sorted(out["final"].collect())
    assert [(r.gene_stable_id, r.gene_name, r.hgnc_name, r.hgnc_id) for r in rows] == [
        ("G1", 'say "hi"', " pad ", "H1"), ("G2", "n", "h", None)]


def test_missing_input_fails(spark, scratch):
    with pytest.raises(Exception):
        plans.annotate_gene_files(spark, os.path.join(scratch, "none.csv"), os.path.join(scratch, "none.tsv"),
                                  os.path.join(scratch, "out"))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_validate_gene_records_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = plans.validate_gene_records(spark, tables)
    assert_same(rows_of(got), duckdb_rows(plans.VALIDATE_GENE_RECORDS_SQL, tables))
