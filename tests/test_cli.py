import os

from helixnet.__main__ import main, named_query
from helixnet.plans import network


def test_named_query_lookup():
    assert named_query("follow_degrees") is network.follow_degrees


def test_cli_annotate_and_query(spark, small, scratch, capsys):
    g, a = os.path.join(scratch, "genes.csv"), os.path.join(scratch, "annotations.tsv")
    with open(g, "w") as f:
        f.write("gene_stable_id,gene_type,gene_name,hgnc_name,hgnc_id\nG1,coding,n,h,H1\nG1,coding,n,h,H1\n")
    with open(a, "w") as f:
        f.write("gene_stable_id\thgnc_id\tpanther_id\ttigrfam_id\twikigene_name\tgene_description\n"
                "G1\tH1\tP1\tTIGR00001\tw\td\n")
    assert main(["annotate", "--genes", g, "--annotations", a, "--output", os.path.join(scratch, "out")]) == 0
    assert "genes: unique 1, duplicate 1" in capsys.readouterr().out
    assert main(["query", "post_counts", small, os.path.join(scratch, "counts")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "counts")).count() > 0
