import pytest
from pyspark.sql import functions as F

from helixnet.plans import database
from helixnet.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows, rows_of


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refused_rows_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(database.prepare_sql_load(spark, tables)), duckdb_rows(database.REFUSED_SQL_ROWS_SQL, tables))


def test_refusals_carry_over_to_rows_that_depend_on_them(spark, small, scratch):
    tables = {name: read_table(spark, small, name).limit(0) for name in database.TEXT_LIMITS}

    def add(name, **values):
        row = spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in tables[name].schema])
        tables[name] = tables[name].unionByName(row)

    # Made-up rows: researcher 2 has the name of 1, researcher 3 the address of 2, who is refused; run 7 belongs to 3.
    add("researchers", id=1, researcher_name="ann", email="a@x.org", about_me="é" * 140)
    add("researchers", id=2, researcher_name="ann", email="b@x.org", about_me="é" * 141)
    add("researchers", id=3, researcher_name="cy", email="b@x.org")
    add("runs", id=7, researcher_id=3, output_dir="runs/a")
    add("runs", id=8, researcher_id=1, output_dir="runs/a")
    add("runs", id=9, researcher_id=1, output_dir="runs/b")
    for row, run in ((20, 7), (21, 8), (22, 9), (23, 99)):
        add("run_results", id=row, run_id=run, gene_type="coding", gene_name=None if row == 23 else "g")
    add("follows", follower_id=1, followed_id=1)
    add("follows", follower_id=1, followed_id=3)
    add("follows", follower_id=1, followed_id=3)
    accepted, refused = database.split_for_database(spark, tables, f"{scratch}/load")
    assert sorted(map(tuple, refused.collect())) == [
        ("follows", "1:3", "orphan"), ("researchers", "2", "too_long,taken"), ("researchers", "3", "taken"), ("run_results", "20", "orphan"),
        ("run_results", "21", "orphan"), ("run_results", "23", "missing,orphan"), ("runs", "7", "orphan"), ("runs", "8", "taken")]
    assert {name: rows.count() for name, rows in accepted.items()} == {
        "researchers": 1, "runs": 1, "follows": 1, "posts": 0, "messages": 0, "tasks": 0, "run_results": 1}
    assert accepted["runs"].columns == tables["runs"].columns
