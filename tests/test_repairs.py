"""Second imports of sales files are found and taken out of sales and customer totals."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from candyfloss import jobs
from candyfloss.operators.repairs import imported_again
from candyfloss.plans import reference_sql
from candyfloss.plans.repairs import repair_sales_history
from candyfloss.sources.tables import SCHEMAS, load_table, table_path

from oracle import assert_same_rows, duckdb_rows
from test_sales_questions import _sales


def _expected(rows, min_lines):
    """Ids of (id, content) rows in stretches that repeat an earlier one, by comparing every pair."""
    ids, lines = zip(*sorted(rows))
    gone = set()
    for start in range(len(rows) - min_lines + 1):
        for before in range(start - min_lines + 1):
            if lines[before:before + min_lines] == lines[start:start + min_lines]:
                gone.update(ids[start:start + min_lines])
    return gone


@pytest.mark.parametrize("min_lines,block_ids", [(1, 1000), (2, 3), (3, 2), (3, 7), (5, 16)])
def test_repeated_stretches_equal_comparing_all_pairs(spark, min_lines, block_ids):
    chance = random.Random(min_lines * block_ids)
    ids = sorted(chance.sample(range(1, 400), 120))
    lines = [chance.choice([1, 2, 3]) for _ in ids]
    lines[70:90] = lines[20:40]
    sales = _sales(spark, [(i, None, datetime(2026, 1, 1), a) for i, a in zip(ids, lines)])
    got = {r["id"] for r in imported_again(sales, min_lines, block_ids).collect()}
    assert got == _expected(list(zip(ids, lines)), min_lines)


def test_null_and_empty_text_differ(spark):
    rows = [(i, phone, datetime(2026, 1, 1), 1) for i, phone in enumerate([None, "", "", None, None, ""])]
    assert {r["id"] for r in imported_again(_sales(spark, rows), 2).collect()} == {4, 5}
    assert imported_again(_sales(spark, []), 2).collect() == []


@pytest.fixture(scope="module")
def doubled(spark, small, tmp_path_factory):
    """The tables with a third of the sales imported a second time, made up for the test."""
    location = str(tmp_path_factory.mktemp("doubled"))
    for name in SCHEMAS:
        rows = load_table(spark, small, name)
        if name == "shop_sales":
            highest = rows.agg(F.max("id")).first()[0]
            rows = rows.unionByName(rows.filter(F.col("id") <= highest / 3).withColumn("id", F.col("id") + highest))
        rows.coalesce(1).write.parquet(table_path(location, name))
    return location


def test_repair_gives_the_tables_without_the_second_import(spark, small, doubled, tmp_path):
    """The stored sales hold a file that was imported twice themselves, which goes as well."""
    counts, targets = [], [str(tmp_path / "once"), str(tmp_path / "doubled")]
    for location, target in zip((small, doubled), targets):
        got = repair_sales_history(spark, location, target)
        assert_same_rows(got.collect(), duckdb_rows(location, reference_sql("repair_sales_history")))
        counts.append(load_table(spark, location, "shop_sales").count())
        assert counts[-1] == sum(spark.read.parquet(table_path(target, name)).count()
                                 for name in ("shop_sales", "removed_sales"))
    assert counts[1] > counts[0]
    once, again = (load_table(spark, target, "shop_sales").collect() for target in targets)
    assert_same_rows(once, again)


def test_repair_takes_back_what_was_folded_in(spark, doubled, tmp_path):
    """Sales folded into the customer state before the repair are neither lost nor added twice."""
    folded, location = jobs.fold_attribution(spark, doubled, str(tmp_path / "folded")), str(tmp_path / "all")
    for name in SCHEMAS:
        spark.read.parquet(folded.get(name, table_path(doubled, name))).write.parquet(table_path(location, name))
    spark.read.parquet(folded["folded_sales"]).write.parquet(table_path(location, "folded_sales"))
    got = repair_sales_history(spark, location)
    assert_same_rows(got.collect(), repair_sales_history(spark, doubled).collect())
