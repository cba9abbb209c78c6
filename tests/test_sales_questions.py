"""Sales questions on small made-up rows: month lists, repeated imports, shared phones."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from candyfloss.operators import sales as op
from candyfloss.plans import sales as plans
from candyfloss.sources.tables import load_table, schema_of

NOON = datetime(2026, 1, 31, 12)


def _sales(spark, rows):
    """Sales of (id, phone, sold_at, amount)."""
    return spark.createDataFrame([
        (i, f"{t:%Y-%m}", None, "p", Decimal(a), Decimal(0), Decimal(a), Decimal(1), None, phone, t)
        for i, phone, t, a in rows], schema_of("shop_sales"))


def test_months_without_sales_are_zero(spark, small):
    every = {r["period"]: tuple(r) for r in plans.month_sales_stats(spark, small).collect()}
    known = max(every)
    got = {r["period"]: tuple(r) for r in plans.month_sales_stats(spark, small, ["1999-12", known, known]).collect()}
    assert got == {"1999-12": ("1999-12", 0, 0, 0, 0), known: every[known]}


def test_every_repeat_pairs_with_the_nearest_earlier_row(spark):
    ids = [1, 2, 5, 9, 10, 11, 25, 40, 41]
    equal = _sales(spark, [(i, "79990000000", NOON, 5) for i in ids] + [(3, None, NOON, 5), (30, None, NOON, 5)])
    expected = {}
    for before, own in [*zip(ids, ids[1:]), (3, 30)]:
        expected.setdefault(own - before, []).append(own)
    for block_ids in (4, 10, 1000):
        got = op.repeated_imports(equal, block_ids).collect()
        assert sorted(map(tuple, got)) == sorted(
            (shift, len(own), min(own), max(own), 5 * len(own)) for shift, own in expected.items())


def test_repeats_add_up(spark, odd):
    sales = load_table(spark, odd, "shop_sales")
    pairs = op.repeated_imports(sales).agg(F.sum("sales")).first()[0] or 0
    assert pairs == sales.count() - sales.drop("id").distinct().count()


def test_equal_customers_get_equal_grades(spark):
    amounts = [1] * 7 + [20, 20, 300, 4000, 4001, 4009, 50000] + [-3]
    rows = [(i, f"7999{i:07}", NOON + timedelta(days=i // 5), a) for i, a in enumerate(amounts)]
    got = op.customer_segments(_sales(spark, rows + [(99, None, NOON, 1)])).collect()
    assert len(got) == len(amounts)
    for r in got:
        assert r["monetary"] == 1 + 5 * sum(a < r["revenue"] for a in amounts) // len(amounts)
        days = [t.date() for _, _, t, _ in rows]
        assert r["recency"] == 1 + 5 * sum(d < r["last_purchase"] for d in days) // len(days)
        assert r["frequency"] == 1
    assert op.customer_segments(_sales(spark, [])).collect() == []
