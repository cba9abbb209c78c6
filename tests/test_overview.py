import datetime as dt

from pyspark.sql import functions as F

from candyfloss.operators.overview import report_period
from candyfloss.plans import overview, reference_sql

from oracle import PERIOD, assert_same_rows, duckdb_rows


def test_channel_overview_matches_sql(spark, medium):
    got = overview.channel_overview(spark, medium, **PERIOD).collect()
    want = duckdb_rows(medium, reference_sql("channel_overview"))
    assert_same_rows(got, want, ordered=True)


def test_overview_totals_matches_sql(spark, medium):
    got = overview.overview_totals(spark, medium, **PERIOD).collect()
    want = duckdb_rows(medium, reference_sql("overview_totals"))
    assert_same_rows(got, want)


def test_overview_totals_empty_range_gives_one_row(spark, small):
    rows = overview.overview_totals(spark, small, "1990-01-01", "1990-01-31").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.spend, r.leads, r.won, r.cpl, r.roas) == (0, 0, 0, None, None)


def test_by_month_sums_to_whole_span(spark, small):
    by_month = overview.channel_overview_by_month(spark, small)
    whole = overview.channel_overview(spark, small, "0001-01-01", "9999-12-31")
    sums = by_month.groupBy("channel_code").agg(
        *(F.sum(c).alias(c) for c in ("spend", "leads", "won", "revenue")))
    a = {r.channel_code: (r.spend, r.leads, r.won, r.revenue) for r in sums.collect()}
    b = {r.channel_code: (r.spend, r.leads, r.won, r.revenue) for r in whole.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert [float(x) for x in a[k]] == [float(x) for x in b[k]]


def test_each_missing_or_malformed_bound_takes_its_own_default():
    today = dt.date(2025, 3, 17)
    assert report_period(today=today) == ("2025-03-01", "2025-03-17")
    assert report_period("2024-05-02", None, today) == ("2024-05-02", "2025-03-17")
    assert report_period("yesterday", "2025-02-30", today) == ("2025-03-01", "2025-03-17")
    assert report_period("2024-5-2", "2026-1-31", today) == ("2025-03-01", "2025-03-17")
    assert report_period(None, "2026-01-31", today) == ("2025-03-01", "2026-01-31")
