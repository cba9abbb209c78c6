"""One bad value rejects its own row; the others go through.

The requests, posts and uploads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from candyfloss.operators import imports, reports
from candyfloss.sources import feeds
from candyfloss.sources.tables import schema_of

NOW = dt.datetime(2026, 1, 5, 12)


def rows(spark, table, values):
    """A table of which only some columns are given."""
    names = schema_of(table).names
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema_of(table))


def requests(spark, action, bodies):
    return rows(spark, "change_requests", [
        {"request_id": i, "received_at": NOW, "action": action, "campaign_id": 1, "lead_id": 1,
         "body": json.dumps(body)}
        for i, body in enumerate(bodies, 1)
    ])


def test_oversized_sale_and_feed_cost(spark):
    upload = rows(spark, "csv_uploads", [{
        "upload_id": 1, "kind": "sales", "received_at": NOW,
        "body": "date;amount\n2026-01-01;5\n2026-01-01;1000000000000\n",
    }])
    lines = imports.sales_lines(imports.read_sales_files(upload)).orderBy("line").collect()
    assert [r["reason"] for r in lines] == [None, "too_large"]
    report = "Date\tCost\tImpressions\tClicks\n2026-01-01\t3.5\t1\t1\n2026-01-02\t100000000000000\t1\t1\n"
    payload = rows(spark, "feed_payloads", [{
        "payload_id": 1, "provider": "yandex_direct", "campaign_id": 1, "fetched_at": NOW, "body": report,
    }])
    assert [str(r["cost"]) for r in feeds.direct_rows(payload).collect()] == ["3.50"]


def test_brief_lists_every_campaign(spark):
    stats = spark.createDataFrame(
        [("2026-01", 124, 5, 10, 3, 2)],
        "period_label string, campaigns_count long, total_orders long, total_revenue int, "
        "unique_customers long, orders_with_promo long")
    campaigns = spark.createDataFrame(
        [("2026-01", i, f"c{i}", "web", 10, i, 1, -50.0) for i in range(124)],
        "period string, id long, name string, channel_name string, spent int, revenue int, orders long, "
        "roi_percent double")
    products = spark.createDataFrame([], "period string, rn int, product_id string, revenue int, orders long")
    brief = reports.monthly_briefs(stats, campaigns, products).first()
    assert all(f" c{i} (" in brief["brief"] for i in range(124))
    assert len(json.loads(brief["insights"])["weak_campaigns"]) == 124
