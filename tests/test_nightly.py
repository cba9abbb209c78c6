"""The nightly run loads all tables or none, once, and reports what they hold."""

import math
from collections import Counter

import pytest

from candyfloss import jobs
from candyfloss.plans import daily, imports, leads, nightly
from candyfloss.sources.tables import load_table

from oracle import assert_same_rows

LOADED = ["shop_sales", "campaign_daily", "leads", "customer_attribution"]


def _rows(spark, location):
    return {name: sorted(map(str, load_table(spark, location, name).collect())) for name in LOADED}


def _expected(spark, location):
    """The report summed row by row from the single jobs' results."""
    def rows(name):
        return load_table(spark, location, name).collect()

    spend, sold = Counter(), {}
    for r in daily.refresh_campaign_daily(spark, location).collect():
        spend[r["campaign_id"]] += r["cost"]
    forms = Counter(r["channel_code"] for r in [*rows("leads"), *leads.ingest_lead_posts(spark, location).collect()])
    for r in [*rows("shop_sales"), *imports.import_sales_uploads(spark, location).collect()]:
        sold.setdefault(r["promo_code"], []).append(r["amount"])
    campaigns = rows("campaigns")
    for channel in rows("channels"):
        own = [c for c in campaigns if c["channel_id"] == channel["id"]]
        cost = sum(spend[c["id"]] for c in own)
        amounts = [a for code in {c["promo_code"] for c in own if c["promo_code"]} for a in sold.get(code, [])]
        roi = math.floor(float(sum(amounts) - cost) / float(cost) * 100 + 0.5) if cost > 0 else None
        yield (channel["id"], channel["code"], float(cost), forms[channel["code"]], len(amounts),
               float(sum(amounts)), None if roi is None else float(roi))


def test_report_and_rerun(spark, small, tmp_path):
    target = str(tmp_path / "added")
    first = nightly.nightly_refresh(spark, small, target).collect()
    assert_same_rows(first, list(_expected(spark, small)))
    loaded = _rows(spark, (small, target))
    assert_same_rows(nightly.nightly_refresh(spark, small, target).collect(), first)
    assert _rows(spark, (small, target)) == loaded


def test_a_run_that_stops_halfway_counts_for_nothing(spark, small, tmp_path, monkeypatch):
    target = str(tmp_path / "added")
    before = _rows(spark, small)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_add_leads", stop)
        with pytest.raises(RuntimeError):
            jobs.nightly_refresh(spark, small, target)
    assert _rows(spark, (small, target)) == before
    jobs.nightly_refresh(spark, small, target)
    after = _rows(spark, (small, target))
    assert all(len(after[name]) > len(before[name]) for name in LOADED)
