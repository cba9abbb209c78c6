"""Jobs write consistent tables, and running them again changes nothing."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candyfloss import jobs
from candyfloss.plans import daily as daily_plans
from candyfloss.plans import leads as lead_plans
from candyfloss.sources.additions import Run
from candyfloss.sources.tables import SCHEMAS, load_table, table_path


def _overlay(spark, base, top, dst):
    """Write every table of ``base``, replaced by ``top``'s version where it has one."""
    import os
    for name in [*SCHEMAS, "change_request_outcomes", "folded_sales"]:
        src = top if os.path.exists(table_path(top, name)) else base
        if os.path.exists(table_path(src, name)):
            spark.read.parquet(table_path(src, name)).write.parquet(table_path(dst, name))


def test_target_must_differ(spark, small):
    with pytest.raises(ValueError):
        jobs.import_sales(spark, small, small + "/")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_of_an_unfinished_run_do_not_count(spark, small, tmp_path):
    added = str(tmp_path / "added")
    leads = load_table(spark, small, "leads")
    Run(spark, added).write(leads, "leads")
    Run(spark, added).finish()
    assert load_table(spark, (small, added), "leads").count() == leads.count()


def test_streamed_sales_equal_the_batch_import(spark, small, tmp_path):
    batch, streamed = str(tmp_path / "batch"), str(tmp_path / "streamed")
    jobs.import_sales(spark, small, batch)
    jobs.stream_sales(spark, small, streamed)
    jobs.stream_sales(spark, small, streamed)
    for name in ("shop_sales", "customer_attribution"):
        assert _same(load_table(spark, (small, batch), name).drop("updated_at"),
                     load_table(spark, (small, streamed), name).drop("updated_at"))


def test_lead_ingest_adds_only_new_rows_and_only_once(spark, small, tmp_path):
    added = str(tmp_path / "added")
    out = jobs.ingest_leads(spark, small, added)
    new = lead_plans.ingest_lead_posts(spark, small).count()
    assert spark.read.parquet(out["leads"]).count() == new > 0
    leads = load_table(spark, (small, added), "leads")
    assert leads.count() == load_table(spark, small, "leads").count() + new
    assert leads.select("id").distinct().count() == leads.count()
    again = jobs.ingest_leads(spark, small, added)
    assert all(spark.read.parquet(path).count() == 0 for path in again.values())


def test_replay_writes_tables(spark, small, tmp_path):
    out = jobs.replay_admin(spark, small, str(tmp_path / "admin"))
    outcomes = spark.read.parquet(out["change_request_outcomes"])
    assert outcomes.count() == load_table(spark, small, "change_requests").count()
    campaigns = spark.read.parquet(out["campaigns"])
    assert campaigns.select("id").distinct().count() == campaigns.count()
    of_campaigns = outcomes.filter(F.col("action").isin("create_campaign", "delete_campaign"))
    counts = {r.outcome: r["count"] for r in of_campaigns.groupBy("outcome").count().collect()}
    stored = load_table(spark, small, "campaigns").count()
    assert campaigns.count() == stored + counts.get("created", 0) - counts.get("deleted", 0)
    deleted = [r.campaign_id for r in of_campaigns.filter("outcome = 'deleted'").collect()]
    if deleted:
        assert campaigns.filter(F.col("id").isin(deleted)).count() == 0
        kept_daily = spark.read.parquet(out["campaign_daily"])
        assert kept_daily.filter(F.col("campaign_id").isin(deleted)).count() == 0

    merged = str(tmp_path / "merged")
    _overlay(spark, small, str(tmp_path / "admin"), merged)
    again = jobs.replay_admin(spark, merged, str(tmp_path / "again"))
    for name in ("campaigns", "leads", "change_request_outcomes"):
        assert _same(spark.read.parquet(again[name]), spark.read.parquet(out[name]))


def test_validate_splits_every_row(spark, odd, tmp_path):
    out = jobs.validate(spark, odd, str(tmp_path / "checked"))
    for name in ("campaigns", "leads", "promo_codes"):
        total = load_table(spark, odd, name).count()
        valid = spark.read.parquet(out[name]).count()
        rejects = spark.read.parquet(out[f"{name}_rejects"])
        assert valid + rejects.count() == total
        assert rejects.filter(F.size("reasons") == 0).count() == 0


def test_seed_channels_job_is_idempotent(spark, small, tmp_path):
    first = str(tmp_path / "first")
    out = jobs.seed_channels(spark, small, first)
    merged = str(tmp_path / "merged")
    _overlay(spark, small, first, merged)
    again = jobs.seed_channels(spark, merged, str(tmp_path / "again"))
    a = sorted(r.code for r in spark.read.parquet(out["channels"]).collect())
    b = sorted(r.code for r in spark.read.parquet(again["channels"]).collect())
    assert a == b and len(a) == len(set(a))


def test_fold_attribution_job_matches_query(spark, small, tmp_path):
    from candyfloss.plans import sales as sales_plans
    out = jobs.fold_attribution(spark, small, str(tmp_path / "attr"))
    written = spark.read.parquet(out["customer_attribution"]).drop("updated_at")
    assert written.exceptAll(sales_plans.update_customer_attribution(spark, small)).count() == 0
    merged = str(tmp_path / "merged")
    _overlay(spark, small, str(tmp_path / "attr"), merged)
    again = jobs.fold_attribution(spark, merged, str(tmp_path / "again"))
    assert _same(spark.read.parquet(again["customer_attribution"]).drop("updated_at"), written)


def test_stream_leads_job_matches_batch_job(spark, small, tmp_path):
    streamed = jobs.stream_leads(spark, small, str(tmp_path / "streamed"))
    batch = jobs.ingest_leads(spark, small, str(tmp_path / "batch"))
    for name in ("leads", "lead_post_outcomes"):
        a = spark.read.parquet(streamed[name])
        b = spark.read.parquet(batch[name])
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


DAILY = ["campaign_id", "date", "cost", "impressions", "clicks", "conversions", "source"]


def test_daily_refresh_equals_the_query_and_applies_nothing_twice(spark, small, tmp_path):
    added = str(tmp_path / "added")
    jobs.refresh_daily(spark, small, added)
    daily = load_table(spark, (small, added), "campaign_daily")
    assert _same(daily.select(*DAILY), daily_plans.refresh_campaign_daily(spark, small))
    assert daily.select("id").distinct().count() == daily.count()
    stored = load_table(spark, small, "campaign_daily")
    kept = daily.join(stored.select("campaign_id", "date", F.col("id").alias("old")), ["campaign_id", "date"])
    assert kept.filter("id <> old").count() == 0

    again = jobs.refresh_daily(spark, small, added)
    assert all(spark.read.parquet(again[name]).count() == 0
               for name in ("applied_daily_inputs", "campaign_daily_months", "spend_upload_reports"))
    assert _same(load_table(spark, (small, added), "campaign_daily"), daily)


def test_import_of_one_day_leaves_other_months_alone(spark, small, tmp_path):
    """The second run's request is made up for the test."""
    location, added = str(tmp_path / "location"), str(tmp_path / "added")
    _overlay(spark, small, small, location)
    jobs.refresh_daily(spark, location, added)
    before = load_table(spark, (location, added), "campaign_daily")
    rows = {tuple(r) for r in before.collect()}
    files = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "added").rglob("*.parquet") if f.is_file()}
    day = before.filter("campaign_id = 1").agg(F.max("date")).first()[0]
    requests = load_table(spark, small, "change_requests")
    (requests.limit(1).select(
        F.lit(10**9).cast("bigint").alias("request_id"), F.lit("2027-01-01").cast("timestamp").alias("received_at"),
        F.lit("enter_daily").alias("action"), F.lit(1).cast("bigint").alias("campaign_id"),
        F.lit(None).cast("bigint").alias("lead_id"), F.lit(None).cast("date").alias("target_date"),
        F.lit(f'{{"date": "{day}", "cost": 77.5}}').alias("body"))
     .write.mode("append").parquet(table_path(location, "change_requests")))
    out = jobs.refresh_daily(spark, location, added)
    months = [r[0] for r in spark.read.parquet(out["campaign_daily_months"]).collect()]
    assert months == [f"{day:%Y-%m}"]
    assert all(f"{r['date']:%Y-%m}" == months[0] for r in spark.read.parquet(out["campaign_daily"]).collect())
    assert all((p := Path(f)).exists() and p.stat().st_mtime_ns == t for f, t in files.items())
    changed = {tuple(r) for r in load_table(spark, (location, added), "campaign_daily").collect()} ^ rows
    assert {(r[1], r[2]) for r in changed} == {(1, day)}
    assert [float(r[3]) for r in changed - rows] == [77.5]


def test_streamed_daily_spend_equals_the_batch_query(spark, small, tmp_path):
    added = str(tmp_path / "added")
    jobs.stream_daily(spark, small, added)
    jobs.stream_daily(spark, small, added)
    daily = load_table(spark, (small, added), "campaign_daily")
    assert _same(daily.select(*DAILY), daily_plans.refresh_campaign_daily(spark, small))
