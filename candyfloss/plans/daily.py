"""Campaign-by-day queries: each write path on its own and all of them merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyfloss.operators import daily as op
from candyfloss.operators import imports
from candyfloss.session import pin_utc
from candyfloss.sources import feeds
from candyfloss.sources.tables import Tables


def _tables(spark: SparkSession, location: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, location)


def _result(merged: DataFrame) -> DataFrame:
    return merged.select(*op.DAILY_COLUMNS)


def _fold(t: Tables, writes: DataFrame) -> DataFrame:
    ok, _ = op.known_campaign_writes(writes, t.campaigns)
    return op.merge_daily(t.campaign_daily, ok)


def import_spend_uploads(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table after applying every spend upload, in upload
    and line order."""
    t = _tables(spark, location)
    lines = imports.accepted_spend_lines(imports.spend_lines(imports.read_spend_files(t.csv_uploads, t.campaigns)))
    return _result(_fold(t, op.spend_file_writes(lines, by_arrival=False)))


def _feed_sync(spark: SparkSession, location: str, reader) -> DataFrame:
    t = _tables(spark, location)
    return _result(_fold(t, op.feed_writes(reader(t.feed_payloads), by_arrival=False)))


def sync_direct_spend(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table after the search-ads report syncs."""
    return _feed_sync(spark, location, feeds.direct_rows)


def sync_vk_spend(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table after the social-ads statistics syncs."""
    return _feed_sync(spark, location, feeds.vk_rows)


def sync_metrika_traffic(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table after the web-analytics traffic syncs."""
    return _feed_sync(spark, location, feeds.metrika_rows)


def sync_instagram_reach(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table after the photo-feed reach syncs."""
    return _feed_sync(spark, location, feeds.instagram_rows)


def enter_daily_manual(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table after the manual spend entries, in request order."""
    t = _tables(spark, location)
    entries = op.manual_entries(t.change_requests, t.campaigns)
    return _result(op.merge_daily(t.campaign_daily, op.manual_writes(entries, by_arrival=False)))


def delete_daily_entries(spark: SparkSession, location: str) -> DataFrame:
    """The campaign-by-day table without the keys named by delete requests."""
    t = _tables(spark, location)
    keys = (t.change_requests.filter(F.col("action") == F.lit("delete_daily"))
            .select("campaign_id", F.col("target_date").alias("date")))
    return t.campaign_daily.join(keys, op.KEY, "left_anti").select(*op.DAILY_COLUMNS)


def all_daily_writes(spend_lines: DataFrame, payloads: DataFrame, requests: DataFrame,
                     campaigns: DataFrame) -> DataFrame:
    """Every write to the campaign-by-day table, ordered by arrival time."""
    parts = [
        op.spend_file_writes(imports.accepted_spend_lines(spend_lines)),
        op.feed_writes(feeds.daily_feed_rows(payloads)),
        op.manual_writes(op.manual_entries(requests, campaigns)),
        op.delete_writes(requests),
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_campaign_daily(spark: SparkSession, location: str) -> DataFrame:
    """Spend files, feed syncs, manual entries and deletions merged in arrival
    order into one campaign-by-day table."""
    t = _tables(spark, location)
    lines = imports.spend_lines(imports.read_spend_files(t.csv_uploads, t.campaigns))
    return _result(_fold(t, all_daily_writes(lines, t.feed_payloads, t.change_requests, t.campaigns)))


def reconcile_ad_spend(spark: SparkSession, location: str) -> DataFrame:
    """Stored daily ad spend beside what the providers last reported for the day."""
    t = _tables(spark, location)
    reported = feeds.provider_rows(t.feed_payloads, op.SPEND_PROVIDERS)
    return op.reconcile_ad_spend(reported, t.campaign_daily, t.campaigns)
