"""Feed payload queries: flattened daily measures and the small API listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.session import pin_utc
from candyfloss.sources import feeds
from candyfloss.sources.tables import Tables


def _payloads(spark: SparkSession, location: str) -> DataFrame:
    pin_utc(spark)
    return Tables(spark, location).feed_payloads


def flatten_feed_payloads(spark: SparkSession, location: str) -> DataFrame:
    """The four daily feeds staged as one row per payload and date."""
    return feeds.flatten_daily_feeds(_payloads(spark, location))


def metrika_counters(spark: SparkSession, location: str) -> DataFrame:
    """Web-analytics counters, one row per payload and counter."""
    return feeds.metrika_counters(_payloads(spark, location))


def metrika_goals(spark: SparkSession, location: str) -> DataFrame:
    """Web-analytics goals, one row per payload and goal."""
    return feeds.metrika_goals(_payloads(spark, location))


def telegram_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Latest messenger channel description and member count per chat."""
    return feeds.telegram_snapshot(_payloads(spark, location))
