"""Channel overview queries: spend against leads per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import overview as ov
from candyfloss.session import pin_utc
from candyfloss.sources.tables import Tables


def channel_overview(spark: SparkSession, location: str,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Per channel over ``start..end``: spend, clicks, impressions, leads, won
    leads, won revenue, and cost per lead, acquisition cost, conversion, ROAS and
    spend share of revenue (DRR).  The period defaults to the current month."""
    pin_utc(spark)
    t = Tables(spark, location)
    return ov.channel_overview(t.campaign_daily, t.leads, t.campaigns, t.channels, *ov.report_period(start, end))


def overview_totals(spark: SparkSession, location: str,
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """One row of grand totals for the channel overview, KPIs from the totals."""
    return ov.overview_totals(channel_overview(spark, location, start, end))


def channel_overview_by_month(spark: SparkSession, location: str) -> DataFrame:
    """The channel overview for every calendar month of the data at once."""
    pin_utc(spark)
    t = Tables(spark, location)
    return ov.channel_overview(t.campaign_daily, t.leads, t.campaigns, t.channels, by_month=True)
