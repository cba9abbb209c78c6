"""Latest-first lists and per-key top-k views.

Global lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of at most ``k`` rows per partition.  Per-key lists
use ``row_number`` with a filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so even a key holding a third of all
rows only sends ``k`` rows per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from candyfloss.operators.overview import instant_in_range

SALE_COLUMNS = ["id", "period", "store_id", "product_id", "amount", "cost", "gross_profit",
                "quantity", "promo_code", "customer_phone_normalized", "sold_at"]


def recent_sales(sales: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` sales with the latest ``sold_at``; ties by higher id first."""
    return sales.select(*SALE_COLUMNS).orderBy(F.col("sold_at").desc(), F.col("id").desc()).limit(k)


def campaign_recent_sales(sales: DataFrame, campaigns: DataFrame, k: int = 20) -> DataFrame:
    """For each campaign with a code (not NULL, not ''), its ``k`` latest sales on it.

    Sales are ranked per code before they meet the campaigns, so the join sees
    at most ``k`` rows per code.
    """
    code = F.col("promo_code")
    w = Window.partitionBy("promo_code").orderBy(F.col("sold_at").desc(), F.col("id").desc())
    latest = (sales.filter(code.isNotNull() & (code != F.lit("")))
              .withColumn("rn", F.row_number().over(w))
              .filter(F.col("rn") <= k))
    keyed = campaigns.filter(code.isNotNull() & (code != F.lit(""))) \
        .select(F.col("id").alias("campaign_id"), "promo_code")
    return keyed.join(latest, "promo_code", "inner").select(
        "campaign_id", "rn", "id", "period", "store_id", "product_id", "amount", "gross_profit",
        "customer_phone_normalized", "sold_at")


def campaign_daily_series(daily: DataFrame, campaigns: DataFrame,
                          ids: list[int] | None = None) -> DataFrame:
    """The stored daily rows of the chosen campaigns (default all), date ascending.

    Missing days are not filled and NULL counters stay NULL.
    """
    keep = campaigns.select(F.col("id").alias("campaign_id"))
    if ids:
        keep = keep.filter(F.col("campaign_id").isin([int(i) for i in ids]))
    return (daily.join(keep, "campaign_id", "left_semi")
            .select("campaign_id", "date", "cost", "impressions", "clicks", "conversions", "source")
            .orderBy("campaign_id", "date"))


def latest_daily(daily: DataFrame, ids: list[int] | None = None, k: int = 200) -> DataFrame:
    """Each campaign's ``k`` latest daily rows, with row id and import time."""
    d = daily
    if ids:
        d = d.filter(F.col("campaign_id").isin([int(i) for i in ids]))
    w = Window.partitionBy("campaign_id").orderBy(F.col("date").desc())
    return (d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
            .select("id", "campaign_id", "date", "cost", "impressions", "clicks", "conversions",
                    "source", "imported_at"))


def lead_limit(limit) -> int:
    """Rows to return for a lead list: 0, missing or non-numeric mean 100; at most 500."""
    try:
        n = int(float(limit))
    except (TypeError, ValueError):
        n = 0
    if n <= 0:
        n = 100
    return min(n, 500)


def list_leads(leads: DataFrame, start, end, channel: str | None = None, limit=100) -> DataFrame:
    """The newest leads created in ``start..end`` (UTC days), optionally of one channel.

    Channel ``__none__`` matches nothing, because unattributed leads store NULL.
    """
    d = leads.filter(instant_in_range(F.col("created_at"), start, end))
    if channel:
        d = d.filter(F.col("channel_code") == F.lit(channel))
    return (d.select("id", "name", "phone", "source", "utm_source", "utm_campaign", "channel_code",
                     "description", "portions", "status", "revenue", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").desc())
            .limit(lead_limit(limit)))


def list_reports(reports: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` latest reports without model name, prompt data or HTML."""
    return (reports.select("id", "period_type", "period_label", "generated_at", "insights",
                           "sent_to_telegram")
            .orderBy(F.col("generated_at").desc(), F.col("id").desc()).limit(k))


def active_channels(channels: DataFrame) -> DataFrame:
    """Active channels by category, then name (binary order), then id."""
    return (channels.filter(F.col("is_active"))
            .select("id", "code", "name", "category", "api_integration", "is_active", "notes")
            .orderBy("category", "name", "id"))
