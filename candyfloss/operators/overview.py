"""Channel overview: what a lead and an acquired customer cost in each channel.

Spend comes from the campaign-by-day table through campaigns to channels; leads,
won leads and their revenue come from the leads table by the channel code they
were classified into.  Both sides are aggregated before they meet, so the fact
tables shuffle only their partial aggregates and the final join is between a
handful of rows per channel (and month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.functions.numbers import r0, r2, ratio

# Bucket and label for leads that carry no channel code.
NO_CHANNEL = "__none__"
NO_CHANNEL_LABEL = "Без атрибуции (прямые/неизвестно)"

MEASURES = ["spend", "clicks", "impressions", "leads", "won", "revenue"]


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def report_period(start: str | None = None, end: str | None = None,
                  today: dt.date | None = None) -> tuple[str, str]:
    """The days that a report covers: ``start`` and ``end`` as ``YYYY-MM-DD``.

    A bound that is missing or no such date takes its own default: the first day of
    the current UTC month for the start, today for the end.
    """
    today = today or dt.datetime.now(dt.timezone.utc).date()

    def bound(text, default: dt.date) -> str:
        try:
            day = dt.datetime.strptime(str(text), "%Y-%m-%d").date().isoformat()
        except ValueError:
            return default.isoformat()
        # A date without its leading zeros is none.
        return day if day == str(text) else default.isoformat()

    return bound(start, today.replace(day=1)), bound(end, today)


def date_in_range(c: Column, start, end) -> Column:
    """Inclusive calendar-day test on a ``date`` column."""
    return (c >= _as_date(start)) & (c <= _as_date(end))


def instant_in_range(c: Column, start, end) -> Column:
    """Inclusive calendar-day test on a UTC timestamp column.

    Written as a half-open timestamp range so the Parquet reader can skip row
    groups by their min/max statistics.
    """
    lo = _as_date(start).cast("timestamp")
    hi = F.date_add(_as_date(end), 1).cast("timestamp")
    return (c >= lo) & (c < hi)


def channel_spend(daily: DataFrame, campaigns: DataFrame, channels: DataFrame,
                  start=None, end=None, by_month: bool = False,
                  pre_aggregate: bool = True) -> DataFrame:
    """Spend, clicks and impressions per channel code (and month) in a date range.

    Every campaign status counts.  The daily table is first reduced to one row
    per campaign (and month) with a partial aggregate, so the joins to the two
    dimensions see at most one row per campaign instead of one per day.  A
    stream allows a single aggregation, so ``pre_aggregate=False`` joins first.
    """
    d = daily
    if start is not None or end is not None:
        d = d.filter(date_in_range(F.col("date"), start or "0001-01-01", end or "9999-12-31"))
    keys = ["campaign_id"]
    if by_month:
        d = d.withColumn("month", F.date_format("date", "yyyy-MM"))
        keys = ["month", "campaign_id"]
    per_campaign = d.groupBy(*keys).agg(
        F.sum("cost").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    ) if pre_aggregate else d.select(*keys, F.col("cost").alias("spend"), "clicks", "impressions")
    with_code = (
        per_campaign
        .join(campaigns.select(F.col("id").alias("campaign_id"), "channel_id"), "campaign_id")
        .join(channels.select(F.col("id").alias("channel_id"), F.col("code").alias("channel_code")),
              "channel_id")
    )
    group = (["month"] if by_month else []) + ["channel_code"]
    return with_code.groupBy(*group).agg(
        F.sum("spend").cast("decimal(24,2)").alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
    )


def channel_leads(leads: DataFrame, start=None, end=None, by_month: bool = False) -> DataFrame:
    """Leads, won leads and won revenue per channel code (NULL as ``__none__``).

    Revenue counts won leads only and is dated by lead creation, not by sale.
    """
    d = leads
    if start is not None or end is not None:
        d = d.filter(instant_in_range(F.col("created_at"), start or "0001-01-01", end or "9999-12-31"))
    won = F.col("status") == F.lit("won")
    group = [F.coalesce(F.col("channel_code"), F.lit(NO_CHANNEL)).alias("channel_code")]
    if by_month:
        group = [F.date_format("created_at", "yyyy-MM").alias("month")] + group
    return d.groupBy(*group).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(won).alias("won"),
        F.sum(F.when(won, F.col("revenue"))).cast("decimal(24,2)").alias("revenue"),
    )


def with_channel_kpis(df: DataFrame) -> DataFrame:
    """Add cpl, cac, conversion, roas and drr from the six measures.

    A KPI is NULL when its guard fails: leads for cpl and conversion, won leads
    for cac, spend and revenue for roas, revenue for drr.
    """
    spend, leads, won, revenue = (F.col(c) for c in ("spend", "leads", "won", "revenue"))
    return df.select(
        "*",
        F.when(leads > 0, r0(ratio(spend, leads))).alias("cpl"),
        F.when(won > 0, r0(ratio(spend, won))).alias("cac"),
        F.when(leads > 0, r2(ratio(won, leads) * F.lit(100.0))).alias("conversion"),
        F.when((spend > 0) & (revenue > 0), r2(ratio(revenue, spend))).alias("roas"),
        F.when(revenue > 0, r2(ratio(spend, revenue) * F.lit(100.0))).alias("drr"),
    )


def channel_overview(daily: DataFrame, leads: DataFrame, campaigns: DataFrame,
                     channels: DataFrame, start=None, end=None,
                     by_month: bool = False) -> DataFrame:
    """Per channel (and month): spend against leads, with the five KPIs.

    A full outer join of spend and lead counts on the channel code, zero-filled.
    The name comes from the channel table (inactive channels too), a fixed
    label for ``__none__``, else the code itself.  Ordered by spend, then leads,
    descending, then by code.
    """
    spend = channel_spend(daily, campaigns, channels, start, end, by_month)
    lead_counts = channel_leads(leads, start, end, by_month)
    return overview_from_parts(spend, lead_counts, channels, by_month)


def overview_from_parts(spend: DataFrame, lead_counts: DataFrame, channels: DataFrame,
                        by_month: bool = False) -> DataFrame:
    """The overview from spend per channel and lead counts per channel (as
    produced by ``channel_spend`` and ``channel_leads``)."""
    keys = (["month"] if by_month else []) + ["channel_code"]
    merged = spend.join(lead_counts, keys, "full_outer")
    names = channels.select(F.col("code").alias("channel_code"), F.col("name").alias("dim_name"))
    named = merged.join(names, "channel_code", "left")
    out = named.select(
        *keys,
        F.when(F.col("channel_code") == F.lit(NO_CHANNEL), F.lit(NO_CHANNEL_LABEL))
         .otherwise(F.coalesce(F.col("dim_name"), F.col("channel_code"))).alias("channel_name"),
        F.coalesce(F.col("spend"), F.lit(0).cast("decimal(24,2)")).alias("spend"),
        F.coalesce(F.col("clicks"), F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce(F.col("impressions"), F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce(F.col("leads"), F.lit(0).cast("bigint")).alias("leads"),
        F.coalesce(F.col("won"), F.lit(0).cast("bigint")).alias("won"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(24,2)")).alias("revenue"),
    )
    order = ([F.col("month").asc()] if by_month else []) + [
        F.col("spend").desc(), F.col("leads").desc(), F.col("channel_code").asc()]
    return with_channel_kpis(out).orderBy(*order)


def overview_totals(overview: DataFrame) -> DataFrame:
    """Grand totals of an overview with the KPIs recomputed from the totals.

    A global aggregate always yields one row, so an empty range gives zeros and
    NULL KPIs rather than no row.
    """
    totals = overview.agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(24,2)").alias("spend"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("won"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
    )
    return with_channel_kpis(totals)


def channel_results(channels: DataFrame, campaigns: DataFrame, daily: DataFrame, leads: DataFrame,
                    sales: DataFrame) -> DataFrame:
    """Spend, leads, orders, revenue and ROI of every channel over all days.

    Orders come from sales that carry the promo code of one of the channel's campaigns;
    a sale counts once per channel.  Facts are summed per campaign, code and channel code
    before they meet the small tables.
    """
    own = campaigns.select(F.col("id").alias("campaign_id"), F.col("channel_id").alias("id"))
    spend = (daily.groupBy("campaign_id").agg(F.sum("cost").alias("cost"))
             .join(own, "campaign_id").groupBy("id").agg(F.sum("cost").alias("spend")))
    forms = leads.groupBy(F.col("channel_code").alias("code")).agg(F.count(F.lit(1)).alias("leads"))
    codes = campaigns.filter(F.col("promo_code") != F.lit("")).select(
        F.col("channel_id").alias("id"), "promo_code").distinct()
    sold = (sales.filter(F.col("promo_code") != F.lit("")).groupBy("promo_code")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
            .join(codes, "promo_code").groupBy("id")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    money, none = "decimal(24,2)", F.lit(0)
    rows = (channels.select("id", "code").join(spend, "id", "left").join(forms, "code", "left").join(sold, "id", "left")
            .select("id", "code", F.coalesce("spend", none).cast(money).alias("spend"),
                    F.coalesce("leads", none).cast("bigint").alias("leads"),
                    F.coalesce("orders", none).cast("bigint").alias("orders"),
                    F.coalesce("revenue", none).cast(money).alias("revenue")))
    gain = F.col("revenue") - F.col("spend")
    return rows.withColumn("roi_percent", F.when(F.col("spend") > 0, r0(ratio(gain, "spend") * F.lit(100.0))))
