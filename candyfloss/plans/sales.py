"""Sales queries: statistics, customer value, top products, recent sales,
attribution to campaigns and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import attribution as attr
from candyfloss.operators import listing
from candyfloss.operators import sales as op
from candyfloss.operators.replay import code_holders
from candyfloss.session import pin_utc
from candyfloss.sources.tables import Tables


def _tables(spark: SparkSession, location: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, location)


def sales_stats(spark: SparkSession, location: str) -> DataFrame:
    """Orders, revenue, gross profit, coded orders, customers, first and last sale."""
    return op.sales_stats(_tables(spark, location).shop_sales)


def weekly_sales_stats(spark: SparkSession, location: str) -> DataFrame:
    """Sales statistics per ISO week."""
    return op.weekly_sales_stats(_tables(spark, location).shop_sales)


def month_sales_stats(spark: SparkSession, location: str, months: Sequence[str] | None = None) -> DataFrame:
    """Sales statistics per month: every month with sales, or exactly the ``months`` asked for."""
    return op.month_sales_stats(_tables(spark, location).shop_sales, months)


def repeated_sales_imports(spark: SparkSession, location: str) -> DataFrame:
    """Sales that were probably imported twice, by the distance of their ids."""
    return op.repeated_imports(_tables(spark, location).shop_sales)


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Retention and cumulative value of customers by month of first purchase."""
    return op.customer_cohorts(_tables(spark, location).shop_sales)


def customer_ltv(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime value per customer phone."""
    return op.customer_ltv(_tables(spark, location).shop_sales)


def approx_month_customers(spark: SparkSession, location: str) -> DataFrame:
    """Exact orders and estimated distinct customers per month."""
    return op.approx_month_customers(_tables(spark, location).shop_sales)


def top_products(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Each month's best products by revenue."""
    return op.top_products(_tables(spark, location).shop_sales, k)


def recent_sales(spark: SparkSession, location: str, k: int = 50) -> DataFrame:
    """The latest sales, for checking imports by eye."""
    return listing.recent_sales(_tables(spark, location).shop_sales, k)


def attribute_sales(spark: SparkSession, location: str) -> DataFrame:
    """Every sale with the campaign of its promo code."""
    t = _tables(spark, location)
    return attr.attribute_sales(t.shop_sales, t.campaigns)


def first_touch(spark: SparkSession, location: str) -> DataFrame:
    """First-touch attribution rebuilt from all sales."""
    t = _tables(spark, location)
    return attr.first_touch(t.shop_sales, t.campaigns)


def update_customer_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Stored first-touch state with all sales folded in."""
    t = _tables(spark, location)
    return attr.merge_attribution(t.customer_attribution, t.shop_sales, t.campaigns).select(
        *attr.STATE_COLUMNS)


def last_touch_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Per phone, the code and campaign of its last coded sale."""
    t = _tables(spark, location)
    return attr.last_touch(t.shop_sales, t.campaigns)


def list_reports(spark: SparkSession, location: str, k: int = 50) -> DataFrame:
    """The latest reports without model, prompt data or HTML."""
    return listing.list_reports(_tables(spark, location).reports, k)


def customer_ltv_by_first_campaign(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime value, average check and repeat rate of customers per first-touch campaign."""
    pin_utc(spark)
    t = Tables(spark, location)
    return attr.customer_ltv_by_first_campaign(t.shop_sales, t.campaigns)


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Customers graded by recency, frequency and value of their purchases."""
    return op.customer_segments(_tables(spark, location).shop_sales)


def store_month_trends(spark: SparkSession, location: str) -> DataFrame:
    """Every shop's sales month by month against the month before and the year before."""
    return op.store_month_trends(_tables(spark, location).shop_sales)


def channel_credit(spark: SparkSession, location: str) -> DataFrame:
    """Revenue shared among all channels that had reached the customer before each sale."""
    t = _tables(spark, location)
    return attr.channel_credit(t.shop_sales, t.leads, t.campaigns, t.channels)


def sales_by_code_holder(spark: SparkSession, location: str) -> DataFrame:
    """Orders and revenue per promo code and the campaign that had it when each sale was made."""
    t = _tables(spark, location)
    holders = code_holders(t.change_requests, t.campaigns, t.channels, t.customer_attribution)
    return attr.sales_by_code_holder(t.shop_sales, holders)
