"""Continuous first-touch attribution as sales arrive.

Each micro-batch writes one partial state row per phone of its sales, with
hidden ``_first_id`` and ``_last_id``: the ids of the sales that decided
``first_*`` and ``last_purchase_date``.  Stored rows take the lowest possible
ids, so their first touch is never replaced while any new sale moves their
last date.  Merging keeps the row with the lower first id and the higher last
id and adds counts and sums, which is associative and commutative: batch
boundaries, restarts and out-of-order batches give the same state as folding
all sales in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyfloss.operators import attribution as attr
from candyfloss.session import pin_utc
from candyfloss.sources.tables import load_table
from candyfloss.streaming.common import read_deltas, run_deltas, stream_table, work_folder

MONEY = "decimal(14,2)"
SENTINEL = -(2 ** 63)
HIDDEN = ["_first_id", "_last_id"]


def initial_state(stored: DataFrame) -> DataFrame:
    """Stored attribution with the sentinel ids."""
    return stored.select(*attr.STATE_COLUMNS, F.lit(SENTINEL).alias("_first_id"),
                         F.lit(SENTINEL).alias("_last_id"))


def batch_state(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """A batch of sales as state rows, with the ids of its first and last sale."""
    s = sales.filter(F.col("customer_phone_normalized").isNotNull())
    ids = s.groupBy(F.col("customer_phone_normalized").alias("phone_normalized")).agg(
        F.min("id").alias("_first_id"), F.max("id").alias("_last_id"))
    return attr.first_touch(s, campaigns).join(ids, "phone_normalized")


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two attribution states phone by phone."""
    both = a.select(*attr.STATE_COLUMNS, *HIDDEN).unionByName(b.select(*attr.STATE_COLUMNS, *HIDDEN))
    first = F.struct("first_promo_code", "first_campaign_id", "first_purchase_date", "first_purchase_sum")
    merged = both.groupBy("phone_normalized").agg(
        F.min_by(first, "_first_id").alias("_f"),
        F.max_by("last_purchase_date", "_last_id").alias("last_purchase_date"),
        F.sum("total_purchases").cast("bigint").alias("total_purchases"),
        F.sum("total_sum").cast(MONEY).alias("total_sum"),
        F.min("_first_id").alias("_first_id"), F.max("_last_id").alias("_last_id"))
    return merged.select("phone_normalized", "_f.*", "total_purchases", "total_sum",
                         "last_purchase_date", *HIDDEN).select(*attr.STATE_COLUMNS, *HIDDEN)


def stream_customer_attribution(spark: SparkSession, location: str,
                                max_files: int | None = None) -> DataFrame:
    """First-touch state kept current from ``shop_sales`` read as a stream."""
    pin_utc(spark)
    folder = work_folder(spark, "customer_attribution", location)
    campaigns = load_table(spark, location, "campaigns")
    stored = initial_state(load_table(spark, location, "customer_attribution"))
    run_deltas(stream_table(spark, location, "shop_sales", max_files), folder,
               lambda batch: batch_state(batch, campaigns))
    deltas = read_deltas(spark, folder, lambda: stored.limit(0),
                         lambda states: merge_states(stored.limit(0), states))
    return merge_states(stored, deltas).select(*attr.STATE_COLUMNS)
