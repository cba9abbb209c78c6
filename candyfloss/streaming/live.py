"""Streams that run on until they are stopped.

``start_leads`` and ``start_attribution`` return the running query.  What has been seen so
far is kept in Spark's state store, one row for each lead key or customer phone.  A
micro-batch updates the rows that its own input touches and writes just those, below
``<folder>/deltas`` by batch id, so its work doesn't grow with the history.  A batch that
Spark repeats writes the same rows to the same place, and a restart takes up the state.

``leads_so_far`` and ``attribution_so_far`` give the tables at any time, also while the
query runs.  Of a key that several batches have written, the latest state counts.

For state beyond an executor's memory, set ``spark.sql.streaming.stateStore.providerClass``
to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candyfloss.operators import attribution as attr
from candyfloss.operators import leads as lead_ops
from candyfloss.session import pin_utc
from candyfloss.sources.tables import load_table, schema_of
from candyfloss.streaming.common import finished_deltas, stream_table, work_folder, write_delta


def _start(state: DataFrame, folder: str, every: str) -> StreamingQuery:
    return (state.writeStream.outputMode("update")
            .foreachBatch(lambda rows, batch_id: write_delta(rows, folder, batch_id))
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(processingTime=every).start())


def _first_posts(posts: DataFrame) -> DataFrame:
    """Of each lead key, the acceptable post with the lowest id."""
    parsed = lead_ops.read_lead_posts(posts)
    return parsed.filter(F.col("reason").isNull()).groupBy("dedup_key").agg(
        F.min_by(F.struct(*[c for c in parsed.columns if c != "dedup_key"]), "post_id").alias("first"))


def start_leads(spark: SparkSession, location: str, every: str = "1 minute",
                max_files: int | None = None) -> StreamingQuery:
    """Take in lead form posts as they land, looking for new ones ``every`` so often."""
    pin_utc(spark)
    posts = stream_table(spark, location, "lead_posts", max_files)
    return _start(_first_posts(posts), work_folder(spark, "live_leads", location), every)


def leads_so_far(spark: SparkSession, location: str) -> DataFrame:
    """The new leads that ``start_leads`` has found, as ``ingest_lead_posts`` returns them."""
    none = _first_posts(spark.createDataFrame([], schema_of("lead_posts")))
    seen = finished_deltas(spark, work_folder(spark, "live_leads", location), none.schema)
    first = seen.groupBy("dedup_key").agg(F.min_by("first", "first.post_id").alias("first"))
    stored = load_table(spark, location, "leads").filter(F.col("dedup_key").isNotNull())
    fresh = first.join(stored.select("dedup_key"), "dedup_key", "left_anti")
    return lead_ops.new_leads(fresh.select("dedup_key", "first.*").withColumn("outcome", F.lit("new")))


def start_attribution(spark: SparkSession, location: str, every: str = "1 minute",
                      max_files: int | None = None) -> StreamingQuery:
    """Keep each customer's first touch, totals and last purchase current as sales land."""
    pin_utc(spark)
    sales = stream_table(spark, location, "shop_sales", max_files)
    return _start(attr.customer_batch(sales), work_folder(spark, "live_attribution", location), every)


def attribution_so_far(spark: SparkSession, location: str) -> DataFrame:
    """Stored first-touch state with all sales that ``start_attribution`` has seen."""
    none = attr.customer_batch(spark.createDataFrame([], schema_of("shop_sales")))
    seen = finished_deltas(spark, work_folder(spark, "live_attribution", location), none.schema)
    # A customer's count only grows, so it tells the latest state.
    latest = seen.groupBy("phone_normalized").agg(
        F.max_by(F.struct(*[c for c in none.columns if c != "phone_normalized"]), "_n").alias("state"))
    touches = attr.batch_touch(latest.select("phone_normalized", "state.*"), load_table(spark, location, "campaigns"))
    return attr.merge_touches(load_table(spark, location, "customer_attribution"), touches).select(
        *attr.STATE_COLUMNS)
