"""Continuous campaign-by-day table from spend files, feed payloads and admin
requests landing as three streams.

The three landing streams are unioned into one stream of envelopes, so a
single ``foreachBatch`` sees them in one place.  Each batch turns its
envelopes into writes with the batch jobs' own readers and keeps those that
can still matter within the batch: a write before its key's latest delete, or
before a later write that sets every column, can never affect the table again
and is dropped.  Reading the table applies the same cut across all batches.  The table is the fold of
the stored table and that log in arrival order (``operators.daily``), so a
write that lands late but carries an earlier arrival time still takes its
place in the order, and replays and restarts give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyfloss.operators import daily as op
from candyfloss.operators import imports
from candyfloss.plans.daily import all_daily_writes
from candyfloss.session import pin_utc
from candyfloss.sources import feeds
from candyfloss.sources.tables import load_table
from candyfloss.streaming.common import read_deltas, run_deltas, stream_table, work_folder

ENVELOPE = ["origin", "id", "arrival", "kind", "campaign_id", "target_date", "request_key", "body"]
# A write is identified by where it came from and the key it writes: summed
# social-ads rows of different dates in one payload can share a line position.
IDENTITY = ["origin", "origin_id", "_line", "kind", "campaign_id", "date"]


def _envelope(df: DataFrame, origin: str, id_col: str, arrival: str, kind: str) -> DataFrame:
    cols = {
        "origin": F.lit(origin), "id": F.col(id_col), "arrival": F.col(arrival), "kind": F.col(kind),
        "campaign_id": F.col("campaign_id"),
        "target_date": F.col("target_date") if "target_date" in df.columns else F.lit(None).cast("date"),
        "request_key": F.col("request_key") if "request_key" in df.columns else F.lit(None).cast("string"),
        "body": F.col("body"),
    }
    return df.select(*[cols[c].alias(c) for c in ENVELOPE])


def landing_rows(envelopes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The spend uploads, feed payloads and admin requests of a batch of envelopes."""
    uploads = envelopes.filter(F.col("origin") == F.lit("csv_uploads")).select(
        F.col("id").alias("upload_id"), "kind", "campaign_id", F.lit(None).cast("string").alias("file_name"),
        F.col("arrival").alias("received_at"), "body")
    payloads = envelopes.filter(F.col("origin") == F.lit("feed_payloads")).select(
        F.col("id").alias("payload_id"), F.col("kind").alias("provider"), "campaign_id", "request_key",
        F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
        F.col("arrival").alias("fetched_at"), "body")
    requests = envelopes.filter(F.col("origin") == F.lit("change_requests")).select(
        F.col("id").alias("request_id"), F.col("arrival").alias("received_at"), F.col("kind").alias("action"),
        "campaign_id", F.lit(None).cast("bigint").alias("lead_id"), "target_date", "body")
    return uploads, payloads, requests


def writes_of(envelopes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Daily-table writes of a batch of envelopes, each with its arrival order."""
    uploads, payloads, requests = landing_rows(envelopes)
    lines = imports.spend_lines(imports.read_spend_files(uploads, campaigns))
    known, _ = op.known_campaign_writes(all_daily_writes(lines, payloads, requests, campaigns), campaigns)
    return known


def _empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "campaign_id bigint, date date, kind string, source string, cost decimal(14,2), "
            "impressions bigint, clicks bigint, conversions bigint, _t timestamp, _o int, _id bigint, "
            "_line bigint, origin string, origin_id bigint")


def fold_writes(log: DataFrame, new: DataFrame) -> DataFrame:
    """Add writes to the log and drop what can no longer matter.

    Repeats (a replayed batch) go first.  Then, per key, everything before the
    latest delete is cut, and so is everything before the latest write that
    sets every column (an ads sync, or an entry with all three counters): such
    a write decides cost, counters and source by itself, so nothing earlier can
    show through, while a late write that carries an earlier arrival time is
    cut the same way when it lands.  The log therefore holds at most the writes
    since a key's last full write, not its whole history.
    """
    both = log.unionByName(new.select(*log.columns)).dropDuplicates(IDENTITY)
    seq = F.struct(F.coalesce("_t", F.lit("0001-01-01").cast("timestamp")), "_o", "_id", "_line")
    kind = F.col("kind")
    full = ((kind == F.lit("ads"))
            | ((kind == F.lit("entered")) & F.col("impressions").isNotNull()
               & F.col("clicks").isNotNull() & F.col("conversions").isNotNull()))
    cut = both.groupBy(*op.KEY).agg(
        F.max(F.when(kind == F.lit("delete"), seq)).alias("_cut"),
        F.max(F.when(full, seq)).alias("_full"))
    kept = both.join(cut, op.KEY, "left").filter(
        (F.col("_cut").isNull() | (seq >= F.col("_cut")))
        & (F.col("_full").isNull() | (seq >= F.col("_full"))))
    return kept.drop("_cut", "_full")


def daily_envelopes(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """The landing tables that hold daily spend as one stream."""
    return (
        _envelope(stream_table(spark, location, "csv_uploads", max_files)
                  .filter(F.col("kind") == F.lit("spend")), "csv_uploads", "upload_id", "received_at", "kind")
        .unionByName(_envelope(stream_table(spark, location, "feed_payloads", max_files)
                               .filter(F.col("provider").isin(feeds.DAILY_PROVIDERS)),
                               "feed_payloads", "payload_id", "fetched_at", "provider"))
        .unionByName(_envelope(stream_table(spark, location, "change_requests", max_files)
                               .filter(F.col("action").isin("enter_daily", "delete_daily")),
                               "change_requests", "request_id", "received_at", "action")))


def stream_campaign_daily(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """The campaign-by-day table kept current from the three landing streams."""
    pin_utc(spark)
    folder = work_folder(spark, "campaign_daily", location)
    campaigns = load_table(spark, location, "campaigns")
    run_deltas(daily_envelopes(spark, location, max_files), folder,
               lambda batch: fold_writes(_empty_log(spark), writes_of(batch, campaigns)))
    log = read_deltas(spark, folder, lambda: _empty_log(spark),
                      lambda writes: fold_writes(_empty_log(spark), writes))
    return op.merge_daily(load_table(spark, location, "campaign_daily"), log).select(*op.DAILY_COLUMNS)
