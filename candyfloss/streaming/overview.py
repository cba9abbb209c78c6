"""Channel overview kept current while daily spend rows and leads stream in.

Two stateful streaming aggregations (no watermark, so nothing is dropped as
late) keep spend per channel and lead counts per channel; each writes its
complete result on every micro-batch, which is idempotent under replay.  The
overview itself is the same outer join and KPI projection as the batch job,
applied to the two small result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import overview as ov
from candyfloss.session import pin_utc
from candyfloss.sources.tables import load_table
from candyfloss.streaming.common import exists, stream_table, work_folder


def _run_complete(agg: DataFrame, folder: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/result")

    query = (agg.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_channel_overview(spark: SparkSession, location: str, start: str | None = None,
                            end: str | None = None, max_files: int | None = None) -> DataFrame:
    """Channel overview over ``start..end`` from streamed daily rows and leads."""
    pin_utc(spark)
    start, end = ov.report_period(start, end)
    folder = work_folder(spark, f"channel_overview-{start}-{end}", location)
    campaigns = load_table(spark, location, "campaigns")
    channels = load_table(spark, location, "channels")
    spend = ov.channel_spend(stream_table(spark, location, "campaign_daily", max_files),
                             campaigns, channels, start, end, pre_aggregate=False)
    lead_counts = ov.channel_leads(stream_table(spark, location, "leads", max_files), start, end)
    _run_complete(spend, f"{folder}/spend")
    _run_complete(lead_counts, f"{folder}/leads")

    def result(name: str, empty: DataFrame) -> DataFrame:
        path = f"{folder}/{name}/result"
        return spark.read.parquet(path) if exists(spark, path + "/_SUCCESS") else empty

    spend_now = result("spend", ov.channel_spend(load_table(spark, location, "campaign_daily").limit(0),
                                                 campaigns, channels))
    leads_now = result("leads", ov.channel_leads(load_table(spark, location, "leads").limit(0)))
    return ov.overview_from_parts(spend_now, leads_now, channels)
