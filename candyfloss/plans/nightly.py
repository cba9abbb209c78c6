"""The nightly run: load all that has landed, then report per channel."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candyfloss import jobs
from candyfloss.operators.overview import channel_results
from candyfloss.session import job_folder
from candyfloss.sources.tables import Tables


def nightly_refresh(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load everything landed at ``location`` and return spend, leads, orders and ROI per channel.

    What is loaded is added below ``target``.  Without one it goes to a new folder below the
    shared checkpoint folder, which gives the report without keeping the tables.
    """
    target = target or job_folder(spark, "nightly", uuid.uuid4().hex)
    jobs.nightly_refresh(spark, location, target)
    t = Tables(spark, (location, target))
    return channel_results(t.channels, t.campaigns, t.campaign_daily, t.leads, t.shop_sales)
