"""Repair of the sales history after files were imported twice."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candyfloss import jobs
from candyfloss.operators import repairs as op
from candyfloss.operators.attribution import STATE_COLUMNS
from candyfloss.session import job_folder


def repair_sales_history(spark: SparkSession, location: str, target: str | None = None,
                         min_lines: int = 5) -> DataFrame:
    """Every customer's corrected first-touch state with what was removed from it.

    The repaired tables are written below ``target``, by default a new folder below the
    shared checkpoint folder.
    """
    out = jobs.repair_sales_history(
        spark, location, target or job_folder(spark, "repairs", uuid.uuid4().hex), min_lines)
    state, removed = (spark.read.parquet(out[name]) for name in ("customer_attribution", "removed_sales"))
    return op.with_removed(state.select(*STATE_COLUMNS), removed)
