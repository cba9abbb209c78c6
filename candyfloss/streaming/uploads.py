"""Continuous import of sales CSV uploads as they land.

Each micro-batch writes the accepted lines of its files; the result is all of
them, one row per ``(upload_id, line)``, so a file that lands again adds
nothing twice.  Sale ids are given
when the accepted lines are appended (``operators.imports.assign_sale_ids``),
in upload and line order, so they do not depend on batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import imports
from candyfloss.session import pin_utc
from candyfloss.streaming.common import read_deltas, run_deltas, stream_table, work_folder


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "upload_id bigint, line bigint, period string, store_id string, product_id string, "
            "amount decimal(14,2), cost decimal(14,2), gross_profit decimal(14,2), "
            "quantity decimal(14,2), promo_code string, customer_phone_normalized string, "
            "sold_at timestamp")


def batch_lines(uploads: DataFrame) -> DataFrame:
    """A batch's accepted sales lines."""
    return imports.accepted_sales_lines(imports.sales_lines(imports.read_sales_files(uploads)))


def stream_sales_uploads(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Accepted sales lines of ``csv_uploads`` read as a stream."""
    pin_utc(spark)
    folder = work_folder(spark, "sales_uploads", location)
    run_deltas(stream_table(spark, location, "csv_uploads", max_files), folder, batch_lines)
    return read_deltas(spark, folder, lambda: _empty(spark),
                       lambda lines: lines.dropDuplicates(["upload_id", "line"]))
