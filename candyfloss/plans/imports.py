"""CSV upload queries: accepted lines, rejects and per-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import imports as op
from candyfloss.session import pin_utc
from candyfloss.sources.tables import Tables


def _tables(spark: SparkSession, location: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, location)


def import_sales_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Accepted, cleaned sales lines of every sales upload, keyed by upload and line."""
    files = op.read_sales_files(_tables(spark, location).csv_uploads)
    return op.accepted_sales_lines(op.sales_lines(files))


def sales_upload_report(spark: SparkSession, location: str) -> DataFrame:
    """Per sales upload: status, counts, mapped columns and the first 100 errors."""
    files = op.read_sales_files(_tables(spark, location).csv_uploads)
    return op.upload_report(files, op.sales_lines(files), op.SALES_ERROR_CAP)


def sales_upload_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Every rejected sales line with its reason and raw date and amount cells."""
    files = op.read_sales_files(_tables(spark, location).csv_uploads)
    return op.rejected_lines(op.sales_lines(files))


def spend_upload_report(spark: SparkSession, location: str) -> DataFrame:
    """Per spend upload: status, counts, mapped columns and the first 50 errors."""
    t = _tables(spark, location)
    files = op.read_spend_files(t.csv_uploads, t.campaigns)
    return op.upload_report(files, op.spend_lines(files), op.SPEND_ERROR_CAP)
