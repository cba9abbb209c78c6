"""Schema validation of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import validation as op
from candyfloss.session import pin_utc
from candyfloss.sources.tables import table_path

STORED_TABLES = ["channels", "campaigns", "campaign_daily", "shop_sales", "customer_attribution",
                 "promo_codes", "leads", "reports"]


def validate_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows of the stored tables that break NOT NULL, allowed values, lengths,
    money precision, uniqueness or references; one row per broken rule."""
    pin_utc(spark)
    tables = {name: spark.read.parquet(table_path(location, name)) for name in STORED_TABLES}
    return op.table_violations(tables)
