"""Stored and landing tables: their schemas and one loader.

Money is ``decimal(14,2)``, ids are ``bigint`` and timestamps are UTC instants.
The eight stored tables mirror the marketing database; the four landing tables
keep raw inputs (CSV uploads, feed responses, lead form posts and admin
requests) exactly as they arrived, so every downstream job can be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candyfloss.sources.additions import added_rows, newest_per_key, with_replaced_months

MONEY = "decimal(14,2)"

SCHEMAS: dict[str, str] = {
    "channels": (
        "id bigint, code string, name string, category string, api_integration boolean, "
        "is_active boolean, notes string, created_at timestamp"
    ),
    "campaigns": (
        "id bigint, name string, channel_id bigint, promo_code string, start_date date, "
        f"end_date date, budget_planned {MONEY}, goal string, creative_url string, status string, "
        "notes string, partner_name string, created_at timestamp, updated_at timestamp"
    ),
    "shop_sales": (
        f"id bigint, period string, store_id string, product_id string, amount {MONEY}, "
        f"cost {MONEY}, gross_profit {MONEY}, quantity {MONEY}, promo_code string, "
        "customer_phone_normalized string, sold_at timestamp"
    ),
    "campaign_daily": (
        f"id bigint, campaign_id bigint, date date, cost {MONEY}, impressions bigint, "
        "clicks bigint, conversions bigint, source string, imported_at timestamp"
    ),
    "customer_attribution": (
        "phone_normalized string, first_promo_code string, first_campaign_id bigint, "
        f"first_purchase_date date, first_purchase_sum {MONEY}, total_purchases bigint, "
        f"total_sum {MONEY}, last_purchase_date date, updated_at timestamp"
    ),
    "promo_codes": (
        f"code string, campaign_id bigint, discount_type string, discount_value {MONEY}, "
        "max_uses bigint, expires_at date, active boolean, created_at timestamp"
    ),
    "reports": (
        "id bigint, period_type string, period_label string, generated_at timestamp, "
        "llm_model string, prompt_data string, report_html string, insights string, "
        "sent_to_telegram boolean"
    ),
    "leads": (
        "id bigint, name string, phone string, source string, utm_source string, "
        "utm_medium string, utm_campaign string, utm_content string, utm_term string, "
        "channel_code string, description string, portions string, comment string, "
        f"status string, revenue {MONEY}, external_id string, dedup_key string, "
        "created_at timestamp"
    ),
    "csv_uploads": (
        "upload_id bigint, kind string, campaign_id bigint, file_name string, "
        "received_at timestamp, body string"
    ),
    "feed_payloads": (
        "payload_id bigint, provider string, campaign_id bigint, request_key string, "
        "date_from date, date_to date, fetched_at timestamp, body string"
    ),
    "lead_posts": "post_id bigint, received_at timestamp, body string",
    "change_requests": (
        "request_id bigint, received_at timestamp, action string, campaign_id bigint, "
        "lead_id bigint, target_date date, body string"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(location: str, name: str) -> str:
    """Where a table lives below a storage location: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns in order and types.

    Columns that an older copy of the table lacks (for example ``promo_code`` and
    the phone column of early sales tables) come back as typed NULLs.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema_of(name).fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, location: str | tuple[str, str], name: str) -> DataFrame:
    """Scan one stored or landing table from Parquet at ``location``.

    A pair ``(location, added)`` gives the table with what import jobs have added to it
    below ``added``: new sales and leads, the customers that new sales changed and the
    months of daily spend that were written anew.

    The scan is lazy: a later ``select``/``filter`` prunes columns and pushes
    predicates into the Parquet reader.
    """
    if isinstance(location, str):
        return conform(spark.read.parquet(table_path(location, name)), name)
    stored = load_table(spark, location[0], name)
    if name == "campaign_daily":
        return with_replaced_months(stored, location[1], name, SCHEMAS[name])
    if name not in ("shop_sales", "leads", "customer_attribution"):
        return stored
    rows = added_rows(spark, location[1], name, SCHEMAS[name])
    if name == "customer_attribution":
        return newest_per_key(stored, rows, "phone_normalized")
    return stored.unionByName(rows.drop("run"))


class Tables:
    """Lazy access to all tables of one storage location, by attribute name."""

    def __init__(self, spark: SparkSession, location: str | tuple[str, str]):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return load_table(self.spark, self.location, name)
