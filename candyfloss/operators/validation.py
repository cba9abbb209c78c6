"""Schema checks on stored tables: NOT NULL, allowed values, lengths, money
precision, uniqueness and references.

Row rules of a table are checked together in one pass over it; uniqueness
and references become aggregates and joins.  Each produces violation rows
``(table_name, row_key, rule, column)``, all unioned into one report.  Uniqueness counts each value once with a partial aggregate and then
reports every row holding a repeated value, so a value repeated in a third of
the table is still one aggregate row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NOT NULL columns per table.
NOT_NULL: dict[str, list[str]] = {
    "shop_sales": ["id", "period", "amount", "cost", "gross_profit", "quantity", "sold_at"],
    "channels": ["id", "code", "name", "category", "api_integration", "is_active", "created_at"],
    "campaigns": ["id", "name", "channel_id", "start_date", "budget_planned", "status", "created_at",
                  "updated_at"],
    "campaign_daily": ["id", "campaign_id", "date", "cost", "source", "imported_at"],
    "customer_attribution": ["phone_normalized", "first_purchase_date", "first_purchase_sum",
                             "total_purchases", "total_sum", "updated_at"],
    "promo_codes": ["code", "campaign_id", "active", "created_at"],
    "reports": ["id", "period_type", "period_label", "generated_at", "report_html", "sent_to_telegram"],
    "leads": ["id", "status", "revenue", "created_at"],
}

# Allowed values of enumerated columns.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("channels", "category"): ["paid_online", "paid_offline", "organic", "partnership"],
    ("campaigns", "goal"): ["sales", "leads", "reach", "traffic"],
    ("campaigns", "status"): ["planned", "active", "paused", "completed", "archived"],
    ("promo_codes", "discount_type"): ["percent", "fixed", "none"],
    ("reports", "period_type"): ["week", "month", "quarter", "ad-hoc"],
    ("leads", "status"): ["new", "qualified", "won", "lost"],
}

# Longest allowed text, in characters.
LENGTHS: dict[str, dict[str, int]] = {
    "shop_sales": {"promo_code": 50, "customer_phone_normalized": 20},
    "channels": {"code": 32, "name": 100},
    "campaigns": {"name": 200, "promo_code": 50, "partner_name": 100},
    "campaign_daily": {"source": 40},
    "customer_attribution": {"phone_normalized": 20, "first_promo_code": 50},
    "promo_codes": {"code": 50},
    "reports": {"period_label": 50, "llm_model": 50},
    "leads": {"name": 200, "phone": 40, "source": 160, "utm_source": 120, "utm_medium": 120,
              "utm_campaign": 160, "utm_content": 160, "utm_term": 160, "channel_code": 32,
              "portions": 60, "external_id": 80, "dedup_key": 160},
}

# Money and quantity columns stored as decimal(14,2).
MONEY: dict[str, list[str]] = {
    "shop_sales": ["amount", "cost", "gross_profit", "quantity"],
    "campaigns": ["budget_planned"],
    "campaign_daily": ["cost"],
    "customer_attribution": ["first_purchase_sum", "total_sum"],
    "promo_codes": ["discount_value"],
    "leads": ["revenue"],
}

# Unique columns (or column pairs) per table, the first column included.
UNIQUE: dict[str, list[list[str]]] = {
    "shop_sales": [["id"]],
    "channels": [["id"], ["code"]],
    "campaigns": [["id"], ["promo_code"]],
    "campaign_daily": [["id"], ["campaign_id", "date"]],
    "customer_attribution": [["phone_normalized"]],
    "promo_codes": [["code"]],
    "reports": [["id"]],
    "leads": [["id"], ["dedup_key"]],
}

# References: (table, column) -> (parent table, parent key).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("campaigns", "channel_id"): ("channels", "id"),
    ("campaign_daily", "campaign_id"): ("campaigns", "id"),
    ("promo_codes", "campaign_id"): ("campaigns", "id"),
    ("customer_attribution", "first_campaign_id"): ("campaigns", "id"),
}

KEY_COLUMN = {"customer_attribution": "phone_normalized", "promo_codes": "code"}


def _key(name: str) -> str:
    return KEY_COLUMN.get(name, "id")


def _violations(df: DataFrame, name: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.col(_key(name)).cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column"))


def _row_rules(df: DataFrame, name: str) -> list[tuple[str, str, Column]]:
    """(rule, column, broken) for every rule that one row can break alone."""
    rules: list[tuple[str, str, Column]] = []
    for c in NOT_NULL.get(name, []):
        if c in df.columns:
            rules.append(("not_null", c, F.col(c).isNull()))
    for (t, c), allowed in ENUMS.items():
        if t == name and c in df.columns:
            rules.append(("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(allowed)))
    for c, n in LENGTHS.get(name, {}).items():
        if c in df.columns:
            rules.append(("length", c, F.length(c) > n))
    for c in MONEY.get(name, []):
        if c in df.columns:
            v = F.col(c)
            fits = v.try_cast("decimal(14,2)")
            rules.append(("precision", c, v.isNotNull() & (fits.isNull() | (fits.cast(df.schema[c].dataType) != v))))
    return rules


def row_violations(df: DataFrame, name: str) -> DataFrame:
    """Every row rule of a table checked in one pass over it.

    Each row yields an array of the rules it breaks (usually empty), which a
    generator turns into violation rows, so the table is scanned once however
    many columns carry rules.
    """
    rules = _row_rules(df, name)
    if not rules:
        return _violations(df.limit(0), name, "", "")
    broken = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column")))
                  for rule, c, cond in rules]),
        lambda x: x.isNotNull())
    return df.select(F.lit(name).alias("table_name"), F.col(_key(name)).cast("string").alias("row_key"),
                     F.inline(broken))


def table_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken constraint of every row, one row each.

    ``tables`` maps table names to DataFrames read as stored (money columns
    with whatever precision the files have).  Per table: one pass for the row
    rules, an aggregate and a semi-join per uniqueness rule, and an anti-join
    per reference.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(row_violations(df, name))
        for cols in UNIQUE.get(name, []):
            if not all(c in df.columns for c in cols):
                continue
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            keyed = df.filter(present)
            repeated = keyed.groupBy(*cols).count().filter(F.col("count") > 1).drop("count")
            parts.append(_violations(keyed.join(repeated, cols, "left_semi"), name, "unique", ",".join(cols)))
    for (name, c), (parent, pk) in REFERENCES.items():
        if name in tables and parent in tables:
            keys = tables[parent].select(F.col(pk).alias("_parent")).distinct()
            child = tables[name].filter(F.col(c).isNotNull())
            orphans = child.join(keys, F.col(c) == F.col("_parent"), "left_anti")
            parts.append(_violations(orphans, name, "reference", c))
    return reduce(DataFrame.unionByName, parts)
