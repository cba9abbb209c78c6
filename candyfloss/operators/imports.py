"""Sales and spend CSV imports: validate every line, report every file.

Each upload is split into records in its own row (see ``sources.csv_files``);
file-level facts (separator, header match, status) are plain columns of that
row.  The data records are then exploded into one row per line and cut and
parsed with top-level column expressions, so whole-stage code generation
compiles them and shares repeated sub-expressions.  The per-file report joins file facts with per-file
line counts; its first errors come from a per-file ``row_number`` limit, which
Spark applies before the shuffle, so even a file of only bad lines moves at
most the capped number of errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.functions.cleansing import (
    blank_to_null, clean_phone, clean_promo_code, parse_number, read_instant, to_money, trim_text,
)
from candyfloss.functions.numbers import half_up_integer
from candyfloss.sources import csv_files

# Header aliases of sales files, per field, in priority order.
SALES_ALIASES: dict[str, list[str]] = {
    "date": ["date", "дата", "sold_at", "sold at", "дата продажи"],
    "amount": ["amount", "сумма", "выручка", "sum"],
    "phone": ["phone", "телефон", "клиент", "номер", "тел"],
    "promo_code": ["promo_code", "promo", "промокод", "промо", "код", "купон", "coupon"],
    "store_id": ["store_id", "store", "точка", "магазин", "склад"],
    "product_id": ["product_id", "product", "товар", "код товара", "sku"],
    "cost": ["cost", "себестоимость", "cost_price"],
    "quantity": ["quantity", "qty", "количество", "кол-во"],
}

# Header aliases of spend files, per field, in priority order.
SPEND_ALIASES: dict[str, list[str]] = {
    "date": ["date", "дата", "день", "period"],
    "cost": ["cost", "стоимость", "расход", "затраты", "spend", "amount", "сумма"],
    "impressions": ["impressions", "показы", "просмотры", "views"],
    "clicks": ["clicks", "клики", "переходы", "click"],
    "conversions": ["conversions", "конверсии", "заявки", "обращения", "leads"],
}

SALES_ERROR_CAP = 100
SPEND_ERROR_CAP = 50

SALES_LINE_COLUMNS = ["upload_id", "line", "period", "store_id", "product_id", "amount", "cost",
                      "gross_profit", "quantity", "promo_code", "customer_phone_normalized", "sold_at"]


def _pos(field: str) -> Column:
    return F.col(f"_p_{field}")


def read_files(uploads: DataFrame, kind: str, aliases: dict[str, list[str]],
               required: list[str]) -> DataFrame:
    """Uploads of one kind with ``status``, ``total_rows``, ``columns_mapped``,
    the header positions ``_p_<field>``, ``sep`` and the raw ``records``.

    ``status`` is ``missing_columns`` when a required header is absent, else
    ``no_data`` when no data line remains, else ``ok``.
    """
    files = csv_files.spread(uploads.filter(F.col("kind") == F.lit(kind)), "upload_id")
    files = csv_files.split_records(files)
    files = files.select("*", csv_files.lowered_header(F.col("header")).alias("_lh"))
    positions = csv_files.header_positions(F.col("_lh"), aliases)
    files = files.select("*", *[p.alias(f"_p_{f}") for f, p in positions.items()]).drop("_lh")
    missing = F.lit(False)
    for f in required:
        missing = missing | _pos(f).isNull()
    return files.select(
        "*",
        (F.when(missing, F.lit("missing_columns"))
          .when(F.col("n_records") <= F.lit(1), F.lit("no_data"))
          .otherwise(F.lit("ok"))).alias("status"),
        F.greatest(F.col("n_records") - F.lit(1), F.lit(0)).cast("bigint").alias("total_rows"),
        csv_files.columns_mapped(F.col("header"), {f: _pos(f) for f in aliases}).alias("columns_mapped"),
    )


def _lines(files: DataFrame, aliases: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """One row per data line of ``ok`` files with the raw cell of every field."""
    positions = [f"_p_{f}" for f in aliases]
    exploded = csv_files.explode_data_lines(
        files, [*keep, "sep", *positions], F.col("status") == F.lit("ok"))
    cut = exploded.select(*keep, "line", *positions,
                          csv_files.raw_cells(F.col("_rec"), F.col("sep")).alias("_cells"))
    return cut.select(
        *keep, "line",
        *[csv_files.unquote(csv_files.cell(F.col("_cells"), _pos(f))).alias(f"_raw_{f}") for f in aliases],
        *[_pos(f).isNotNull().alias(f"_has_{f}") for f in aliases],
    )


def read_sales_files(uploads: DataFrame) -> DataFrame:
    """Sales uploads with file status, counts, mapped columns and records."""
    return read_files(uploads, "sales", SALES_ALIASES, ["date", "amount"])


def sales_lines(files: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every data line of the ``ok`` sales files, parsed, with ``reason`` NULL
    when accepted, else ``bad_date``, ``amount_not_positive`` or ``too_large`` (a
    number that its column can't hold).

    Amount, cost and quantity read as numbers; money rounds to cents halves
    away from zero, gross profit is taken before rounding; an absent cost
    column reads 0 and an absent quantity column 1.
    """
    lines = _lines(files, SALES_ALIASES, ["upload_id", "received_at"]).withColumn("_day", trim_text("_raw_date"))
    staged = lines.select(
        "upload_id", "received_at", "line",
        F.col("_raw_date").alias("date_raw"), F.col("_raw_amount").alias("amount_raw"),
        read_instant(F.col("_day"), tz).alias("sold_at"),
        parse_number(F.col("_raw_amount")).alias("_amount"),
        F.when(F.col("_has_cost"), parse_number(F.col("_raw_cost"))).otherwise(F.lit(0.0)).alias("_cost"),
        F.when(F.col("_has_quantity"), parse_number(F.col("_raw_quantity"))).otherwise(F.lit(1.0))
        .alias("_quantity"),
        blank_to_null(F.col("_raw_store_id")).alias("store_id"),
        blank_to_null(F.col("_raw_product_id")).alias("product_id"),
        clean_promo_code(F.col("_raw_promo_code")).alias("promo_code"),
        clean_phone(F.col("_raw_phone")).alias("customer_phone_normalized"),
    )
    return staged.select(
        "upload_id", "received_at", "line",
        (F.when(F.col("sold_at").isNull(), F.lit("bad_date"))
          .when(F.col("_amount") <= F.lit(0.0), F.lit("amount_not_positive"))
          .when(to_money(F.col("_amount")).isNull() | to_money(F.col("_cost")).isNull()
                | to_money(F.col("_amount") - F.col("_cost")).isNull()
                | to_money(F.col("_quantity")).isNull(), F.lit("too_large"))).alias("reason"),
        "date_raw", "amount_raw",
        F.date_format("sold_at", "yyyy-MM").alias("period"),
        "store_id", "product_id",
        to_money(F.col("_amount")).alias("amount"),
        to_money(F.col("_cost")).alias("cost"),
        to_money(F.col("_amount") - F.col("_cost")).alias("gross_profit"),
        to_money(F.col("_quantity")).alias("quantity"),
        "promo_code", "customer_phone_normalized", "sold_at",
    )


def accepted_sales_lines(lines: DataFrame) -> DataFrame:
    """Accepted sales lines keyed by ``(upload_id, line)``."""
    return lines.filter(F.col("reason").isNull()).select(*SALES_LINE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every rejected sales line, uncapped, with its reason and raw date and
    amount cells."""
    return (lines.filter(F.col("reason").isNotNull())
            .select("upload_id", "line", "reason", "date_raw", "amount_raw"))


def rejected_files(reports: DataFrame) -> DataFrame:
    """Files rejected as a whole, as rejects of line 0 with the file's status as reason."""
    return (reports.filter(F.col("status") != F.lit("ok"))
            .select("upload_id", F.lit(0).alias("line"), F.col("status").alias("reason"),
                    F.lit(None).cast("string").alias("date_raw"),
                    F.lit(None).cast("string").alias("amount_raw")))


def upload_report(files: DataFrame, lines: DataFrame, cap: int) -> DataFrame:
    """Per file: status, total_rows, inserted, error_count, columns_mapped and the
    first ``cap`` errors by line (counts are 0 unless the status is ``ok``)."""
    counts = lines.groupBy("upload_id").agg(
        F.count_if(F.col("reason").isNull()).alias("_inserted"),
        F.count_if(F.col("reason").isNotNull()).alias("_errors"))
    first = (lines.filter(F.col("reason").isNotNull())
             .withColumn("_rn", F.row_number().over(Window.partitionBy("upload_id").orderBy("line")))
             .filter(F.col("_rn") <= cap)
             .groupBy("upload_id")
             .agg(F.sort_array(F.collect_list(F.struct("line", "reason"))).alias("_first")))
    ok = F.col("status") == F.lit("ok")
    return (files.select("upload_id", "status", "total_rows", "columns_mapped")
            .join(counts, "upload_id", "left").join(first, "upload_id", "left")
            .select("upload_id", "status", "total_rows",
                    F.when(ok, F.coalesce(F.col("_inserted"), F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("inserted"),
                    F.when(ok, F.coalesce(F.col("_errors"), F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("error_count"),
                    "columns_mapped",
                    F.coalesce(F.col("_first"), F.array().cast("array<struct<line:bigint,reason:string>>"))
                    .alias("errors")))


def assign_sale_ids(accepted: DataFrame, sales: DataFrame) -> DataFrame:
    """Give accepted lines new sale ids after the current maximum, in upload and
    line order.

    Each file's offset comes from a running sum over the per-file counts (one
    row per file), and a line's rank within its file from a window partitioned
    by file, so no window spans the whole line table.
    """
    base = sales.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    counts = accepted.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)))
    rank = F.row_number().over(Window.partitionBy("upload_id").orderBy("line"))
    return (accepted.join(offsets.select("upload_id", "_offset"), "upload_id")
            .withColumn("id", (base + F.coalesce(F.col("_offset"), F.lit(0)) + rank).cast("bigint"))
            .drop("_offset"))


def read_spend_files(uploads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend uploads with file status (``unknown_campaign`` when the file's
    campaign does not exist), counts, mapped columns and records."""
    files = read_files(uploads, "spend", SPEND_ALIASES, ["date", "cost"])
    known = campaigns.select(F.col("id").alias("campaign_id"), F.lit(True).alias("_known")).distinct()
    files = files.join(known, "campaign_id", "left")
    return files.withColumn(
        "status",
        F.when((F.col("status") == F.lit("ok")) & F.col("_known").isNull(), F.lit("unknown_campaign"))
         .otherwise(F.col("status"))).drop("_known")


def spend_lines(files: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every data line of the ``ok`` spend files, parsed, with ``reason`` NULL when
    accepted, else ``bad_date``, ``negative_cost`` or ``too_large``.  Junk cost reads 0 and is
    accepted; counters round halves up and 0 becomes NULL."""
    lines = _lines(files, SPEND_ALIASES, ["upload_id", "campaign_id", "received_at"]).withColumn(
        "_day", trim_text("_raw_date"))

    def counter(field: str) -> Column:
        return F.when(F.col(f"_has_{field}"),
                      F.nullif(half_up_integer(parse_number(F.col(f"_raw_{field}"))),
                               F.lit(0).cast("bigint")))

    staged = lines.select(
        "upload_id", "campaign_id", "received_at", "line",
        read_instant(F.col("_day"), tz).alias("_instant"),
        parse_number(F.col("_raw_cost")).alias("_cost"),
        counter("impressions").alias("impressions"),
        counter("clicks").alias("clicks"),
        counter("conversions").alias("conversions"),
    )
    return staged.select(
        "upload_id", "campaign_id", "received_at", "line",
        (F.when(F.col("_instant").isNull(), F.lit("bad_date"))
          .when(F.col("_cost") < F.lit(0.0), F.lit("negative_cost"))
          .when(to_money(F.col("_cost")).isNull(), F.lit("too_large"))).alias("reason"),
        F.to_date("_instant").alias("date"),
        to_money(F.col("_cost")).alias("cost"),
        "impressions", "clicks", "conversions",
    )


def accepted_spend_lines(lines: DataFrame) -> DataFrame:
    """Accepted spend lines: upload, line, campaign, arrival time, date, cost
    and the three counters."""
    return lines.filter(F.col("reason").isNull()).drop("reason")
