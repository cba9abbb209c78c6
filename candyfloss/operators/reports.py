"""Monthly and weekly analysis: per-month sales statistics, a written brief, campaign
grades and the report rows that store them.

Functions about months do the same for ISO weeks when they get that calendar and sales
whose ``period`` is the week.  Everything is computed for all periods at once.  The brief lists the month's
campaigns by revenue, all of them, and its top products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.functions.numbers import r2, ratio
from candyfloss.functions.periods import MONTHS, Calendar
from candyfloss.operators import campaigns as camp
from candyfloss.operators import sales as sales_ops

MONEY_SUM = "decimal(24,2)"
TOP_CAMPAIGNS = 5


def monthly_stats(sales: DataFrame, campaigns: DataFrame, channels: DataFrame,
                  calendar: Calendar = MONTHS) -> DataFrame:
    """Per sales month: number of its campaigns and the month's sales statistics.

    A month with neither campaigns nor orders gives no row.
    """
    stats = sales_ops.month_sales_stats(sales)
    months = stats.select("period", calendar.first_day(F.col("period")).alias("month_start"))
    selectable = camp.campaigns_with_channel(campaigns, channels)
    counts = (camp.campaigns_in_months(selectable.select("id", "status", "start_date", "end_date"), months, calendar)
              .groupBy("period").agg(F.count(F.lit(1)).alias("campaigns_count")))
    joined = stats.join(counts, "period", "left")
    out = joined.select(
        F.col("period").alias("period_label"),
        F.coalesce(F.col("campaigns_count"), F.lit(0)).cast("bigint").alias("campaigns_count"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(F.col("orders_with_promo"), F.lit(0)).cast("bigint").alias("orders_with_promo"),
    )
    return out.filter((F.col("campaigns_count") > 0) | (F.col("total_orders") > 0))


def monthly_briefs(stats: DataFrame, month_campaigns: DataFrame, products: DataFrame,
                   calendar: Calendar = MONTHS) -> DataFrame:
    """One brief per month: totals, campaigns by revenue with ROI and grade,
    and the top products, plus a JSON of grades for the report's insights.

    ``month_campaigns`` holds the rows of ``campaigns.month_campaign_rows``;
    each campaign's grade is a column of its own row."""
    graded = month_campaigns.withColumn("band", camp.roi_band(F.col("roi_percent")))
    month = Window.partitionBy("period")
    listed = graded.select(
        "*", F.row_number().over(month.orderBy(F.col("revenue").desc(), F.col("id"))).alias("_rn"),
        F.row_number().over(month.orderBy(F.col("roi_percent").desc_nulls_last(), F.col("id"))).alias("_best"),
        F.row_number().over(month.orderBy(F.col("roi_percent").asc_nulls_last(), F.col("id"))).alias("_worst"))
    line = F.format_string(
        "%d. %s (%s): spent %s, revenue %s, orders %d, ROI %s, %s",
        F.col("_rn"), F.trim(F.col("name")), F.col("channel_name"), F.col("spent").cast("string"),
        F.col("revenue").cast("string"), F.col("orders"),
        F.coalesce(F.concat(F.col("roi_percent").cast("bigint").cast("string"), F.lit("%")), F.lit("n/a")),
        F.col("band"))

    def ranked(position: str, take: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(take, F.struct(position, "id", "name", "roi_percent"))))

    # Everything about a month's campaigns comes from one pass over them.
    of_campaigns = listed.groupBy("period").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_rn", line.alias("t")))),
                                 lambda s: s["t"]), "\n").alias("_campaign_text"),
        F.sort_array(F.collect_list("band")).alias("_bands"),
        ranked("_best", F.col("roi_percent").isNotNull() & (F.col("_best") <= TOP_CAMPAIGNS)).alias("_top"),
        ranked("_worst", F.col("band").isin("loss", "poor")).alias("_weak"))
    of_campaigns = of_campaigns.withColumn("band_counts", F.map_from_entries(F.transform(
        F.array_distinct("_bands"),
        lambda band: F.struct(band, F.size(F.filter("_bands", lambda b: b == band)).cast("bigint")))))
    product_lines = products.groupBy("period").agg(
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("rn", F.format_string(
                "%d. %s: revenue %s, orders %d", F.col("rn"), F.col("product_id"),
                F.col("revenue").cast("string"), F.col("orders")).alias("t")))),
            lambda s: s["t"]), "\n").alias("_product_text"))
    j = (stats.withColumnRenamed("period_label", "period")
         .join(of_campaigns, "period", "left").join(product_lines, "period", "left"))
    brief = F.concat_ws(
        "\n",
        F.format_string(calendar.unit.capitalize() + " %s: %d orders, revenue %s, %d customers, %d orders with a promo code.",
                        F.col("period"), F.col("total_orders"), F.col("total_revenue").cast("string"),
                        F.col("unique_customers"), F.col("orders_with_promo")),
        F.format_string("Campaigns (%d) by revenue:", F.col("campaigns_count")),
        F.coalesce(F.col("_campaign_text"), F.lit("none")),
        F.lit("Top products:"),
        F.coalesce(F.col("_product_text"), F.lit("none")),
    )

    def slim(c):
        return F.transform(F.coalesce(F.col(c), F.array()),
                           lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name"),
                                              s["roi_percent"].alias("roi_percent")))

    insights = F.to_json(F.struct(
        F.format_string("%d campaigns, revenue %s", F.col("campaigns_count"),
                        F.col("total_revenue").cast("string")).alias("summary"),
        slim("_top").alias("top_campaigns"),
        slim("_weak").alias("weak_campaigns"),
        F.coalesce(F.col("band_counts"), F.create_map().cast("map<string,bigint>")).alias("roi_bands"),
    ))
    return j.select(F.col("period").alias("period_label"), "campaigns_count", "total_orders",
                    "total_revenue", "unique_customers", "orders_with_promo",
                    brief.alias("brief"), insights.alias("insights"))


def report_rows(briefs: DataFrame, reports: DataFrame, now=None, calendar: Calendar = MONTHS) -> DataFrame:
    """Rows to append to the reports table, one per brief; a rerun appends
    again.  New ids follow the stored maximum in order of time."""
    base = reports.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    prompt = F.to_json(F.struct(
        "campaigns_count",
        F.struct("total_orders", "total_revenue", "unique_customers", "orders_with_promo")
        .alias("sales_stats")))
    return briefs.select(
        (base + F.row_number().over(Window.orderBy("period_label"))).alias("id"),
        F.lit(calendar.unit).alias("period_type"), "period_label", stamp.alias("generated_at"),
        F.lit(None).cast("string").alias("llm_model"), prompt.alias("prompt_data"),
        F.lit("").alias("report_html"), "insights", F.lit(False).alias("sent_to_telegram"))


_INSIGHTS_SCHEMA = ("summary string, top_campaigns array<struct<id:bigint, name:string, roi_percent:double>>, "
                    "weak_campaigns array<struct<id:bigint, name:string, roi_percent:double>>, "
                    "roi_bands map<string,bigint>")


def monthly_commentary(briefs: DataFrame, products: DataFrame) -> DataFrame:
    """A written commentary on each monthly brief, from fixed rules.

    Per month: revenue and orders against the previous sales month, the share
    of orders with a promo code, the best campaign by ROI, how many campaigns
    lose money, and the best-selling product.  The sentences and the figures
    behind them are returned as ``commentary`` (text) and ``insights`` (JSON),
    ready to be stored with the month's report.

    The month-over-month step is a window over the month list, which the
    calendar bounds (twelve rows a year).
    """
    def pct(a: Column, b: Column) -> Column:
        return F.when(b > 0, r2(ratio(a - b, b) * F.lit(100.0)))

    order = Window.orderBy("period_label")
    info = F.from_json("insights", _INSIGHTS_SCHEMA)
    top_product = (products.filter(F.col("rn") == F.lit(1))
                   .select(F.col("period").alias("period_label"), F.col("product_id").alias("_product"),
                           F.col("revenue").alias("_product_revenue")))
    b = (briefs.join(top_product, "period_label", "left")
         .select("*", F.lag("period_label").over(order).alias("_prev"),
                 F.lag("total_revenue").over(order).alias("_prev_revenue"),
                 F.lag("total_orders").over(order).alias("_prev_orders"),
                 info.alias("_info")))
    revenue_change = pct(F.col("total_revenue"), F.col("_prev_revenue"))
    orders_change = pct(F.col("total_orders"), F.col("_prev_orders"))
    promo_share = F.when(F.col("total_orders") > 0,
                         r2(ratio(F.col("orders_with_promo"), F.col("total_orders")) * F.lit(100.0)))
    best = F.get(F.col("_info.top_campaigns"), 0)
    losing = F.coalesce(F.col("_info.roi_bands")["loss"], F.lit(0).cast("bigint"))

    def moved(label: str, change: Column) -> Column:
        return F.when(change.isNotNull(), F.format_string(
            "%s %s %s%% against %s.", F.lit(label),
            F.when(change >= 0, F.lit("rose")).otherwise(F.lit("fell")),
            F.abs(change).cast("string"), F.col("_prev")))

    sentences = F.filter(F.array(
        moved("Revenue", revenue_change),
        moved("Orders", orders_change),
        F.when(promo_share.isNotNull(),
               F.format_string("%s%% of orders carried a promo code.", promo_share.cast("string"))),
        F.when(best.isNotNull(), F.format_string("Best campaign by ROI: %s (%s%%).",
                                                 F.trim(best["name"]), best["roi_percent"].cast("bigint").cast("string"))),
        F.when(losing > 0, F.format_string("%d campaigns lose money.", losing)),
        F.when(F.col("_product").isNotNull(), F.format_string(
            "Top product: %s (revenue %s).", F.col("_product"), F.col("_product_revenue").cast("string"))),
    ), lambda s: s.isNotNull())
    insights = F.to_json(F.struct(
        revenue_change.alias("revenue_change_pct"), orders_change.alias("orders_change_pct"),
        promo_share.alias("promo_share_pct"), best.alias("best_campaign"),
        losing.alias("losing_campaigns"), F.col("_product").alias("top_product"),
        sentences.alias("comments")), {"ignoreNullFields": "false"})
    return b.select("period_label", F.array_join(sentences, " ").alias("commentary"),
                    insights.alias("insights"))


_COMMENTARY_SCHEMA = ("revenue_change_pct double, orders_change_pct double, promo_share_pct double, "
                      "best_campaign struct<id:bigint, name:string, roi_percent:double>, "
                      "losing_campaigns bigint, top_product string, comments array<string>")


def with_commentary(briefs: DataFrame, commentary: DataFrame) -> DataFrame:
    """Briefs whose ``insights`` JSON also holds the month's commentary."""
    info = F.from_json("insights", _INSIGHTS_SCHEMA)
    c = commentary.select("period_label", F.from_json("insights", _COMMENTARY_SCHEMA).alias("_c"))
    return (briefs.join(c, "period_label", "left")
            .withColumn("insights", F.to_json(F.struct(
                info["summary"].alias("summary"), info["top_campaigns"].alias("top_campaigns"),
                info["weak_campaigns"].alias("weak_campaigns"), info["roi_bands"].alias("roi_bands"),
                F.col("_c").alias("commentary"))))
            .drop("_c"))
