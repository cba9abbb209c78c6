"""Sales statistics: overall, per month, per ISO week and per customer.

An order is one stored sales row; a file imported twice counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.functions.numbers import r0, r2, ratio
from candyfloss.functions.periods import iso_week

MONEY_SUM = "decimal(24,2)"


def _stats_aggs(with_gross_profit: bool = False, with_span: bool = False):
    aggs = [
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    ]
    if with_gross_profit:
        aggs.append(F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY_SUM).alias("total_gross_profit"))
    aggs += [
        F.count("promo_code").alias("orders_with_promo"),
        F.count_distinct("customer_phone_normalized").alias("unique_customers"),
    ]
    if with_span:
        aggs += [F.min("sold_at").alias("first_sale"), F.max("sold_at").alias("last_sale")]
    return aggs


def sales_stats(sales: DataFrame) -> DataFrame:
    """One row over all sales, also when there are none."""
    return sales.agg(*_stats_aggs(with_gross_profit=True, with_span=True))


def month_sales_stats(sales: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Orders, revenue, distinct customers and coded orders per ``period``.

    With a list of ``months`` (``YYYY-MM``), one row for each of them, with zeros where
    nothing was sold.
    """
    if months is None:
        return sales.groupBy("period").agg(*_stats_aggs())
    asked = sales.sparkSession.createDataFrame([(m,) for m in dict.fromkeys(months)], "period string")
    found = month_sales_stats(sales.filter(F.col("period").isin(*months)))
    zeros = {name: kind for name, kind in found.dtypes if name != "period"}
    return asked.join(found, "period", "left").select(
        "period", *[F.coalesce(name, F.lit(0).cast(kind)).alias(name) for name, kind in zeros.items()])


def repeated_imports(sales: DataFrame, block_ids: int = 1_000_000) -> DataFrame:
    """Sales that repeat an earlier one in all but their id, by the distance of the two ids.

    Lines of a file imported twice share one distance (``id_shift``), while sales that are
    equal by chance scatter.  Each sale is paired with the nearest earlier one that it
    repeats: first among the ids of its own block of ids, then the first of each block
    with the last of an earlier block, so that no task has to order all copies of a sale.
    """
    content = [c for c in sales.columns if c != "id"]
    block = F.floor(F.col("id") / block_ids)
    in_block = Window.partitionBy(*content, "_block").orderBy("id")
    ordered = sales.withColumn("_block", block).select(
        "id", *content, "_block", F.lag("id").over(in_block).alias("_before"))
    blocks = ordered.groupBy(*content, "_block").agg(F.min("id").alias("id"), F.max("id").alias("_last"))
    firsts = blocks.select(
        "id", "amount", F.lag("_last").over(Window.partitionBy(*content).orderBy("_block")).alias("_before"))
    pairs = ordered.select("id", "amount", "_before").unionByName(firsts).filter(F.col("_before").isNotNull())
    return pairs.groupBy((F.col("id") - F.col("_before")).alias("id_shift")).agg(
        F.count(F.lit(1)).alias("sales"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.sum("amount").cast(MONEY_SUM).alias("revenue"))


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Retention and lifetime value of customers by the month of their first purchase.

    Sales are reduced to one row per customer and month before customers meet their
    first month, so a phone that many share costs no more than its months.
    """
    month = F.trunc("sold_at", "MM")
    monthly = (sales.filter(F.col("customer_phone_normalized").isNotNull())
               .groupBy("customer_phone_normalized", month.alias("_month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")))
    first = F.min("_month").over(Window.partitionBy("customer_phone_normalized"))
    cells = monthly.withColumn("_first", first).groupBy(
        F.date_format("_first", "yyyy-MM").alias("cohort"),
        F.months_between("_month", "_first").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
          F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    of_cohort = Window.partitionBy("cohort").orderBy("months_since")
    size = F.first("customers").over(of_cohort)
    return cells.select(
        "cohort", "months_since", "customers", "orders", "revenue",
        r2(F.col("customers").cast("double") / size * F.lit(100.0)).alias("retention"),
        r2(F.sum("revenue").over(of_cohort).cast("double") / size).alias("ltv"))


def weekly_sales_stats(sales: DataFrame) -> DataFrame:
    """Orders, revenue, distinct customers and coded orders per ISO week,
    labelled ``YYYY-Www`` with the ISO week-year."""
    return (sales.groupBy(iso_week(F.to_date("sold_at")).alias("week"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_revenue"),
                 F.count_distinct("customer_phone_normalized").alias("unique_customers"),
                 F.count("promo_code").alias("orders_with_promo")))


def customer_ltv(sales: DataFrame) -> DataFrame:
    """Lifetime value per customer phone (exact string)."""
    per_phone = (sales.filter(F.col("customer_phone_normalized").isNotNull())
                 .groupBy(F.col("customer_phone_normalized").alias("phone"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("amount").cast(MONEY_SUM).alias("revenue"),
                      F.sum("gross_profit").cast(MONEY_SUM).alias("gross_profit"),
                      F.min("sold_at").alias("first_sale"),
                      F.max("sold_at").alias("last_sale")))
    return per_phone.withColumn(
        "avg_check", F.floor(F.col("revenue").cast("double") / F.col("orders") + F.lit(0.5)).cast("double"))


def approx_month_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per month."""
    return sales.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("customer_phone_normalized", rsd).alias("unique_customers_est"))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` best products by revenue (ties by product id), with orders.

    Products are aggregated per month first; the ranking window then only sees
    one row per (month, product).
    """
    per_product = (sales.filter(F.col("product_id").isNotNull())
                   .groupBy("period", "product_id")
                   .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"),
                        F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("period").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= k)
            .select("period", "rn", "product_id", "revenue", "orders"))


def _rank_cuts(values: DataFrame, steps: int) -> DataFrame:
    """(measure, cuts): values above the k-th cut have at least k / ``steps`` of all rows below them.

    ``values`` has measure, value and n, the rows with that value.  Values are first counted
    by sign, length and leading digits, of which there are few thousand, and then within
    these groups, so that no task orders all values.
    """
    cents = F.abs(F.col("value") * 100).cast("decimal(38,0)").cast("string")
    coarse = F.signum("value") * (F.length(cents) * 1000 + F.substring(cents, 1, 3).cast("int"))
    grouped = values.withColumn("_group", coarse)
    below = Window.partitionBy("measure").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = grouped.groupBy("measure", "_group").agg(F.sum("n").alias("_n")).select(
        "measure", "_group", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("measure")).alias("_all"))
    within = Window.partitionBy("measure", "_group").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = grouped.withColumn("_within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(
        groups, ["measure", "_group"])
    worse = F.col("_before") + F.col("_within")
    return ranked.groupBy("measure").agg(F.array(*[
        F.max(F.when(worse * steps < F.col("_all") * k, F.col("value"))) for k in range(1, steps)]).alias("cuts"))


def customer_segments(sales: DataFrame, grades: int = 5) -> DataFrame:
    """Customers graded from 1 (worst) by their last purchase, number of orders and revenue.

    A grade tells what share of all customers is strictly worse, so equal customers always
    get equal grades.
    """
    customers = (sales.filter(F.col("customer_phone_normalized").isNotNull())
                 .groupBy(F.col("customer_phone_normalized").alias("phone"))
                 .agg(F.max(F.to_date("sold_at")).alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
                      F.sum("amount").cast(MONEY_SUM).alias("revenue")))
    measures = {name: value.cast(MONEY_SUM) for name, value in {
        "recency": F.unix_date("last_purchase"), "frequency": F.col("orders"), "monetary": F.col("revenue")}.items()}
    values = (customers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])).alias("_m"))
        .groupBy("_m.measure", "_m.value").agg(F.count(F.lit(1)).alias("n")))
    cuts = _rank_cuts(values, grades).agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts"))).alias("_cuts"))

    def grade(name: str) -> Column:
        return F.size(F.filter(F.col("_cuts")[name], lambda cut: measures[name] > cut)) + 1

    # The cuts are one row with three short lists.
    return customers.crossJoin(F.broadcast(cuts)).select(
        "phone", "last_purchase", "orders", "revenue", *[grade(name).alias(name) for name in measures])


def store_month_trends(sales: DataFrame) -> DataFrame:
    """Every shop's sales in every month of the table, against the month before and a year before.

    Sales without a shop form a shop of their own.  Months without sales have zeros.
    """
    month = F.trunc("sold_at", "MM")
    found = sales.groupBy("store_id", month.alias("_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("customer_phone_normalized").alias("customers"))
    span = sales.agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    zero = F.lit(0).cast("bigint")
    # One row with the first and the last month.
    every = sales.select("store_id").distinct().crossJoin(F.broadcast(span)).select(
        "store_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month"),
        zero.alias("orders"), F.lit(0).cast(MONEY_SUM).alias("revenue"), zero.alias("customers"))
    monthly = found.unionByName(every).groupBy("store_id", "_month").agg(
        *[F.max_by(name, "orders").alias(name) for name in ("revenue", "customers")], F.max("orders").alias("orders"))
    in_time = Window.partitionBy("store_id").orderBy("_month")

    def change(months: int) -> Column:
        before = F.lag("revenue", months).over(in_time)
        return F.when(before > 0, r0(ratio(F.col("revenue") - before, before) * F.lit(100.0)))

    return monthly.select(
        "store_id", F.date_format("_month", "yyyy-MM").alias("period"), "orders", "revenue", "customers",
        change(1).alias("month_change"), change(12).alias("year_change"))
