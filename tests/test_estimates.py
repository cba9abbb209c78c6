"""Distinct-customer estimates stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from candyfloss.plans import sales


def test_month_estimates_close_to_exact(spark, odd):
    est = {r.period: (r.total_orders, r.unique_customers_est)
           for r in sales.approx_month_customers(spark, odd).collect()}
    from candyfloss.sources.tables import load_table
    exact = {r.period: (r.n, r.u) for r in load_table(spark, odd, "shop_sales").groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_phone_normalized").alias("u")).collect()}
    assert est.keys() == exact.keys()
    for p, (n, guess) in est.items():
        assert n == exact[p][0]
        assert abs(guess - exact[p][1]) <= 0.05 * exact[p][1]
