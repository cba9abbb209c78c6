"""Monthly and weekly analysis queries and the job that appends their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyfloss.functions.periods import MONTHS, WEEKS, Calendar
from candyfloss.operators import campaigns as camp
from candyfloss.operators import reports as op
from candyfloss.operators import sales as sales_ops
from candyfloss.session import pin_utc
from candyfloss.sources.tables import Tables


def _tables(spark: SparkSession, location: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, location)


def _sales(t: Tables, calendar: Calendar) -> DataFrame:
    """Sales whose ``period`` is one of the calendar's.  Months are stored with each sale."""
    if calendar is MONTHS:
        return t.shop_sales
    return t.shop_sales.withColumn("period", calendar.label(F.to_date("sold_at")))


def _analysis(t: Tables, calendar: Calendar) -> DataFrame:
    return op.monthly_stats(_sales(t, calendar), t.campaigns, t.channels, calendar)


def _briefs(t: Tables, calendar: Calendar) -> DataFrame:
    stats = _analysis(t, calendar)
    periods = stats.select(F.col("period_label").alias("period"),
                           calendar.first_day(F.col("period_label")).alias("month_start"))
    rows = camp.month_campaign_rows(t.campaigns, t.channels, t.campaign_daily, t.shop_sales, periods, calendar)
    return op.monthly_briefs(stats, rows, sales_ops.top_products(_sales(t, calendar)), calendar)


def monthly_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Per sales month: its number of campaigns and the month's sales statistics."""
    return _analysis(_tables(spark, location), MONTHS)


def weekly_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Per ISO week with sales: its number of campaigns and the week's sales statistics."""
    return _analysis(_tables(spark, location), WEEKS)


def monthly_briefs(spark: SparkSession, location: str) -> DataFrame:
    """Per month: the statistics, a written brief and the graded campaigns as JSON."""
    return _briefs(_tables(spark, location), MONTHS)


def weekly_briefs(spark: SparkSession, location: str) -> DataFrame:
    """Per ISO week: the statistics, a written brief and the graded campaigns as JSON."""
    return _briefs(_tables(spark, location), WEEKS)


def monthly_commentary(spark: SparkSession, location: str) -> DataFrame:
    """Per month: a commentary on the brief (changes against the previous
    month, promo share, best and losing campaigns, top product) as text and
    JSON insights, written by fixed rules."""
    t = _tables(spark, location)
    return op.monthly_commentary(_briefs(t, MONTHS), sales_ops.top_products(t.shop_sales))


def append_reports(spark: SparkSession, location: str, target: str, now=None,
                   calendar: Calendar = MONTHS) -> DataFrame:
    """Append one report per month (or week, by the ``calendar``) to the reports table at
    ``target`` (Parquet), starting from the stored reports; returns the appended rows.
    The insights JSON holds the brief's grades and the commentary on it.
    Running it again appends another set, as the reports log is append-only."""
    t = _tables(spark, location)
    stored = spark.read.parquet(target) if _exists(spark, target) else t.reports
    briefs = _briefs(t, calendar)
    comments = op.monthly_commentary(briefs, sales_ops.top_products(_sales(t, calendar)))
    rows = op.report_rows(op.with_commentary(briefs, comments), stored, now, calendar)
    rows.write.mode("append").parquet(target)
    return rows


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
