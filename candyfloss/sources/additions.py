"""Rows that jobs add to stored tables, kept beside them run by run.

Every run writes its own rows to ``<added>/<table>.parquet/run=<id>`` and, when all of
them are written, one row to ``<added>/finished_runs.parquet``.  Only rows of finished
runs are read, so what a stopped run left behind never counts, and its inputs are taken
up by the next run.  Stored tables are never rewritten: a run costs what it adds.

A run can also replace whole months of a table.  It then writes the new version of each
such month and lists the months in ``<table>_months``; the latest finished run that lists
a month decides it, and the files of all other months stay as they are.
"""

from __future__ import annotations

import time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "finished_runs"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _table(added: str, name: str) -> str:
    return f"{added.rstrip('/')}/{name}.parquet"


def added_rows(spark: SparkSession, added: str, name: str, columns: str) -> DataFrame:
    """The rows that finished runs added to a table, with the ``run`` of each;
    ``columns`` is their schema as DDL."""
    schema = f"{columns}, run bigint"
    if not (path_exists(spark, _table(added, FINISHED)) and path_exists(spark, _table(added, name))):
        return spark.createDataFrame([], schema)
    finished = spark.read.schema("run bigint").parquet(_table(added, FINISHED))
    return spark.read.schema(schema).parquet(_table(added, name)).join(finished, "run", "left_semi")


def newest_per_key(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Stored rows, each replaced by what the latest run wrote for its ``key``."""
    latest = rows.groupBy(key).agg(F.max("run").alias("run"))
    return (stored.join(latest, key, "left_anti").select(*stored.columns)
            .unionByName(rows.join(latest, [key, "run"]).select(*stored.columns)))


def in_months(date: Column, months: list[str]) -> Column:
    """Whether a date lies in one of the months (``YYYY-MM``), as ranges that Parquet
    readers skip row groups by."""
    first = [F.lit(f"{month}-01").cast("date") for month in months]
    return reduce(or_, [(date >= d) & (date < F.add_months(d, 1)) for d in first], F.lit(False))


def with_replaced_months(stored: DataFrame, added: str, name: str, columns: str, date: str = "date") -> DataFrame:
    """A table whose months come from the latest finished run that replaced them, if any.

    Only the list of replaced calendar months reaches the driver.
    """
    spark = stored.sparkSession
    latest = (added_rows(spark, added, f"{name}_months", "month string")
              .groupBy("month").agg(F.max("run").alias("run")).collect())
    if not latest:
        return stored
    months: dict[int, list[str]] = {}
    for row in latest:
        months.setdefault(row["run"], []).append(row["month"])
    rows = added_rows(spark, added, name, f"{columns}, month string").filter(reduce(
        or_, [(F.col("run") == run) & F.col("month").isin(replaced) for run, replaced in months.items()]))
    kept = stored.filter(~in_months(F.col(date), [row["month"] for row in latest]) | F.col(date).isNull())
    return kept.unionByName(rows.select(*stored.columns))


class Run:
    """One run of a job that adds rows below ``added``."""

    def __init__(self, spark: SparkSession, added: str):
        self.spark, self.added = spark, added
        self.id = time.time_ns()
        self.paths: dict[str, str] = {}

    def write(self, rows: DataFrame, name: str, *partition_columns: str) -> DataFrame:
        """Write this run's rows of a table and return them as written."""
        path = self.paths[name] = f"{_table(self.added, name)}/run={self.id}"
        rows.write.partitionBy(*partition_columns).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def finish(self) -> dict[str, str]:
        """Make the run count; returns the path of each table's new rows."""
        (self.spark.range(1).select(F.lit(self.id).alias("run"))
         .write.mode("append").parquet(_table(self.added, FINISHED)))
        return self.paths
