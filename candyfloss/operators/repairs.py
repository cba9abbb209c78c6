"""Undoing the second import of a sales file.

An import adds the lines of a file in order, so a file loaded twice shows as a stretch of
sales that repeats an earlier stretch line by line.  Single equal sales are no sign of
that: a customer may well buy the same thing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.operators.attribution import MONEY, customer_batch
from candyfloss.operators.sales import MONEY_SUM


def _line_digest(columns: list[str]) -> Column:
    """128 bits of all values, each with its length before it, so that only equal lines agree."""
    text = [F.col(c).cast("string") for c in columns]
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in text]))


def _in_order(lines: DataFrame, block_ids: int) -> DataFrame:
    """``lines`` with their place ``_at`` in id order, counted block by block of ids."""
    blocked = lines.withColumn("_block", F.floor(F.col("id") / block_ids))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of ids.
    before = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_block").orderBy("id"))
    return (blocked.withColumn("_place", place).join(before, "_block")
            .select(*lines.columns, (F.col("_before") + F.col("_place") - 1).alias("_at")))


def imported_again(sales: DataFrame, min_lines: int = 5, block_ids: int = 1_000_000) -> DataFrame:
    """Ids of the sales in any ``min_lines`` consecutive sales that repeat, in the same order
    and in all columns but the id, as many that all stand before them.

    The table is cut into pieces of ``block_ids`` sales; the first sales of a piece also go
    to the piece before it, so that stretches across a cut are seen.
    """
    lines = _in_order(sales.select("id", _line_digest([c for c in sales.columns if c != "id"]).alias("_line")), block_ids)
    length = max(block_ids, min_lines)
    own = F.floor(F.col("_at") / length)
    pieces = lines.select("*", F.explode(F.array_distinct(F.array(
        own, F.floor((F.col("_at") - (min_lines - 1)) / length)))).alias("_piece"))
    ahead = Window.partitionBy("_piece").orderBy("_at").rowsBetween(0, min_lines - 1)
    stretches = (pieces.select((own == F.col("_piece")).alias("_own"), F.collect_list("id").over(ahead).alias("_ids"),
                               F.collect_list("_line").over(ahead).alias("_lines"))
                 .filter(F.col("_own") & (F.size("_ids") == min_lines))
                 .select("_ids", F.md5(F.array_join("_lines", "")).alias("_stretch"),
                         F.col("_ids")[0].alias("_from"), F.col("_ids")[min_lines - 1].alias("_to")))
    repeated = (stretches.groupBy("_stretch").agg(F.min("_to").alias("_first_end"), F.max("_from").alias("_latest"))
                .filter(F.col("_first_end") < F.col("_latest")).drop("_latest"))
    return (stretches.join(repeated, "_stretch").filter(F.col("_first_end") < F.col("_from"))
            .select(F.explode("_ids").alias("id")).distinct())


def take_back(state: DataFrame, removed: DataFrame, kept: DataFrame) -> DataFrame:
    """First-touch state without the ``removed`` sales that had been folded into it.

    ``kept`` are the other folded sales; the last of them gives the customer's last purchase
    date.  First touches stay: the first of several equal sales is never removed.
    """
    gone = customer_batch(removed).select("phone_normalized", F.col("_n").alias("_gone"), F.col("_sum").alias("_gone_sum"))
    last = customer_batch(kept.join(gone.select(F.col("phone_normalized").alias("customer_phone_normalized")),
                                    "customer_phone_normalized", "left_semi")).select("phone_normalized", "_last_day")
    return (state.join(gone, "phone_normalized", "left").join(last, "phone_normalized", "left")
            .withColumns({
                "total_purchases": F.col("total_purchases") - F.coalesce("_gone", F.lit(0)),
                "total_sum": (F.col("total_sum") - F.coalesce("_gone_sum", F.lit(0))).cast(MONEY),
                "last_purchase_date": F.coalesce("_last_day", "last_purchase_date")})
            .select(*state.columns))


def with_removed(state: DataFrame, removed: DataFrame) -> DataFrame:
    """``state`` with the number and amount of each customer's removed sales."""
    gone = customer_batch(removed).select("phone_normalized", "_n", "_sum")
    return state.join(gone, "phone_normalized", "left").select(
        *state.columns, F.coalesce("_n", F.lit(0)).cast("bigint").alias("removed_purchases"),
        F.coalesce("_sum", F.lit(0)).cast(MONEY_SUM).alias("removed_sum"))
