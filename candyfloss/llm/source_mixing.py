"""Temperature mixing of sources.

A source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised to its weight in the mixture.  The
exponent is found by bisection: the most even mixture that repeats no source more
often than allowed, or the one whose entropy meets a target.

The mixture is realised in epochs.  Every source goes through full epochs of its
documents and then part of one more, a prefix of a random permutation that fills
its token budget.  All copies are dealt into blocks, each of which holds every
source in its weight.

A token is a word here.  A null source is a source of its own, null and blank texts
have no tokens and are kept once, and an empty table gives an empty mixture.
Everything runs in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise

# Blocks of a mixture: at least this many, and more where they would exceed this many tokens.
_LEAST_BLOCKS = 1024
_BLOCK_TOKENS = 1 << 24
# A permutation is cut into this many runs, which are summed before one is looked at closely.
_RUNS = 4096
_BISECTIONS = 50


def count_words(text: Column) -> Column:
    """How many runs of non-blank characters a text has."""
    words = F.size(F.split(F.trim(F.translate(text, "\t\n\r\f\u000b", "     ")), " +"))
    return F.when(F.trim(F.translate(text, "\t\n\r\f\u000b", "     ")) == "", 0).otherwise(
        F.coalesce(words, F.lit(0))
    ).cast("long")


def source_weights(
    tokens: DataFrame, most_repeats: float | None = 2.0, entropy: float | None = None
) -> DataFrame:
    """(source, tokens, weight) from the tokens of each source.

    With ``entropy`` (in nats), the exponent meets that entropy as nearly as a value
    between 0 and 1 can; otherwise no source may be repeated more than ``most_repeats``
    times when the largest is used once.
    """
    known = tokens.where("tokens > 0")
    if entropy is None:
        summary = known.agg(
            F.sum("tokens").alias("total"), (F.min("tokens") / F.max("tokens")).alias("least_to_most")
        )
    else:
        # Sources of equal size have equal weights and are looked at together.
        summary = known.groupBy("tokens").agg(F.count("*").alias("sources")).agg(
            F.sum(F.col("tokens") * F.col("sources")).alias("total"),
            F.collect_list(F.struct("tokens", "sources")).alias("sizes"),
        )

    def too_even(exponent: Column) -> Column:
        if entropy is not None:
            def power(size: Column) -> Column:
                return F.pow(size["tokens"] / F.col("total"), exponent)

            total = F.aggregate("sizes", F.lit(0.0), lambda a, s: a + s["sources"] * power(s))
            mixed = F.aggregate(
                "sizes", F.lit(0.0),
                lambda a, s: a - s["sources"] * power(s) / total * F.log(power(s) / total),
            )
            return mixed > entropy
        # Against one epoch of the largest source, a source of share s has (s / largest)^(exponent - 1).
        return F.pow("least_to_most", exponent - 1) > most_repeats

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        return F.when(too_even(middle), F.struct(middle.alias("low"), bounds["high"].alias("high"))).otherwise(
            F.struct(bounds["low"].alias("low"), middle.alias("high"))
        )

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    exponent = F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTIONS)), start, halve)["high"]
    fitted = summary.select("total", exponent.alias("exponent"))
    raised = known.crossJoin(F.broadcast(fitted)).select(
        "source", "tokens", F.pow(F.col("tokens") / F.col("total"), F.col("exponent")).alias("power")
    )
    return raised.crossJoin(F.broadcast(raised.agg(F.sum("power").alias("power_sum")))).select(
        "source", "tokens", (F.col("power") / F.col("power_sum")).alias("weight")
    )


def _place(doc_id: str, text: str, seed: int) -> Column:
    """A document's place in its source's permutation, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 2)


def mixing_plan(
    measured: DataFrame,
    budget: int | None = None,
    most_repeats: float | None = 2.0,
    entropy: float | None = None,
) -> DataFrame:
    """(source, epochs, last_place, repeats, budget) that fill each source's part of the budget.

    ``measured`` has source, place and tokens of each document.  A source is used for
    ``epochs`` full passes and for the documents up to ``last_place`` once more, the
    longest prefix within its budget; ``repeats`` is its budget in passes.  Without a
    ``budget``, it is the least that uses every document at least once.  The budget for all
    sources together stands in every row.
    """
    run = F.shiftright("place", 62 - (_RUNS - 1).bit_length()).alias("run")
    runs = materialise(measured.groupBy("source", run).agg(F.sum("tokens").alias("tokens")))
    weights = materialise(source_weights(
        runs.groupBy("source").agg(F.sum("tokens").alias("tokens")), most_repeats, entropy
    ))
    least = F.max(F.col("tokens") / F.col("weight")) if budget is None else F.lit(float(budget))
    whole = weights.agg(least.alias("whole"))
    repeats = F.col("whole") * F.col("weight") / F.col("tokens")
    parts = weights.crossJoin(F.broadcast(whole)).withColumn("repeats", repeats).select(
        "source",
        "repeats",
        F.col("whole").alias("budget"),
        # A tiny tolerance keeps a source that fills its budget exactly from losing its last document.
        F.floor(F.col("repeats") + 1e-9).cast("int").alias("epochs"),
        F.floor((F.col("repeats") - F.floor(F.col("repeats") + 1e-9)) * F.col("tokens") + 1e-6).alias("rest"),
    )
    parts = materialise(parts)
    in_order = Window.partitionBy("source").orderBy("run")
    # The run in which the rest of the budget ends, and what it still has there.
    last_runs = (
        runs.withColumn("through", F.sum("tokens").over(in_order))
        .join(parts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("through") > F.col("rest")) & (F.col("through") - F.col("tokens") <= F.col("rest")))
        .groupBy("source")
        .agg(
            F.min("run").alias("run"),
            F.min_by(F.col("rest") - F.col("through") + F.col("tokens"), "run").alias("left_over"),
        )
        .toDF("of", "last_run", "left_over")
    )
    in_run = Window.partitionBy("source").orderBy("place")
    close = (
        measured.join(last_runs, F.col("source").eqNullSafe(F.col("of")) & (run == F.col("last_run")))
        .withColumn("through", F.sum("tokens").over(in_run))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("through") <= F.col("left_over"), F.col("place"))).alias("inside"),
            F.min("last_run").alias("last_run"),
        )
    )
    before_run = F.shiftleft("last_run", 62 - (_RUNS - 1).bit_length()) - 1
    ends = close.select(F.col("source").alias("of"), F.coalesce("inside", before_run).alias("last_place"))
    return materialise(
        parts.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "epochs", F.coalesce("last_place", F.lit(-1)).alias("last_place"), "repeats", "budget")
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    most_repeats: float | None = 2.0,
    entropy: float | None = None,
    blocks: int | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mixture: (document, epoch, block), a row for each time that a document is used.

    ``document`` is a struct of the document's columns.  Reading the blocks in order
    gives the sources in their weights throughout; within a block, any order will do.
    Without ``blocks``, their number follows the budget, so that a block of a large corpus
    still fits one task.
    """
    place = _place(doc_id, text, seed)
    measured = materialise(docs.select(
        F.col(source).alias("source"), place.alias("place"), count_words(F.col(text)).alias("tokens")
    ))
    plan = mixing_plan(measured, budget, most_repeats, entropy).withColumnRenamed("source", "of")
    if blocks is None:
        needed = plan.agg(F.max(F.ceil(F.col("budget") / _BLOCK_TOKENS)).cast("int")).scalar()
        n_blocks = F.greatest(F.lit(_LEAST_BLOCKS), needed)
    else:
        n_blocks = F.lit(blocks)
    used = docs.select(
        F.struct("*").alias("document"), F.col(source).alias("of_source"), place.alias("place")
    ).join(plan, F.col("of_source").eqNullSafe(F.col("of")), "left")
    # Sources without any token are outside the plan and are used once.
    times = F.coalesce(F.col("epochs") + (F.col("place") <= F.col("last_place")).cast("int"), F.lit(1))
    passed = F.col("epoch") - 1 + F.col("place") / float(1 << 62)
    return (
        used.where(times > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), times)))
        .select(
            "document",
            "epoch",
            F.least(
                F.floor(passed / F.coalesce("repeats", F.lit(1.0)) * n_blocks), n_blocks - 1
            ).alias("block"),
        )
    )
