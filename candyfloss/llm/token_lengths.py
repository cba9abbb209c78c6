"""Exact histogram of encoded document lengths.

Documents are aggregated by their number of tokens.  Suffix sums over that
histogram then answer, for every context limit, how many documents are longer,
how many tokens they hold and how many tokens remain if each document is cut at
the limit, without touching the texts again.

A null text counts as an empty one (0 tokens); an empty table gives an empty
histogram.  Texts may be of any length and hold white space in runs of any length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise

# How texts are split into pieces before byte pairs merge within each piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Runs of white space from this length on are encoded apart, as the splitting pattern can't
# look through millions of blanks at once.
_LONG_RUN = 10_000
_BLANKS = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUNS = re.compile(rf"(?<!{_BLANKS}){_BLANKS}{{{_LONG_RUN},}}")

# Lengths are summed in spans of this many before the spans are summed up.
_SPAN = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a byte-pair vocabulary: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenCounter:
    """Counts the tokens of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.texts, self.runs = (
            tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (SPLIT_PATTERN, r"\s+")
        )

    def count(self, text: str) -> int:
        if len(text) < _LONG_RUN:
            return len(self.texts(text))
        total, start = 0, 0
        for run in _LONG_RUNS.finditer(text):
            # A run is one piece, but for its last blank, which belongs to what follows.
            end = run.end() - (run.end() < len(text))
            total += len(self.texts(text[start:run.start()])) + len(self.runs(text[run.start():end]))
            start = end
        return total + len(self.texts(text[start:]))


def length_histogram(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """(n_tokens, documents): how many documents encode to each length."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(ranks)
        for batch in batches:
            lengths = [counter.count(t) if t else 0 for t in batch["text"]]
            n_tokens, documents = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pd.DataFrame({"n_tokens": n_tokens, "documents": documents})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(
        count, "n_tokens long, documents long"
    )
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add to each length what all documents of at least that length amount to.

    ``documents_at_least`` and ``tokens_at_least`` are the suffix sums,
    ``kept_tokens`` what remains of the collection if documents are cut at
    ``n_tokens``, and ``share_at_most`` the quantile that the length stands for.
    The running sums go over spans of lengths first and then within each span,
    so no task sees more rows than one span or the list of spans.
    """
    # Computed once, since the texts behind it are costly to encode.
    rows = materialise(histogram).withColumns({
        "span": F.floor(F.col("n_tokens") / _SPAN),
        "tokens": F.col("n_tokens") * F.col("documents"),
    })
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("span")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = rows.groupBy("span").agg(
        F.sum("documents").alias("span_documents"), F.sum("tokens").alias("span_tokens")
    ).select(
        "span",
        F.coalesce(F.sum("span_documents").over(longer), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("span_tokens").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("span_documents").over(every).alias("all_documents"),
        F.sum("span_tokens").over(every).alias("all_tokens"),
    )
    within = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    summed = rows.join(spans, "span").withColumns({
        "documents_at_least": F.col("documents_above") + F.sum("documents").over(within),
        "tokens_at_least": F.col("tokens_above") + F.sum("tokens").over(within),
    })
    return summed.select(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        (
            F.col("all_tokens") - F.col("tokens_at_least")
            + F.col("n_tokens") * F.col("documents_at_least")
        ).alias("kept_tokens"),
        (
            (F.col("all_documents") - F.col("documents_at_least") + F.col("documents"))
            / F.col("all_documents")
        ).alias("share_at_most"),
    )


def context_limits(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """(context_limit, longer_documents, kept_tokens) for any limits.

    ``sums`` comes from :func:`with_suffix_sums`.  The shortest length above a
    limit holds the answer, since no document ends in between; beyond the longest
    document everything is kept.
    """
    above = [
        F.min_by(
            F.struct(
                F.lit(limit).cast("long").alias("context_limit"),
                F.col("documents_at_least").alias("longer_documents"),
                (
                    F.col("kept_tokens")
                    - (F.col("n_tokens") - limit) * F.col("documents_at_least")
                ).alias("kept_tokens"),
            ),
            F.when(F.col("n_tokens") > limit, F.col("n_tokens")),
        ).alias(f"at_{limit}")
        for limit in limits
    ]
    all_kept = [
        F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            F.lit(0).cast("long").alias("longer_documents"),
            F.coalesce(F.col("all_tokens"), F.lit(0)).cast("long").alias("kept_tokens"),
        )
        for limit in limits
    ]
    row = sums.agg(F.max("tokens_at_least").alias("all_tokens"), *above)
    answers = F.array(*[
        F.coalesce(F.col(f"at_{limit}"), whole) for limit, whole in zip(limits, all_kept)
    ])
    return row.select(F.inline(answers))


def length_quantiles(sums: DataFrame, shares: Sequence[float]) -> DataFrame:
    """(share, n_tokens): the shortest length that at least a share of the documents keep to."""
    found = sums.agg(*[
        F.min(F.when(F.col("share_at_most") >= share, F.col("n_tokens"))).alias(f"q{i}")
        for i, share in enumerate(shares)
    ])
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(float(share)).alias("share"), F.col(f"q{i}").alias("n_tokens"))
        for i, share in enumerate(shares)
    ])))
