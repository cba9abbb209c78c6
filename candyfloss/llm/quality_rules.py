"""Text quality as a sparse ensemble of rules.

Statistics of a text (length, repetition, symbols, capitals ...) feed shallow
trees.  Every path from a root to a node is a rule, a conjunction of comparisons.
A lasso logistic regression weighs the rules and drops most of them.  What remains
compiles into one Spark column, so scoring runs without Python.

Null texts count as empty ones and get a score like any other text.  If the
examples hold one class only, or none at all, the score is the smoothed share of
good examples.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise


@dataclass(frozen=True)
class Condition:
    """One comparison of a statistic with a threshold."""

    statistic: str
    above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, on the scale of log odds."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """The probability of good quality, from 0 to 1."""
        parts = [
            F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-reduce(add, parts, F.lit(self.intercept))))


def _holds(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, [condition.column(statistics) for condition in rule])


def text_statistics(text: Column) -> Column:
    """A struct of doubles that describe a whole text."""
    whole = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(whole), F.lit(1))
    words = F.split(F.trim(whole), r"\s+")
    n_words = F.size(words)

    def share(pattern: str) -> Column:
        return (F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))) / chars

    return F.struct(
        F.log1p(F.length(whole)).alias("log_chars"),
        (F.length(whole) / n_words).alias("chars_per_word"),
        (F.size(F.array_distinct(words)) / n_words).alias("distinct_words"),
        share(r"\p{Lu}+").alias("capitals"),
        share(r"[0-9]+").alias("digits"),
        share(r"[^\p{L}\p{N}\s.,]+").alias("symbols"),
        share(r"[.,]+").alias("stops"),
        share(r"\n+").alias("line_breaks"),
    )


def _tree_rules(description: str, statistics: list[str]) -> set[Rule]:
    """The paths to every node of the trees that a forest's description prints."""
    rules: set[Rule] = set()
    path: list[Condition] = []
    for line in description.splitlines():
        found = re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            indent, feature, sign, threshold = found.groups()
            depth = len(indent) - 4  # the first split of a tree is printed behind four blanks
            path = path[:depth]
            path.append(Condition(statistics[int(feature)], sign == ">", float(threshold)))
            rules.add(tuple(path))
    return rules


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most_examples: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    lasso: float = 0.001,
) -> RuleEnsemble:
    """Learn a rule ensemble from the documents that ``labels`` marks 0 or 1.

    About ``most_examples`` labelled documents are drawn by hash of their id when
    there are more; that bounds the broadcast of their ids and the training table.
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).where(
        F.col("label").isin(0.0, 1.0) & F.col("id").isNotNull()
    )
    share = most_examples / max(marked.count(), 1)
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    examples = materialise(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(drawn), "id")
        .select("label", text_statistics(F.col("text")).alias("statistics"))
        .repartition(8)
    )
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble(log((good + 1) / (bad + 1)), {})

    names = examples.schema["statistics"].dataType.names
    features = array_to_vector(F.array(*[F.col("statistics")[n] for n in names]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(
        examples.select("label", features.alias("features"))
    )
    sample = examples.select("label", "statistics.*").toPandas()
    rules = sorted(_tree_rules(forest.toDebugString, names), key=lambda rule: (len(rule), repr(rule)))
    holds = np.array([_holds_in(rule, sample) for rule in rules], np.float64).reshape(len(rules), -1)
    # Of rules that hold for the same examples, the shortest stays.
    _, first = np.unique(holds, axis=0, return_index=True)
    intercept, weights = _lasso_logistic(holds[first].T, sample["label"].to_numpy(), lasso)
    return RuleEnsemble(
        intercept, {rules[i]: float(w) for i, w in zip(first, weights) if abs(w) > 1e-6}
    )


def _holds_in(rule: Rule, sample: pd.DataFrame) -> np.ndarray:
    """For which rows of a table of statistics a rule holds."""
    return reduce(and_, [
        (sample[c.statistic] > c.threshold) == c.above for c in rule
    ]).to_numpy()


def _lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500
) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty on the weights.

    Accelerated proximal gradient steps: a gradient step on the mean log loss, then
    each weight moves towards zero by the penalty.
    """
    columns = np.column_stack([np.ones(len(labels)), features])
    rate = 4 * len(labels) / np.linalg.norm(columns, 2) ** 2
    shrink = rate * penalty * np.r_[0.0, np.ones(features.shape[1])]
    weights = ahead = np.zeros(columns.shape[1])
    momentum = 1.0
    for _ in range(steps):
        errors = 1 / (1 + np.exp(-columns @ ahead)) - labels
        moved = ahead - rate * (columns.T @ errors) / len(labels)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return float(weights[0]), weights[1:]
