"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the least node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); the component is its least node.

    Alternates two steps that hang nodes on smaller ones until nothing moves; each
    pass about halves the depth.  Passes are written to the checkpoint folder.
    """
    current = materialise(
        links.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .where("high > low")
        .distinct()
    )
    state = _state(current)
    while True:
        current = materialise(_small_star(_large_star(current)))
        before, state = state, _state(current)
        if state == before:
            break
    nodes = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = nodes.select(F.col("component").alias("node"), "component").distinct()
    return nodes.union(roots)


def _state(links: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(links.agg(
        F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    ).first())


def merge_groups(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join groups along pairs of members; ``groups`` names each member's group by its least one."""
    while True:
        one, other = groups[left], groups[right]
        apart = one != other
        if not apart.any():
            return
        left, right, one, other = left[apart], right[apart], one[apart], other[apart]
        np.minimum.at(groups, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(shorter := groups[groups], groups):
            groups[:] = shorter
