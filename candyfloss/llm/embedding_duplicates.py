"""Near duplicates among vectors by Euclidean p-stable hashing.

Vectors are brought to length 1 and projected on random directions.  Projections cut
into steps of a fixed width give a bucket in each of several hash tables; vectors at a
small distance often share one.  Within a bucket, cosines are computed in double
precision, so no link is ever wrong.  The number of projections grows with the number
of vectors, to keep buckets small, and the number of tables follows from the share of
links at the very threshold that should be found; closer vectors are missed less often.

Equal vectors are compared once and count as often as they occur.  Large buckets are
compared part by part in tasks of their own.  A pair that meets in several tables counts
in the first.  What leaves a bucket is one row for each linked vector, never its pairs.

Vectors that are null, empty, zero or hold null or non-finite components link with
nothing, nor do rows without an id.  Vectors are compared with those of the same size
only.  Rows that share an id have the links of all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise
from candyfloss.llm.components import connected_components, merge_groups

# Width of a projection's steps; vectors of length 1 spread over about three of them.
_WIDTH = 2.0
# Distance of vectors that have nothing in common but a weak trend.
_FAR = 1.3
# Vectors without a near copy that a bucket may hold by chance, on average.
_STRAYS = 1.0
# A bucket with more vectors than this is compared in parts.
_PART_ROWS = 2048
_TASK_ROWS = 20_000
_BLOCK_ROWS = 512


def _same_step(distance: float, width: float) -> float:
    """Chance that two vectors at a distance fall into the same step of one projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))
    )


def plan_tables(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """(tables, projections of each) that find a ``recall`` share of the links at the threshold."""
    near = _same_step(math.sqrt(2 - 2 * threshold), _WIDTH)
    strays = math.log(max(vectors, 2) / _STRAYS) / -math.log(_same_step(_FAR, _WIDTH))
    projections = max(1, math.ceil(strays))
    return math.ceil(math.log(1 - recall) / math.log1p(-near**projections)), projections


def bucket_codes(vectors: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """The bucket of each vector of length 1 in each table, as numbers that tables don't share."""
    draw = np.random.default_rng(vectors.shape[1])
    directions = draw.normal(size=(vectors.shape[1], tables * projections))
    shifts = draw.uniform(0, _WIDTH, tables * projections)
    steps = np.floor((vectors @ directions + shifts) / _WIDTH).astype(np.int64)
    factors = draw.integers(-2**63, 2**63, tables * projections) | 1
    codes = (steps * factors).reshape(-1, tables, projections).sum(axis=2)
    return codes + draw.integers(-2**63, 2**63, tables)


def _unit(vectors: pd.Series) -> np.ndarray:
    values = np.stack(vectors).astype(np.float64)
    # Scaling by the largest component first keeps squares within range.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def compare_bucket(
    units: np.ndarray, codes: np.ndarray, copies: np.ndarray, bucket: int, n_left: int | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a bucket, its links that no earlier table has and a vector of its group.

    The first ``n_left`` are compared with the others; without that number, all are compared
    among themselves.
    """
    links, groups = np.zeros(len(units), np.int64), np.arange(len(units))
    table = int(np.nonzero(codes[0] == bucket)[0][0])
    within = n_left is None
    last = len(units) if within else n_left
    for start in range(0, last, _BLOCK_ROWS):
        end = min(start + _BLOCK_ROWS, last)
        first = start if within else n_left
        left, right = np.nonzero(units[start:end] @ units[first:].T >= threshold)
        left, right = left + start, right + first
        if within:
            left, right = left[left < right], right[left < right]
        for earlier in range(table):
            new = codes[left, earlier] != codes[right, earlier]
            left, right = left[new], right[new]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        merge_groups(groups, left, right)
    return links, groups


def embedding_duplicates(
    table: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.95,
    vector_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row.

    ``n_links`` counts the other vectors at a cosine of ``threshold`` or more and
    ``component_id`` is the smallest id that links lead to; its vector is ``kept``.
    """
    rows = table.select(F.col(vector_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = materialise(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    tables, projections = plan_tables(distinct.count(), threshold, recall)

    def hash_vectors(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                yield part.assign(codes=list(bucket_codes(_unit(part["vector"]), tables, projections)))

    kind = distinct.schema["vector"].dataType.simpleString()
    hashed = materialise(distinct.mapInPandas(
        hash_vectors, f"vector {kind}, node long, copies long, codes array<long>"
    ).withColumn("row", F.monotonically_increasing_id()))
    places = hashed.select("row", F.explode("codes").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # A row of a large bucket goes to each pair of parts that its own part belongs to.
    parts = F.ceil(F.col("size") / _PART_ROWS)
    cells = places.join(shared, "bucket").select(
        "row", "bucket", F.pmod(F.xxhash64("row"), parts).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"),
    ).select("row", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
             (F.col("part") <= F.col("other")).alias("is_low"))
    cells = materialise(cells)
    tasks = 1 + cells.count() // _TASK_ROWS
    task = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks))

    def compare(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(["bucket", "low", "high", "is_low"], ascending=[True, True, True, False])
        copies, nodes = held["copies"].to_numpy(), held["node"].to_numpy()
        codes, is_low = np.stack(held["codes"]), held["is_low"].to_numpy()
        keys = held[["bucket", "low", "high"]].to_numpy()
        cuts = np.r_[0, np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1, len(keys)]
        found = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            own = slice(start, end)
            n_left = None if keys[start, 1] == keys[start, 2] else int(is_low[own].sum())
            if end - start == 1 or n_left in (0, end - start):
                continue
            units = _unit(held["vector"].iloc[own])
            links, groups = compare_bucket(units, codes[own], copies[own], keys[start, 0], n_left, threshold)
            linked = np.nonzero(links)[0]
            found.append((nodes[own][linked], nodes[own][groups[linked]], links[linked]))
        columns = zip(*found) if found else [[np.empty(0, np.int64)]] * 3
        return pd.DataFrame(dict(zip(("node", "group", "links"), map(np.concatenate, columns))))

    linked = materialise(
        cells.join(hashed, "row").withColumn("task", task).drop("row")
        .repartition(tasks, "task").groupBy("task").applyInPandas(compare, "node long, group long, links long")
    )
    components = connected_components(linked.select(F.col("node").alias("src"), F.col("group").alias("dst")))
    found = (
        distinct.groupBy("node").agg(F.sum(F.col("copies") - 1).alias("equal"))
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select("node", (F.col("equal") + F.coalesce("links", F.lit(0))).alias("n_links"), "component")
    )
    nodes = distinct.select("vector", "node").join(found, "node")
    matches = (rows["vector"] == nodes["vector"]) & rows["vec_id"].isNotNull()
    result = rows.join(nodes, matches, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
