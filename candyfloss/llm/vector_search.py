"""Exact top-k inner products with a table of pivot distances.

Candidates get one more component that makes all of them equally long, and queries
get a 0 there; the largest inner product with a query is then the smallest distance.
Distances of every vector to a set of pivots are computed once, for a query in both
of its roles.  By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances bounds
their own distance from below.  Candidates are evaluated in the order of that bound
until it exceeds the k-th best distance found, which leaves out no result.

Components are scaled and rounded down to integers first, so that scores are exact.
Vectors that are null, empty or hold null or non-finite components take no part.
Vectors are compared with those of the same length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise

# Candidates that are evaluated together before the bound is looked at again; each further
# step takes twice as many.
_STEP = 256
_BLOCK_ROWS = 8192


def scaled_vectors(table: DataFrame, vector_id: str, vector: str, scale: int) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down, of all usable vectors."""
    usable = F.forall(
        F.col(vector),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")),
    )
    return table.where(F.col(vector_id).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(vector_id).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def _pivots(vectors: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Up to ``number`` vectors of each length, chosen by hash."""
    order = Window.partitionBy("length").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = (
        vectors.select("vec_id", F.size("vector").alias("length"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= number)
    )
    rows = vectors.join(F.broadcast(chosen.select("vec_id")), "vec_id", "left_semi").collect()
    found: dict[int, list] = {}
    for row in rows:
        found.setdefault(len(row["vector"]), []).append(row["vector"])
    return {n: np.unique(np.array(v, np.float64), axis=0)[:number] for n, v in found.items()}


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that brings their squared length to ``longest``."""
    rest = np.maximum(longest - np.square(vectors).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)[None, :]
    return np.sqrt(np.maximum(squares - 2 * left @ right.T, 0))


def best_of_block(
    queries: pd.DataFrame, candidates: pd.DataFrame, longest: float, k: int
) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query, ties to the smaller id.

    Both frames have vec_id and vector; ``candidates`` has pivots and ``queries`` has
    query_pivots, their distances to the pivots.
    """
    ids = candidates["vec_id"].to_numpy()
    vectors = np.stack(candidates["vector"]).astype(np.int64)
    # Sums of products below 2^24 are exact in single and those below 2^53 in double precision;
    # larger ones take integer products.
    exact = longest < 2.0**53
    as_float = vectors.astype(np.float32 if longest < 2.0**24 else np.float64)
    pivots = np.stack(candidates["pivots"]).T.astype(np.float32, order="C")
    gaps = np.empty_like(pivots)
    # Rounding of squared distances grows with the longest vector.
    slack = 1e-3 + 6e-6 * np.sqrt(longest)
    found = []
    for query, vector, own_pivots in zip(queries["vec_id"], queries["vector"], queries["query_pivots"]):
        own = np.asarray(vector, np.int64)
        own_float = own.astype(as_float.dtype)
        length = float(np.square(own.astype(np.float64)).sum())
        np.subtract(pivots, np.asarray(own_pivots, np.float32)[:, None], out=gaps)
        bounds = np.abs(gaps, out=gaps).max(axis=0)
        order = np.argsort(bounds)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        start, size = 0, _STEP
        while start < len(order):
            step = order[start:start + size]
            if len(best) == k:
                # |q - x|^2 = |q|^2 + longest - 2 q.x, with slack for rounding.
                reach = np.sqrt(max(length + longest - 2.0 * float(best[-1]), 0))
                if bounds[step[0]] > reach * (1 + 1e-9) + slack:
                    break
            scores = (as_float.take(step, axis=0) @ own_float).astype(np.int64) if exact else vectors[step] @ own
            good = ids[step] != query
            if len(best) == k:
                good &= scores >= best[-1]
            best_ids, best = np.r_[best_ids, ids[step[good]]], np.r_[best, scores[good]]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            start, size = start + size, 2 * size
        found.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": best}))
    return pd.concat(found, ignore_index=True)


def top_inner_products(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    pivots: int = 32,
    vector_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query.

    ``is_query`` is a condition on ``vec_id``.  Queries and candidates are dealt into
    blocks, and every block of queries meets every block of candidates in a task of
    its own; the ``k`` best of each block are then merged.  Of a repeated id, each row
    counts as a candidate for the others.
    """
    vectors = scaled_vectors(table, vector_id, vector, scale)
    by_length = _pivots(vectors, pivots)
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    longest, rows, queries = vectors.select(F.max(squares), F.count("*"), F.count_if(is_query)).first()
    longest = longest or 0.0

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lifted = {n: _lifted(v, longest) for n, v in by_length.items()}
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                own = np.stack(part["vector"]).astype(np.float64)
                asked = part["asked"].to_numpy(bool)
                as_query = np.full(len(part), None, object)
                flat = np.column_stack([own[asked], np.zeros(asked.sum())])
                as_query[asked] = pd.Series(list(_distances(flat, lifted[length])), dtype=object)
                yield part[["vec_id", "vector"]].assign(
                    length=length,
                    pivots=list(_distances(_lifted(own, longest), lifted[length])),
                    query_pivots=as_query,
                )

    measured = materialise(
        vectors.withColumn("asked", F.coalesce(is_query, F.lit(False))).mapInPandas(
            measure,
            "vec_id long, vector array<long>, length int, pivots array<double>, query_pivots array<double>",
        )
    )
    candidate_blocks = 1 + rows // _BLOCK_ROWS
    query_blocks = 1 + queries // _BLOCK_ROWS
    # Both sides need keys of the same type, or equal ones would go to different tasks.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(candidate_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    candidates = measured.drop("query_pivots").select(
        "*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")
    )
    asked = measured.where("query_pivots is not null").drop("pivots").select(
        "*", query_block.alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))).alias("block"),
    )
    keys = ["length", "query_block", "block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return best_of_block(left.drop_duplicates("vec_id"), right, longest, k)

    # A fixed number keeps small partitions apart, since their work is large for their size.
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        asked.repartition(tasks, *keys).groupBy(*keys)
        .cogroup(candidates.repartition(tasks, *keys).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
