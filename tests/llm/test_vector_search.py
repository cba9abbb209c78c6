"""Exact search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from candyfloss.llm.vector_search import top_inner_products


def test_best_products(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(150, 6)) * draw.uniform(0.1, 3, (150, 1))]
    vectors += [vectors[0], vectors[0], [0.0] * 6, [1.0, 2.0], [2.0, 2.0], None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, length int")
    usable = {
        i: np.floor(np.float32(v).astype(float) * 64).astype(int)
        for i, v in rows if v and None not in v and np.isfinite(v).all()
    }
    expected = []
    for q in (i for i in usable if i % 3 == 0):
        scores = sorted(
            (-int(v @ usable[q]), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])
        )
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    got = top_inner_products(table, F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_inner_products(table.limit(0), F.col("vec_id") % 3 == 0).collect() == []


def test_best_products_among_vectors_of_unequal_length(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(6000, 16))
    vectors /= np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    vectors[::10] *= 5
    table = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"
    )
    scaled = np.floor(vectors * 64).astype(int)
    expected = set()
    for q in range(0, 6000, 25):
        scores = scaled @ scaled[q]
        best = [i for i in np.lexsort((np.arange(6000), -scores)) if i != q][:20]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    got = top_inner_products(table, F.col("vec_id") % 25 == 0).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
