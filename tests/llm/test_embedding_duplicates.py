"""Near-duplicate embeddings against all cosines."""

import numpy as np
from pyspark.sql import functions as F

from candyfloss.llm import embedding_duplicates
from candyfloss.llm.embedding_duplicates import embedding_duplicates as find


def brute_force(rows, threshold):
    usable = [
        (i, np.array(v, float)) for i, v in rows
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    links = {i: {i} for i, _ in rows}
    for i, v in usable:
        for j, w in usable:
            if len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
    result = {}
    for i in links:
        reached, ahead = {i}, [i]
        while ahead:
            new = links[ahead.pop()] - reached
            reached |= new
            ahead += new
        least = min(reached, key=lambda n: (n is None, n))
        result[i] = (len(links[i]) - 1, least, least == i)
    return result


def made_up_vectors():
    draw = np.random.default_rng(11)
    centres = draw.normal(size=(40, 16))
    vectors = [c + draw.normal(size=16) * 0.08 for c in centres for _ in range(4)]
    vectors += [centres[0] + draw.normal(size=16) * 0.02 for _ in range(60)]
    vectors += [v * 7 for v in vectors[:5]] + [vectors[9]] * 12 + list(draw.normal(size=(80, 16)))
    rows = [(int(i), v.tolist()) for i, v in zip(draw.permutation(len(vectors)) + 10, vectors)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return rows + list(enumerate(odd)) + [(None, rows[0][1])]


def test_links_and_components(spark, monkeypatch):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, node string")
    expected = brute_force(rows, 0.95)
    for part_rows in (2048, 20):
        monkeypatch.setattr(embedding_duplicates, "_PART_ROWS", part_rows)
        got = find(table, recall=0.9999).collect()
        assert len(got) == len(rows)
        assert {r["vec_id"]: tuple(r)[1:] for r in got if r["vec_id"] is not None} == {
            i: e for i, e in expected.items() if i is not None
        }
        assert [tuple(r)[1:] for r in got if r["vec_id"] is None] == [(0, None, True)]


def test_links_are_true_and_mostly_found(spark):
    rows = made_up_vectors()
    expected = brute_force(rows, 0.9)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in find(table, threshold=0.9, recall=0.9).collect()}
    assert all(n <= expected[i][0] for i, n in got.items())
    assert sum(got.values()) >= 0.9 * sum(n for n, *_ in expected.values())


def test_empty_table_and_floats(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 0.0])], "vec_id long, embedding array<float>")
    assert find(table.limit(0)).collect() == []
    assert sorted(map(tuple, find(table.withColumn("vector", F.lit(1))).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
