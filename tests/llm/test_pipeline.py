"""The stages one after another on a small corpus that the test makes up."""

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F
from test_classifiers import made_up


def test_stages(spark, documents, tmp_path):
    pick = random.Random(6)
    item = made_up("xb", pick)
    rows = [(i, made_up(lang, pick, 80), lang, f"s{i % 3}") for i, lang in enumerate(["xa", "xb", "xc"] * 20)]
    rows += [(100, rows[0][1], "xa", "s0"), (101, rows[1][1] + " " + item, "xb", "s0"), (102, "12", "xa", "s0")]
    documents(rows).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(tmp_path, "benchmark.parquet")
    )
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in found.collect()} == set(range(60))
    assert set(found.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard"}


def stored(spark, folder, docs, item):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )
    return str(folder)


def test_odd_documents(spark, documents, tmp_path):
    """Nulls in every column, repeated ids and rows, a very long text and columns named
    like those that the stages work with."""
    pick = random.Random(12)
    rows = [(i, made_up(lang, pick, 80), lang, f"s{i % 3}") for i, lang in enumerate(["xa", "xb", "xc"] * 10)]
    apart = made_up("xa", pick, 80)
    rows += [
        (0, apart, "xa", "s0"), (0, apart, "xa", "s0"), (None, made_up("xb", pick, 80), "xb", "s1"),
        (40, made_up("xc", pick, 80), None, None), (41, made_up("xa", pick, 100_000), "xa", "s2"),
        (42, None, "xa", "s0"), (43, "", None, None), (None, None, None, None),
    ]
    clashing = ["shard", "document", "epoch", "block", "fingerprint", "kept_id", "bits", "match", "row", "of"]
    docs = documents(rows)
    for name in clashing:
        docs = docs.withColumn(name, F.lit("clash"))
    found = corpus_pipeline.run(spark, stored(spark, tmp_path, docs, made_up("xc", pick)))
    assert set(found.columns) == set(docs.columns)
    kept = found.select("doc_id", "text", "epoch").distinct().collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(r[0], r[1]) for r in rows if r[1]}
    assert {r["epoch"] for r in kept} == {"clash"}


def test_no_documents(spark, documents, tmp_path):
    found = corpus_pipeline.run(spark, stored(spark, tmp_path, documents([]), "any item"))
    assert found.collect() == [] and "shard" in found.columns
