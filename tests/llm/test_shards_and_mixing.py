"""Shards keep their limit; mixtures keep their weights and budgets."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candyfloss.llm import source_mixing
from candyfloss.llm.sharding import assign_shards, write_shards
from candyfloss.llm.source_mixing import count_words, mix_sources, source_weights


def test_only_large_shards_split(documents):
    rows = [(i, "x" * (i % 50)) for i in range(400)] + [(1000, "y" * 900), (None, None)] + [(7, "same " * 4)] * 300
    docs = documents(rows).withColumn("shard", F.lit("clash"))
    found = assign_shards(docs, most_bytes=500)
    assert sorted(found.columns) == sorted(docs.columns)
    groups = {}
    for r in found.collect():
        groups.setdefault(r["shard"], []).append(len(r["text"] or ""))
    assert sum(map(len, groups.values())) == len(rows)
    assert all(sum(sizes) <= 500 or len(sizes) == 1 for sizes in groups.values())
    names = sorted(groups)
    # No shard lies within another, and only an oversized one was split.
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    parents = {name[:-1] for name in names}
    assert all(sum(sum(s) for n, s in groups.items() if n.startswith(p)) > 500 for p in parents)
    assert assign_shards(documents([])).collect() == []
    assert {r["shard"] for r in assign_shards(documents(rows[:9])).collect()} == {"s"}


def test_written_shards_hold_all_rows_within_the_limit(spark, documents, tmp_path):
    rows = [(i, "é" * (i % 40)) for i in range(300)] + [(None, None), (7, "same"), (7, "same")]
    docs = documents(rows)
    path = os.path.join(tmp_path, "shards")
    write_shards(assign_shards(docs, most_bytes=600), path)
    back = spark.read.parquet(path)
    assert Counter(map(tuple, back.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    folders = [name for name in os.listdir(path) if name.startswith("shard=")]
    assert len(folders) > 10
    for folder in folders:
        texts = [r["text"] or "" for r in spark.read.parquet(os.path.join(path, folder)).collect()]
        assert 0 < len(texts) and sum(len(t.encode()) for t in texts) <= 600


def test_mixed_documents_are_read_in_their_weights(spark, documents):
    rows = [(i, "w w", None, "big" if i < 3000 else "small") for i in range(4000)]
    sources = [r["source"] for r in corpus_pipeline.mix_sources(spark, documents(rows), "").collect()]
    share = sources.count("small") / len(sources)
    for start in range(0, len(sources) - 500, 500):
        assert sources[start:start + 500].count("small") / 500 == pytest.approx(share, abs=0.12)


def test_many_sources_are_not_gathered_in_one_row(spark):
    sizes = {f"s{i}": 10 + i % 3 for i in range(3000)}
    tokens = spark.createDataFrame(list(sizes.items()), "source string, tokens long")
    weights = source_weights(tokens, most_repeats=1.1)
    assert "collect_list" not in weights._jdf.queryExecution().toString()
    found = {r["source"]: r["weight"] for r in weights.collect()}
    assert found["s0"] / 10 / (found["s2"] / 12) == pytest.approx(1.1) and sum(found.values()) == pytest.approx(1)
    target = math.log(3000) - 0.001
    weights = [r["weight"] for r in source_weights(tokens, entropy=target).collect()]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(target)


def test_weights_meet_their_target(spark):
    sizes = {"a": 800, "b": 150, None: 50}
    tokens = spark.createDataFrame(list(sizes.items()), "source string, tokens long")
    weights = {r["source"]: r["weight"] for r in source_weights(tokens, most_repeats=3.0).collect()}
    repeats = {s: weights[s] / sizes[s] / (weights["a"] / 800) for s in sizes}
    assert max(repeats.values()) == pytest.approx(3.0) and sum(weights.values()) == pytest.approx(1)
    weights = [r["weight"] for r in source_weights(tokens, entropy=0.9).collect()]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9)


def test_every_document_is_used_and_small_sources_repeat(documents):
    rows = [(i, "w " * (1 + i % 7), None, "big") for i in range(600)]
    rows += [(1000 + i, "v " * (1 + i % 5), None, None) for i in range(100)] + [(2000, " ", None, "blank"), (2001, None, None, "big")]
    docs = documents(rows).withColumn("epoch", F.lit("clash"))
    used = mix_sources(docs, most_repeats=1.5).select("document.*", F.col("epoch").alias("pass"), "block").collect()
    times = Counter(r["doc_id"] for r in used)
    assert set(times) == {r[0] for r in rows} and max(times.values()) == 2
    small = sum(len(r["text"].split()) for r in used if r["source"] is None)
    total = sum(len(r[1].split()) for r in rows if r[3] is None)
    assert 1.5 * total - 5 <= small <= 1.5 * total
    budget = mix_sources(docs, budget=200).select("document.*").collect()
    assert 200 - 12 <= sum(len((r["text"] or "").split()) for r in budget) <= 200
    assert mix_sources(documents([])).collect() == []


def test_blocks_follow_the_budget(documents, monkeypatch):
    monkeypatch.setattr(source_mixing, "_LEAST_BLOCKS", 2)
    monkeypatch.setattr(source_mixing, "_BLOCK_TOKENS", 100)
    docs = documents([(i, "w " * 10, None, "a") for i in range(200)] + [(999, None, None, "blank")])
    blocks = Counter(r["block"] for r in mix_sources(docs).collect())
    assert set(blocks) == set(range(20)) and max(blocks.values()) < 30


def test_word_counts(spark):
    texts = [("a b",), ("  a\t\nb  c ",), ("",), (" \n",), (None,), ("a b",)]
    table = spark.createDataFrame(texts, "text string")
    assert [r[0] for r in table.select(count_words(F.col("text"))).collect()] == [2, 3, 0, 0, 0, 1]
