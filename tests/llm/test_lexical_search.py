"""Ranked search against scores summed term by term."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candyfloss.llm import lexical_search
from candyfloss.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    documents = sum(1 for _, c in counted if c)
    words = sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    for query, text in queries:
        scores = []
        for i, held in counted:
            m = 25 + 75 * held.total() * documents // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1)))
                * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                for t in terms(text) if held[t]
            )
            if score:
                scores.append((-score, i))
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture
def corpus():
    """Made-up texts: some words in most documents, many in few, copies, odd and long ones."""
    pick = random.Random(5)
    words = ["the", "of", "Été", "naïve", "x1", "2024", "ÀB"] + [f"w{i}" for i in range(150)]
    weights = [400, 200, 60, 30, 20, 10, 10] + [1] * 150
    docs = [
        (i, pick.choice(" -_").join(pick.choices(words, weights, k=pick.randrange(1, 40)))) for i in range(300)
    ]
    docs += [(300 + i, docs[5][1]) for i in range(20)]
    docs += [(400, None), (401, ""), (402, " .,;\n"), (403, "the " * 200_000 + "w7"), (None, "w1 w2 w3")]
    queries = [(i, " ".join(pick.choices(words, weights, k=12))) for i in range(15)]
    queries += [(15, docs[5][1]), (16, None), (17, ""), (18, "nowhere"), (19, "w3 W3 w3 of")]
    return docs, queries


@pytest.mark.parametrize("segment_docs", [16384, 7])
def test_best_documents(spark, documents, corpus, monkeypatch, segment_docs):
    monkeypatch.setattr(lexical_search, "_SEGMENT_DOCS", segment_docs)
    monkeypatch.setattr(lexical_search, "_BUNDLE_QUERIES", 6)
    docs, queries = corpus
    table = documents(docs).withColumn("segment", F.lit("clash")).withColumn("bundle", F.lit(1))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = rank_documents(table, asked, k=4, query_id="item_id").collect()
    assert sorted(map(tuple, got)) == sorted(expected(docs, queries, 4))


def test_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "a b")], "query_id long, text string")
    assert rank_documents(documents([]), queries).collect() == []
    assert rank_documents(documents([(1, None)]), queries).collect() == []
    assert rank_documents(documents([(1, "a")]), queries.limit(0)).collect() == []
