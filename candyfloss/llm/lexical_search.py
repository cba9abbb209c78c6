"""Ranked lexical search for a set of queries in one pass over the documents.

The documents are inverted segment by segment: a segment is a run of documents with
a list of positions and occurrences for each query term.  The terms belong to a few
owners, the rarest ones to the first.  Queries travel in bundles through the owners
one after another and carry, for each segment, the documents found so far with their
scores.  Every owner adds the integer contributions of its terms, and the best
documents are selected behind the last one.

What an owner adds can't exceed a known sum.  A document that couldn't reach the
``k`` best of its segment any more, even with all that is still to come, is let go on
the way; no result is lost by that.

Only the query terms are indexed: documents are read against a bitmap of fixed size,
and what it lets through by mistake goes when the postings meet the terms.

Null texts have no terms.  Documents and queries without an id take no part.  Rows that
share a document id are documents of their own; rows that share a query id are one query
with the terms of all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.llm.common import list_column, materialise, term_bytes

_TERMS = term_bytes(b"0123456789")
# A segment ends at so many documents or postings.
_SEGMENT_DOCS = 1 << 14
_SEGMENT_POSTINGS = 1 << 21
_BUNDLE_QUERIES = 1000
_FILTER_BITS = 1 << 23
# Owners by the share of all documents that hold a term: up to each of these, then the rest.
_OWNER_SHARES = (0.01, 0.05, 0.2)
# An occurrence contributes at most this much times the weight of its term.
_MOST = 1_000_000

_HELD = "segment long, bundle int, query_id long, docs array<long>, scores array<long>"


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """(query_id, term, times, bundle) for the terms of all queries."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (i, term, times)
                for i, value in zip(batch["query_id"], batch["text"])
                for term, times in Counter(bytes(value).translate(_TERMS).split()).items()
            ]
            yield pd.DataFrame(rows, columns=["query_id", "term", "times"])

    texts = queries.select(
        F.col(query_id).cast("long").alias("query_id"), F.col(text).cast("binary").alias("text")
    ).dropna()
    bundles = 1 + texts.count() // _BUNDLE_QUERIES
    return (
        texts.mapInPandas(count, "query_id long, term binary, times long")
        .groupBy("query_id", "term").agg(F.sum("times").alias("times"))
        .withColumn("bundle", F.pmod(F.xxhash64("query_id"), F.lit(bundles)).cast("int"))
    )


def _term_filter(terms: DataFrame) -> bytes:
    """A bitmap of ``_FILTER_BITS`` in which the checksum of every term is marked."""
    slot = F.crc32("term") % _FILTER_BITS + 1
    parts = terms.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bitmap = bytearray(_FILTER_BITS // 8)
    for row in parts.collect():
        start = (row["part"] - 1) * len(row["bits"])
        bitmap[start:start + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def inverted_segments(docs: DataFrame, term_filter: bytes, doc_id: str, text: str) -> DataFrame:
    """(segment, term, docs, counts): where each term stands in the documents of a segment.

    ``docs`` are positions within the segment.  One row without a term lists the
    document ids of the segment, with the number of terms of each as ``counts``.
    """

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(np.frombuffer(term_filter, np.uint8), bitorder="little").astype(bool)
        number = TaskContext.get().partitionId() << 32
        ids, sizes, terms, found, held = [], [], {}, [], 0

        def segment() -> pa.RecordBatch:
            term, count = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            place = np.repeat(np.arange(len(ids)), [len(f[0]) for f in found])
            order = np.argsort(term, kind="stable")
            lists = np.r_[np.bincount(term, minlength=len(terms)), len(ids)]
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(len(lists), number)),
                pa.array([*terms, None], pa.binary()),
                list_column(np.r_[place[order], ids].astype(np.int64), lists),
                list_column(np.r_[count[order], sizes].astype(np.int64), lists),
            ], ["segment", "term", "docs", "counts"])

        for batch in batches:
            for own_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (value or b"").translate(_TERMS).split()
                counts = Counter(words)
                slots = np.fromiter(map(crc32, counts), np.int64, len(counts)) % _FILTER_BITS
                names, times = list(counts), list(counts.values())
                chosen = np.nonzero(asked[slots])[0].tolist()
                found.append((
                    np.array([terms.setdefault(names[i], len(terms)) for i in chosen], np.int64),
                    np.array([times[i] for i in chosen], np.int64),
                ))
                ids.append(own_id)
                sizes.append(len(words))
                held += len(chosen)
                if len(ids) == _SEGMENT_DOCS or held >= _SEGMENT_POSTINGS:
                    yield segment()
                    number += 1
                    ids, sizes, terms, found, held = [], [], {}, [], 0
        if ids:
            yield segment()

    return (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
        .where("doc_id is not null")
        .mapInArrow(invert, "segment long, term binary, docs array<long>, counts array<long>")
    )


def add_contributions(
    held: pd.DataFrame, owned: pd.DataFrame, documents: int, all_terms: int, k: int, last: bool
) -> pd.DataFrame:
    """What a bundle of queries holds of one segment after a visit to a term owner.

    ``owned`` has the owner's postings with the queries that ask for each and the row
    of the segment's documents.  Behind the ``last`` owner, positions become document ids.
    """
    is_term = owned["queries"].notna().to_numpy()
    ids, sizes = owned.loc[~is_term, ["docs", "counts"]].iloc[0]
    damping = 25 + 75 * sizes * documents // max(all_terms, 1)
    postings = owned[is_term]
    docs = postings["docs"].to_list()
    impacts = [
        1_000_000_000 * counts // (1000 * counts + 8 * damping[places])
        for places, counts in zip(docs, postings["counts"])
    ]
    asking = [np.concatenate([*postings[c], np.empty(0, np.int64)]).astype(np.int64)
              for c in ("queries", "weights", "to_come")]
    posting = np.repeat(np.arange(len(docs)), [len(q) for q in postings["queries"]])
    order = np.argsort(asking[0], kind="stable")
    queries, weights, to_come, posting = asking[0][order], asking[1][order], asking[2][order], posting[order]
    before = {q: (d, s) for q, d, s in zip(held["query_id"], held["docs"], held["scores"])}
    result = []
    names, starts = np.unique(queries, return_index=True)
    for query, start, end in zip(names.tolist(), starts, [*starts[1:], len(queries)]):
        scores = np.zeros(len(ids), np.int64)
        if query in before:
            places, known = before.pop(query)
            scores[places] = known
        for j, weight in zip(posting[start:end], weights[start:end]):
            scores[docs[j]] += weight * impacts[j]
        places = np.nonzero(scores)[0]
        found = scores[places]
        if len(found) > k:
            reachable = found + to_come[start] >= np.partition(found, -k)[-k]
            places, found = places[reachable], found[reachable]
        if len(found):
            result.append((query, places, found))
    result += [(query, places, found) for query, (places, found) in before.items()]
    if last:
        result = [(query, ids[places], found) for query, places, found in result]
    return pd.DataFrame(result, columns=["query_id", "docs", "scores"])


def _visit(documents: int, all_terms: int, k: int, last: bool):
    """The work of one term owner on a bundle's share of a segment."""

    def visit(key: tuple, held: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
        found = add_contributions(held, owned, documents, all_terms, k, last)
        return found.assign(segment=key[0], bundle=key[1])

    return visit


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents of each query, ties to the smaller id."""
    spark = docs.sparkSession
    asked = materialise(query_terms(queries, query_id, query_text))
    segments = materialise(inverted_segments(docs, _term_filter(asked), doc_id, text))
    lists = segments.where("term is null")
    documents, all_terms = lists.select(
        F.coalesce(F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0)),
    ).first()

    frequency = segments.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    owner = sum((F.col("df") > share * documents).cast("int") for share in _OWNER_SHARES)
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    weighted = materialise(
        asked.join(frequency, "term").withColumns({"owner": owner, "weight": weight})
    )
    owners = range(len(_OWNER_SHARES) + 1)
    to_come = weighted.groupBy("query_id").agg(*[
        (F.coalesce(F.sum(F.when(F.col("owner") > o, F.col("weight"))), F.lit(0)) * _MOST).alias(f"after_{o}")
        for o in owners
    ])
    bundles = F.sequence(F.lit(0), F.lit(asked.agg(F.max("bundle")).first()[0] or 0))
    # A fixed number keeps small partitions apart, since their work is large for their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = spark.createDataFrame([], _HELD)
    for o in owners:
        asking = (
            weighted.where(F.col("owner") == o).join(to_come, "query_id")
            .groupBy("bundle", "term")
            .agg(F.collect_list(F.struct("query_id", "weight", f"after_{o}")).alias("asking"))
            .select(
                "bundle", "term", F.col("asking.query_id").alias("queries"),
                F.col("asking.weight").alias("weights"), F.col(f"asking.after_{o}").alias("to_come"),
            )
        )
        none = F.lit(None).cast("array<long>")
        columns = ["segment", "bundle", "docs", "counts", "queries", "weights", "to_come"]
        owned = segments.join(asking, "term").select(columns).union(
            lists.withColumn("bundle", F.explode(bundles)).select(*columns[:4], none, none, none)
        )

        keys = ["segment", "bundle"]
        held = (
            held.repartition(tasks, *keys).groupBy(*keys)
            .cogroup(owned.repartition(tasks, *keys).groupBy(*keys))
            .applyInPandas(_visit(documents, all_terms, k, o == owners[-1]), _HELD)
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (
        held.select("query_id", F.inline(F.arrays_zip(F.col("docs").alias("doc_id"), F.col("scores").alias("score"))))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "doc_id", "score")
    )
