"""How much the sources of a language differ in their words.

Every source of a language gives each of the language's terms a share of its words,
with one occurrence added to each term so that no share is 0.  Shares are whole
numbers in billionths.  Two sources diverge by the sum over all terms of the squared
difference of their shares, divided by the share of the second.

Most terms are absent from most sources, so only terms that two sources have in common
are looked at together: each source goes through its terms, and through an index from
terms to sources adds to one running sum per other source.  These sums hold the
difference to what the terms would give if the other source lacked them.  That baseline
needs no pairing of terms, as all absent terms of a source have the same share.

Null texts, languages and sources count as ''.  A source without terms has the shares
of absent terms throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise, term_bytes, written

_TERMS = term_bytes(b"")
# Text bytes whose terms a task counts before it sends the counts off.
_COUNTED_BYTES = 32 << 20
# Entries of the term index that are scattered in one task.
_BLOCK_ENTRIES = 500_000


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents): partial counts of parts of the documents."""

    def counts(texts: list[np.ndarray], groups: list[int], terms: _Numbers, names: _Numbers) -> pa.RecordBatch:
        sizes = [len(t) for t in texts]
        tokens = np.concatenate(texts)
        # Terms of a document in order: where one differs from the last, a document begins to hold it.
        document = np.repeat(np.arange(len(texts)), sizes)
        held, times = np.unique(document * len(terms) + tokens, return_counts=True)
        key = np.array(groups, np.int64)[held // len(terms)] * len(terms) + held % len(terms)
        order = np.argsort(key, kind="stable")
        keys, starts = np.unique(key[order], return_index=True)
        word = pa.array(list(terms), pa.binary()).cast(pa.string())
        langs, sources = (pa.array([n[i] for n in names], pa.string()) for i in (0, 1))
        group = pa.array(keys // len(terms))
        return pa.RecordBatch.from_arrays([
            langs.take(group), sources.take(group), word.take(pa.array(keys % len(terms))),
            pa.array(np.add.reduceat(times[order], starts).astype(np.int64)),
            pa.array(np.diff(starts, append=len(key)).astype(np.int64)),
        ], ["lang", "source", "term", "count", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, names, texts, groups, size = _Numbers(), _Numbers(), [], [], 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.translate(_TERMS).split()
                if words:
                    texts.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)))
                    groups.append(names[lang, source])
                    size += len(text)
                if size >= _COUNTED_BYTES:
                    yield counts(texts, groups, terms, names)
                    terms, names, texts, groups, size = _Numbers(), _Numbers(), [], [], 0
        if texts:
            yield counts(texts, groups, terms, names)

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term string, count long, documents long"
    )


def kept_terms(counted: DataFrame, least_documents: int) -> DataFrame:
    """(lang, source, term, count, lang_count, is_first) of terms in enough documents of a language.

    ``lang_count`` is the term's count in the whole language; ``is_first`` marks one row of each term.
    """
    # The counts are partial sums already; dealt by term, they need no further shuffle.
    # Rows sort faster by terms than by languages, most of which are equal.
    of_term = Window.partitionBy("term", "lang")
    return (
        counted.repartition("term", "lang")
        .groupBy("term", "lang", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select(
            "lang", "source", "term", "count",
            F.sum("documents").over(of_term).alias("df"),
            F.sum("count").over(of_term).alias("lang_count"),
            (F.row_number().over(of_term.orderBy("source")) == 1).alias("is_first"),
        )
        .where(F.col("df") >= least_documents)
        .drop("df")
    )


def _share(count: Column, words: Column, terms: Column) -> Column:
    """The share of a term in billionths, at least 1.

    The division goes in two steps, which keeps products within 64 bits up to 9e13 words.
    """
    scaled, total = (count + 1) * 10_000, words + terms
    return F.call_function("div", scaled, total) * 100_000 + F.call_function("div", scaled % total * 100_000, total) + 1


def _divergence(own: Column, other: Column) -> Column:
    return F.call_function("div", (own - other) * (own - other), other)


def _gaps(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


def scatter_terms(
    source: np.ndarray, term: np.ndarray, share: np.ndarray, absent: np.ndarray
) -> np.ndarray:
    """Corrections of the baseline from terms that sources have in common, as a square table.

    The first three list the entries of an index by source and term number; ``absent``
    has the share of absent terms for each source.
    """
    order = np.argsort(term, kind="stable")
    source, term, share = source[order], term[order], share[order]
    starts = np.searchsorted(term, term)
    lengths = np.searchsorted(term, term, "right") - starts
    by_source = np.argsort(source, kind="stable")
    limits = np.searchsorted(source[by_source], np.arange(len(absent) + 1))
    sums = np.zeros((len(absent), len(absent)), np.int64)
    for own in range(len(absent)):
        entries = by_source[limits[own]:limits[own + 1]]
        size = lengths[entries]
        # The index entries of all terms of this source, one run after another.
        steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        peers = np.repeat(starts[entries], size) + steps
        mine, theirs, none = np.repeat(share[entries], size), share[peers], absent[source[peers]]
        change = (
            _gaps(mine, theirs) - _gaps(mine, none) - _gaps(absent[own], theirs) + _gaps(absent[own], none)
        )
        np.add.at(sums[own], source[peers], change)
    return sums


def source_divergence(docs: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` ranks all other sources of the language by divergence.  Part ``term``
    reports the ``most_terms`` terms that the source uses more than its language does
    and that contribute most to its divergence from the language.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = written(kept_terms(count_terms(docs), least_documents), "terms")
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.count("*").alias("held"))
    langs = kept.groupBy("lang").agg(
        F.sum("count").alias("lang_words"), F.count_if("is_first").alias("terms")
    )
    none = F.lit(0).cast("long")
    groups = materialise(
        docs.select("lang", "source").distinct()
        .join(words, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["words", "held", "lang_words", "terms"])
        .withColumn("absent", F.when(F.col("terms") > 0, _share(none, F.col("words"), F.col("terms"))))
    )
    shares = kept.join(groups, ["lang", "source"]).withColumn(
        "share", _share(F.col("count"), F.col("words"), F.col("terms"))
    )

    blocks = 1 + kept.count() // _BLOCK_ENTRIES

    def scatter(block: pd.DataFrame) -> pd.DataFrame:
        source, names = pd.factorize(block["source"])
        absent = np.zeros(len(names), np.int64)
        absent[source] = block["absent"]
        sums = scatter_terms(source, pd.factorize(block["term"])[0], block["share"].to_numpy(), absent)
        own, other = np.nonzero(sums)
        return pd.DataFrame({
            "lang": block["lang"].iloc[0], "source": names[own], "other": names[other], "change": sums[own, other],
        })

    common = (
        shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"),
                      "source", "term", "share", "absent")
        # A fixed number keeps small partitions apart, since their work is large for their size.
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "lang", "block")
        .groupBy("lang", "block")
        .applyInPandas(scatter, "lang string, source string, other string, change long")
    )
    # Terms with equal shares give equal baselines.
    equal = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    peers = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    own = groups.select("lang", "source", "absent")
    first_only = equal.join(peers, "lang").select(
        "lang", "source", "other", (F.col("n") * _divergence(F.col("share"), F.col("other_absent"))).alias("change")
    )
    second_only = equal.withColumnRenamed("source", "other").join(own, "lang").select(
        "lang", "source", "other", (F.col("n") * _divergence(F.col("absent"), F.col("share"))).alias("change")
    )
    every = groups.join(
        groups.select("lang", F.col("source").alias("other"), F.col("held").alias("other_held"),
                      F.col("absent").alias("other_absent")), "lang"
    )
    neither = every.select("lang", "source", "other", F.coalesce(
        (F.col("terms") - F.col("held") - F.col("other_held"))
        * _divergence(F.col("absent"), F.col("other_absent")), F.lit(0)
    ).alias("change"))
    pairs = (
        common.union(first_only).union(second_only).union(neither)
        .where("source != other")
        .groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("change").alias("value"))
    )
    lang_share = _share(F.col("lang_count"), F.col("lang_words"), F.col("terms"))
    terms = (
        shares.withColumn("lang_share", lang_share).where("share > lang_share")
        .select("lang", "source", F.col("term").alias("item"),
                _divergence(F.col("share"), F.col("lang_share")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return (
        pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
        .unionByName(ranked_terms.withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )
