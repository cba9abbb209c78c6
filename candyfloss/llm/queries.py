"""The corpus operators applied to the tables of a storage location.

Every function takes ``(spark, location)`` and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyfloss.llm import (
    decontamination, embedding_duplicates, language_id, lexical_search, passages, quality_rules, sharding,
    simhash, source_divergence, source_mixing, token_lengths, token_store, vector_search,
)
from candyfloss.llm.common import read_corpus_table, run_folder


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """Which of so many folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_length_histogram(spark: SparkSession, location: str) -> DataFrame:
    """How many documents encode to each number of tokens, with suffix sums for context limits."""
    docs = read_corpus_table(spark, location, "documents")
    ranks = token_lengths.read_ranks(_tokenizer_path("byte_bpe_50k.tiktoken"))
    return token_lengths.with_suffix_sums(token_lengths.length_histogram(docs, ranks))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones of four folds in five."""
    docs = read_corpus_table(spark, location, "documents")
    labels = read_corpus_table(spark, location, "labels").where(_fold(5) != 0)
    ensemble = quality_rules.fit_rules(docs, labels)
    scored = docs.select(
        "doc_id", (_fold(5) == 0).alias("held_out"),
        quality_rules.text_statistics(F.col("text")).alias("statistics"),
    ).select("doc_id", "held_out", ensemble.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_language(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from the labelled ones of three folds in four."""
    docs = read_corpus_table(spark, location, "documents")
    dictionaries = language_id.fit_dictionaries(docs.where(_fold(4) != 2))
    found = docs.select(
        "doc_id", (_fold(4) == 2).alias("held_out"),
        language_id.identify_language(F.col("text"), dictionaries).alias("found"),
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    docs = read_corpus_table(spark, location, "documents")
    found = simhash.near_duplicate_components(docs)
    return found.withColumn("fingerprint", simhash.fingerprint_digits(F.col("fingerprint")))


def token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write every document's token ids to ORC files and index them from there."""
    docs = read_corpus_table(spark, location, "documents")
    path = run_folder(spark, "tokens")
    with open(_tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        token_store.write_token_store(docs, path, file.read(), end_id=2)
    return token_store.token_index(spark, path)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = read_corpus_table(spark, location, "embeddings")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """The shard of every document."""
    docs = read_corpus_table(spark, location, "documents")
    return sharding.assign_shards(docs.select("doc_id", "text")).select("doc_id", "shard")


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Every use of a document in the temperature-mixed corpus."""
    docs = read_corpus_table(spark, location, "documents")
    mixed = source_mixing.mix_sources(docs.select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "document.source", "epoch", "block")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in documents, with up to a tenth of their characters edited."""
    docs = read_corpus_table(spark, location, "documents")
    benchmark = read_corpus_table(spark, location, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are removed."""
    docs = read_corpus_table(spark, location, "documents")
    cut = passages.remove_repeated_passages(docs)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return cut.select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256")
    )


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    docs = read_corpus_table(spark, location, "documents")
    benchmark = read_corpus_table(spark, location, "benchmark")
    found = lexical_search.rank_documents(docs, benchmark, query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")


def diverging_sources(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and by which terms."""
    return source_divergence.source_divergence(read_corpus_table(spark, location, "documents"))


def embedding_copies(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate component and number of links of every embedding."""
    return embedding_duplicates.embedding_duplicates(read_corpus_table(spark, location, "embeddings"))
