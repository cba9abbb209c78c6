"""Token ids as ORC files that are read stripe by stripe.

Documents are written in ascending order of their id, one row each with its token
ids and a closing end id.  ORC stores the ids with integer run-length encoding and
keeps minima and maxima per stripe and row group plus Bloom filters of the document
ids, so that readers split files at stripes and skip what a lookup can't need.

A null text counts as an empty one and is just the end id.  Documents without an
id are written first.  Rows that repeat an id are all written, one behind the other.
Texts may be of any length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candyfloss.llm.common import list_column, materialise

# Words whose ids a Python worker remembers; frequent words come early.
_REMEMBERED_WORDS = 300_000
# Longer words, in bytes, are encoded each time, so that the memory stays within about 60 MB.
_LONGEST_REMEMBERED = 64
_ROWS_AT_ONCE = 500
# Marks that the tokenizer always parts from letters before them.
_MARKS = b".,!?;:%&$#*|"
# The first character behind the Latin letters, which normalising leaves as they are.
_BEHIND_LATIN = "\u0250"
# Byte-level vocabularies show each byte as a character; those without a visible one of
# their own take the characters from 256 on.
_SHOWN = {
    byte: 256 + i
    for i, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))
}


class _WordIds(dict):
    """The ids of each word as packed 32-bit integers, encoded when first asked for.

    The tokenizer drops white space and never joins text across it, so words can be
    encoded one by one.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS)
        text = letters.decode("utf-8")
        if not text.isalpha() or max(text) >= _BEHIND_LATIN:
            ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            packed = array("i", ids).tobytes()
        elif len(letters) < len(word):
            packed = self[letters] + self[word[len(letters):]]
        elif text == text.lower():
            # Nothing is left to normalise or split in lower-case Latin letters.
            shown = letters.decode("latin-1").translate(_SHOWN)
            packed = array("i", [t.id for t in self.tokenize(shown)]).tobytes()
        else:
            packed = self[text.lower().encode("utf-8")]
        if len(word) <= _LONGEST_REMEMBERED and len(self) < _REMEMBERED_WORDS:
            self[word] = packed
        return packed


@cache
def _word_ids(tokenizer_json: str) -> _WordIds:
    """One memory for each tokenizer and Python worker."""
    return _WordIds(tokenizer_json)


def _words(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    # Names of special tokens are told apart by case, all else is lower-cased anyway.
    return (data if b"<|" in data else data.lower()).split()


def encode_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, ids) for each row, with ``end_id`` behind the ids of each text."""

    end = array("i", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer_json).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                rows = [b"".join(map(ids_of, _words(t))) + end for t in part.column(1).to_pylist()]
                sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // len(end)
                ids = np.frombuffer(b"".join(rows), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), list_column(ids, sizes)], ["doc_id", "ids"]
                )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    stripe_bytes: int = 64 << 20,
) -> None:
    """Write the ids of all documents to ORC files below ``path``, in ascending order of id."""
    ordered = (
        docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    )
    (
        encode_documents(ordered, tokenizer_json, end_id, doc_id, text)
        .withColumn("row", F.monotonically_increasing_id())
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", 10_000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .option("compression", "zstd")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of a token store; filters on doc_id skip stripes and row groups."""
    return spark.read.orc(path).select("doc_id", "ids")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from the files.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            offsets = ids.offsets.to_numpy()
            values = np.ascontiguousarray(ids.values.to_numpy(), "<u4")
            sums = [
                zlib.crc32(values[i:j]) for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())],
                ["row", "doc_id", "n_tokens", "ids_crc32"],
            )

    rows = materialise(spark.read.orc(path).select("row", "doc_id", "ids").mapInArrow(
        measure, "row long, doc_id long, n_tokens long, ids_crc32 long"
    )).withColumn("part", F.shiftright("row", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select(
        "part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, "part").select(
        "doc_id",
        (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
