"""Shards of bounded size by extendible hashing.

Every document has a hash.  A directory indexed by leading hash bits names its
shard.  Where a shard would exceed the byte limit, and only there, the documents
are told apart by one more bit, so shards differ in depth and sizes stay level
whatever the distribution.

The first bits depend on the document alone.  Rows that are equal in id and text
share them, and are told apart by their position in the scan further down.  A single
document larger than the limit forms a shard of its own.  Null ids and texts hash
like values, and an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise

# Leading bits of a hash that depend on a document's content; those behind on its position.
_CONTENT_BITS = 40
_HASH_BITS = 62
# Bits by which shards that no look at the first depth could cut small enough are examined further.
_DEEPER = 16
# Directories up to this many entries (under 64 MB) are broadcast.
_BROADCAST_ENTRIES = 1 << 20


def _hash_bits(doc_id: str, text: str) -> Column:
    """A non-negative 62-bit number: content bits first, then position bits."""
    position_bits = _HASH_BITS - _CONTENT_BITS
    content = F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - _CONTENT_BITS)
    position = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - position_bits)
    return F.shiftleft(content, position_bits).bitwiseOR(position)


def _prefix(depth: int) -> Column:
    return F.shiftright("bits", _HASH_BITS - depth)


def _shard_name(prefix: str, depth: str) -> Column:
    """The letter s and the prefix in binary; the shard of everything is just s."""
    return F.expr(f"concat('s', if({depth} = 0, '', lpad(bin({prefix}), {depth}, '0')))")


def _directory_part(sizes: DataFrame, above: int, depth: int, most_bytes: int) -> DataFrame:
    """(prefix, shard) for every prefix of ``depth`` bits in ``sizes``.

    The shard is the shortest prefix longer than ``above`` bits that keeps the limit,
    or null where even ``depth`` bits leave too much for one.
    """
    leaves = sizes.groupBy(_prefix(depth).alias("prefix")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )
    lineage = leaves.select(
        "prefix", "bytes", "rows", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("level")
    ).withColumn("ancestor", F.expr(f"shiftright(prefix, {depth} - level)"))
    held = lineage.groupBy("level", "ancestor").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    last = depth == _HASH_BITS
    fits = (F.col("bytes") <= most_bytes) | (F.col("rows") == 1) | (F.lit(last) & (F.col("level") == depth))
    return (
        lineage.select("prefix", "level", "ancestor")
        .join(held, ["level", "ancestor"])
        .groupBy("prefix")
        .agg(F.min(F.when(fits, F.struct("level", "ancestor"))).alias("shard"))
        .select("prefix", F.when(
            F.col("shard").isNotNull(), _shard_name("shard.ancestor", "shard.level")
        ).alias("shard"))
    )


def shard_directory(sizes: DataFrame, most_bytes: int) -> list[tuple[int, DataFrame]]:
    """Parts of the directory as (depth in bits, rows of prefix and shard).

    ``sizes`` has the hash (bits) and the size (bytes) of each document.  The first
    part covers all documents.  A null shard sends its documents to the next part,
    which looks only at them and some bits deeper.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    above, depth = 0, (4 * total // most_bytes).bit_length()
    parts = []
    while True:
        part = materialise(_directory_part(sizes, above, depth, most_bytes))
        parts.append((depth, part))
        open_prefixes = part.where("shard is null").select("prefix")
        if open_prefixes.isEmpty():
            return parts
        sizes = sizes.join(open_prefixes, _prefix(depth) == open_prefixes["prefix"], "left_semi")
        above, depth = depth + 1, min(_HASH_BITS, depth + _DEEPER)


def assign_shards(
    docs: DataFrame, most_bytes: int = 32 << 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents with a column ``shard``, each shard holding at most ``most_bytes`` of text.

    A column of that name in ``docs`` is replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sizes = materialise(docs.select(_hash_bits(doc_id, text).alias("bits"), size.alias("bytes")))
    placed = docs.drop("shard").select(F.struct("*").alias("row"), _hash_bits(doc_id, text).alias("bits"))
    shard = F.lit(None).cast("string")
    for depth, part in shard_directory(sizes, most_bytes):
        part = part.toDF(f"prefix_{depth}", f"shard_{depth}")
        if part.count() <= _BROADCAST_ENTRIES:
            part = F.broadcast(part)
        placed = placed.join(part, _prefix(depth) == F.col(f"prefix_{depth}"), "left")
        shard = F.coalesce(shard, F.col(f"shard_{depth}"))
    # A row read at another position than before may have a prefix of its own.
    own = _shard_name(f"shiftright(bits, {_HASH_BITS - depth})", str(depth))
    return placed.select("row.*", F.coalesce(shard, own).alias("shard"))


def write_shards(docs: DataFrame, path: str) -> None:
    """Write documents with a column ``shard`` as one Parquet folder per shard."""
    docs.repartition("shard").write.partitionBy("shard").parquet(path)
