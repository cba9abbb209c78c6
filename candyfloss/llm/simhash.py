"""Near duplicates by SimHash fingerprints.

Each text gets a 64-bit fingerprint from the hashes of its word shingles.
Fingerprints that differ in few bits link their documents, and linked documents
form components.  The comparison is exact: distinct fingerprints are dealt into
tiles by their population count (number of set bits), and every pair of tiles
whose counts lie within the radius is compared with exclusive-or and bit counts.

Copies share a fingerprint and are compared once.  From a pair of tiles come only
as many links as connect its groups, never all pairs of a group.  Null texts and
texts without words have fingerprint 0 and are linked like any other.  Documents
without an id take no part.  Different texts that share an id are documents of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.llm.common import materialise
from candyfloss.llm.components import connected_components

_SEED = 42
_BYTE_LANES = np.uint64(0x0101010101010101)
# Byte lanes overflow beyond 255 summands.
_LANE_ROWS = 255
# Shingle hashes gathered before their bits are counted together.
_HASHES_AT_ONCE = 200_000
# Least number of tiles, for enough pairs of them to keep a cluster busy.
_TILES = 32
# Fingerprints of a tile that are compared at once, and with how many of another tile.
_BLOCK_ROWS = 256
_OTHER_ROWS = 512


def _shingle_hashes(text: str | None, shingle_words: int) -> list[int]:
    """XXH64 of every shingle of a text, in order and with repeats."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return [digest(joined, _SEED)]
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0] + [end + 1 for end in ends]
    return [digest(joined[i:j], _SEED) for i, j in zip(starts, ends[shingle_words - 1:])]


def _majority_bits(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """For each run of ``sizes`` hashes, the number whose bits are set in over half of them."""
    values = np.array(hashes, np.uint64)
    sizes = np.array(sizes, np.int64)
    filled = sizes > 0
    result = np.zeros(len(sizes), np.uint64)
    if not len(values):
        return result
    parts = -(-sizes[filled] // _LANE_ROWS)
    first_part = np.cumsum(parts) - parts
    first_hash = np.cumsum(sizes[filled]) - sizes[filled]
    within = np.arange(parts.sum()) - np.repeat(first_part, parts)
    part_starts = np.repeat(first_hash, parts) + within * _LANE_ROWS
    bits = np.zeros(filled.sum(), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((values >> np.uint64(shift)) & _BYTE_LANES, part_starts)
        counts = np.add.reduceat(
            lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_part, axis=0
        )
        majority = (2 * counts > sizes[filled][:, None]).astype(np.uint8)
        bits |= np.ascontiguousarray(majority).view(np.uint64).ravel() << np.uint64(shift)
    result[filled] = bits
    return result


def fingerprints(
    docs: DataFrame, shingle_words: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, text_hash, fingerprint): the 64 bits as a signed long.

    ``text_hash`` tells different texts below one id apart.
    """

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, hashes, sizes = [], [], []
            for value in batch["text"]:
                own = _shingle_hashes(value, shingle_words)
                hashes += own
                sizes.append(len(own))
                if len(hashes) >= _HASHES_AT_ONCE:
                    found.append(_majority_bits(hashes, sizes))
                    hashes, sizes = [], []
            found.append(_majority_bits(hashes, sizes))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": np.concatenate(found).view(np.int64),
            })

    return (
        docs.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")
        )
        .where(F.col("doc_id").isNotNull())
        .mapInPandas(fingerprint, "doc_id long, text_hash long, fingerprint long")
    )


def fingerprint_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _plan_tiles(counts: dict[int, int], tile_rows: int) -> list[tuple[int, int, int, int]]:
    """(first tile, slices, least, most population count) for runs of population counts.

    Counts with few fingerprints share one tile; one with many is cut into slices.
    """
    runs: list[list[int]] = []
    held = 0
    for population in sorted(counts):
        if runs and held + counts[population] <= tile_rows:
            runs[-1].append(population)
            held += counts[population]
        else:
            runs.append([population])
            held = counts[population]
    plan, first = [], 0
    for run in runs:
        slices = max(1, -(-sum(counts[p] for p in run) // tile_rows))
        plan.append((first, slices, run[0], run[-1]))
        first += slices
    return plan


def _link(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Merge ``groups`` along the given pairs; return those pairs that joined two groups."""
    joined = []
    while True:
        apart = groups[left] != groups[right]
        left, right = left[apart], right[apart]
        if not len(left):
            return joined
        # One pair for each group is enough for a pass; the others are looked at again.
        _, chosen = np.unique(groups[left], return_index=True)
        for i, j in zip(left[chosen].tolist(), right[chosen].tolist()):
            a, b = i, j
            while groups[a] != a:
                a = groups[a]
            while groups[b] != b:
                b = groups[b]
            if a != b:
                groups[max(a, b)] = min(a, b)
                joined.append((i, j))
        while True:
            shorter = groups[groups]
            if np.array_equal(shorter, groups):
                break
            groups[:] = shorter


def compare_tiles(values: np.ndarray, n_left: int, radius: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect all fingerprints within ``radius`` bits between two tiles.

    The first ``n_left`` of ``values`` are one tile and the rest the other; with no
    rest, the tile is compared with itself.  Rows whose population counts by
    quarter already differ beyond the radius from those of a block are skipped.
    """
    quarters = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int8)
    order = np.lexsort(quarters[:n_left].T)
    others = np.arange(n_left, len(values)) if n_left < len(values) else order
    groups = np.arange(len(values))
    links: list[tuple[int, int]] = []
    for start in range(0, n_left, _BLOCK_ROWS):
        block = order[start:start + _BLOCK_ROWS]
        least, most = quarters[block].min(axis=0), quarters[block].max(axis=0)
        rest = others if n_left < len(values) else others[start:]
        gaps = np.maximum(np.maximum(least - quarters[rest], quarters[rest] - most), 0)
        near = rest[gaps.sum(axis=1) <= radius]
        for first in range(0, len(near), _OTHER_ROWS):
            part = near[first:first + _OTHER_ROWS]
            close = np.bitwise_count(values[block][:, None] ^ values[part][None, :]) <= radius
            # Much faster on few hits than the two-dimensional search.
            left, right = np.divmod(np.flatnonzero(close), len(part))
            links += _link(groups, block[left], part[right])
    return links


def near_duplicate_links(
    prints: DataFrame, radius: int = 4, most_tile_rows: int = 262_144
) -> DataFrame:
    """(src, dst) fingerprints whose links connect all those within ``radius`` bits.

    ``prints`` holds distinct fingerprints.  Only the 65 population counts reach the
    driver, where they are laid out as at least ``_TILES`` tiles of at most about
    ``most_tile_rows`` fingerprints.
    """
    population = F.bit_count("fingerprint")
    counts = {
        r["population"]: r["count"]
        for r in prints.groupBy(population.alias("population")).count().collect()
    }
    runs = _plan_tiles(counts, min(most_tile_rows, 1 + sum(counts.values()) // _TILES))
    # For each population count: the run of tiles it lies in, and the tiles within the radius.
    layout = {
        p: (first, slices, [
            t
            for first_near, slices_near, least_near, most_near in runs
            if least_near - most <= radius and least - most_near <= radius
            for t in range(first_near, first_near + slices_near)
        ])
        for first, slices, least, most in runs
        for p in range(least, most + 1)
    }
    by_population = prints.sparkSession.createDataFrame(
        [(p, *x) for p, x in layout.items()],
        "population int, first_tile int, slices int, near array<int>",
    )
    tile = F.col("first_tile") + F.pmod(F.hash("fingerprint"), F.col("slices"))
    dealt = (
        prints.select("fingerprint", population.alias("population"))
        .join(F.broadcast(by_population), "population")
        .select("fingerprint", tile.alias("tile"), F.explode("near").alias("other"))
        .select(
            "fingerprint",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
            (F.col("tile") <= F.col("other")).alias("is_low"),
        )
    )

    def link(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["is_low", "fingerprint"], ascending=[False, True])
        prints = pair["fingerprint"].to_numpy()
        n_left = int(pair["is_low"].sum())
        if not n_left:
            return pd.DataFrame({"src": prints[:0], "dst": prints[:0]})
        links = np.array(compare_tiles(prints.view(np.uint64), n_left, radius), np.int64).reshape(-1, 2)
        return pd.DataFrame({"src": prints[links[:, 0]], "dst": prints[links[:, 1]]})

    return dealt.groupBy("low", "high").applyInPandas(link, "src long, dst long")


def _fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, group, id): linked fingerprints share a group; ``id`` is the least of a fingerprint."""
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    components = connected_components(near_duplicate_links(distinct, radius))
    return distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "id"
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id), the component named by its smallest id."""
    prints = materialise(fingerprints(docs, shingle_words, doc_id, text))
    groups = materialise(_fingerprint_groups(prints, radius))
    names = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The document with the smallest id of each component, its columns unchanged.

    Of rows that repeat both id and text, one stays.  Rows without an id all stay.
    """
    prints = materialise(fingerprints(docs, shingle_words, doc_id, text))
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    # Copies are reduced before they meet their group.
    firsts = prints.groupBy("fingerprint").agg(first)
    kept = (
        firsts.join(_fingerprint_groups(prints, radius), "fingerprint")
        .groupBy("group")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    )
    is_kept = (docs[doc_id] == kept["kept_id"]) & (F.xxhash64(docs[text]) == kept["kept_hash"])
    chosen = docs.join(kept, is_kept, "left_semi").dropDuplicates([doc_id, text])
    return chosen.unionByName(docs.where(docs[doc_id].isNull()))
