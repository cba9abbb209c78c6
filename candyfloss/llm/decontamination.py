"""Benchmark items in training documents, up to an edit distance.

Every item may differ from a passage by a share of its characters, its error
budget.  The item is cut into one piece more than it has errors to spend, so at least
one piece occurs unchanged in any passage within the budget.  One automaton finds all
pieces in a text; each hit is verified with Myers' bit-parallel edit distance around
it, first over the piece and its neighbour, then over ever more of the item.  Of any
n neighbouring pieces, the passage may have n - 1 errors there, or else the other
pieces show the match.

Texts and items are compared in lower case, with single blanks in place of anything
but letters and digits.  Null texts match nothing.  Items that are null or shorter than
``least_chars`` in this form are left out: a few common words stand in many texts that
have nothing to do with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# ASCII bytes other than letters and digits become blanks.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# About seven words; whatever is shorter turns up by chance.
_LEAST_CHARS = 40

_MATCHES = ArrayType(StructType([
    StructField("item", IntegerType()), StructField("edits", IntegerType()),
    StructField("passage", StringType()),
]))


def plain(text: str) -> str:
    """Lower-case words between single blanks, one character for each UTF-8 byte."""
    words = text.lower().encode("utf-8", "replace").translate(_PLAIN).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


class Pattern:
    """A plain string that passages are measured against."""

    def __init__(self, item: str):
        self.item = item
        self.masks: dict[str, int] = {}
        for i, c in enumerate(item):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def distance(self, text: str) -> tuple[int, int]:
        """The least edit distance of the item to any part of ``text``, and where that part ends."""
        full = (1 << len(self.item)) - 1
        top = 1 << (len(self.item) - 1)
        rising, falling, score = full, 0, len(self.item)
        best, end = score, 0
        for position, c in enumerate(text, 1):
            equal = self.masks.get(c, 0)
            across = (((equal & rising) + rising) ^ rising) | equal
            up = falling | (full & ~(across | rising))
            down = rising & across
            score += bool(up & top) - bool(down & top)
            up, down = up << 1, down << 1
            diagonal = equal | falling
            rising = (down | ~(diagonal | up)) & full
            falling = up & diagonal & full
            if score < best:
                best, end = score, position
        return best, end


class Item:
    """A benchmark item cut evenly into one piece more than the errors it may have."""

    def __init__(self, text: str, error_share: float):
        self.text = plain(text)
        self.errors = int(len(self.text) * error_share)
        self.cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.patterns: dict[tuple[int, int], Pattern] = {}

    def pieces(self) -> list[str]:
        return [self.text[i:j] for i, j in zip(self.cuts, self.cuts[1:])]

    def around(self, piece: int) -> list[tuple[int, int]]:
        """Runs of pieces that hold ``piece``, from two or three up to the whole item."""
        runs, first, behind = [], 0, self.errors + 1
        while behind - first > 1:
            runs.append((first, behind))
            middle = (first + behind) // 2
            first, behind = (first, middle) if piece < middle else (middle, behind)
        return runs[::-1]

    def match(self, text: str, start: int, piece: int) -> tuple[int, str] | None:
        """(edits, passage) if the item matches where it would start by its ``piece``."""
        if start >= 0 and text.startswith(self.text, start):
            return 0, text[start:start + len(self.text)]
        found = None
        for first, behind in self.around(piece):
            if (first, behind) not in self.patterns:
                self.patterns[first, behind] = Pattern(self.text[self.cuts[first]:self.cuts[behind]])
            pattern, errors = self.patterns[first, behind], behind - first - 1
            begin = max(0, start + self.cuts[first] - errors)
            window = text[begin:max(0, start + self.cuts[behind] + errors)]
            edits, end = pattern.distance(window)
            if edits > errors:
                return None
            found = edits, window[max(0, end - len(pattern.item)):end]
        return found


class Matcher:
    """Finds the passages of many items in a text."""

    def __init__(self, items: list[str], error_share: float):
        self.items = [Item(item, error_share) for item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            for i, piece in enumerate(item.pieces()):
                places.setdefault(piece, []).append((number, i))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, str]]:
        """(item, edits, passage) for the closest passage of each item within its budget."""
        whole = plain(text or "")
        best: dict[int, tuple[int, str]] = {}
        for last, (length, where) in self.pieces.iter(whole):
            for number, piece in where:
                if number in best and best[number][0] == 0:
                    continue
                start = last + 1 - length - self.items[number].cuts[piece]
                found = self.items[number].match(whole, start, piece)
                if found and (number not in best or found[0] < best[number][0]):
                    best[number] = found
        return [
            (number, edits, passage.encode("latin-1").decode("utf-8", "replace").strip())
            for number, (edits, passage) in sorted(best.items())
        ]


def benchmark_matches(text: Column, items: list[str], error_share: float) -> Column:
    """An array of (item, edits, passage) for each text; ``item`` is a position in ``items``."""

    @F.pandas_udf(_MATCHES)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, error_share)
        for texts in batches:
            yield pd.Series([
                [{"item": i, "edits": e, "passage": p} for i, e, p in matcher.find(t)] for t in texts
            ])

    return match(text)


def _length(item: str) -> int:
    """Characters of an item as it is compared, without the blanks around it."""
    return len(plain(item).strip(" ").encode("latin-1").decode("utf-8", "replace"))


def _item_blocks(
    benchmark: DataFrame, item_id: str, text: str, most_bytes: int, least_chars: int
) -> Iterator[list[tuple]]:
    """The usable items as (id, text), in blocks of about ``most_bytes`` that fit a task's memory."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where(
        F.col("text").isNotNull()
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // most_bytes
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        usable = [(r["id"], r["text"]) for r in rows if _length(r["text"]) >= max(1, least_chars)]
        if usable:
            yield usable


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.1,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 2 << 20,
    least_chars: int = _LEAST_CHARS,
) -> DataFrame:
    """(doc_id, item_id, edits, passage) for each document and item found in it.

    A benchmark larger than ``block_bytes`` is matched block by block.
    """
    found = docs.select(doc_id).limit(0).select(
        F.col(doc_id).alias("doc_id"),
        F.lit(None).cast(benchmark.schema[item_id].dataType).alias("item_id"),
        F.lit(0).alias("edits"), F.lit("").alias("passage"),
    )
    for items in _item_blocks(benchmark, item_id, item_text, block_bytes, least_chars):
        ids = F.array(*[F.lit(i) for i, _ in items])
        matches = docs.select(
            F.col(doc_id).alias("doc_id"),
            F.explode(benchmark_matches(F.col(text), [t for _, t in items], error_share)).alias("match"),
        )
        found = found.union(
            matches.select("doc_id", ids[F.col("match.item")], "match.edits", "match.passage")
        )
    return found


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.1,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 2 << 20,
    least_chars: int = _LEAST_CHARS,
) -> DataFrame:
    """The documents that hold no passage of any item, unchanged."""
    for items in _item_blocks(benchmark, item_id, item_text, block_bytes, least_chars):
        matches = benchmark_matches(docs[text], [t for _, t in items], error_share)
        docs = docs.where(F.size(matches) == 0)
    return docs
