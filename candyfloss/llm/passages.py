"""Passages that earlier documents already hold.

Every run of a fixed number of words (a window) gets a rolling polynomial hash.  The
hashes are gathered by value to find the smallest document id that each starts in; a
window is repeated in all other documents.  In each document, repeated windows merge
into maximal intervals of words, which are removed.

Windows are judged on the input, so the order of work changes nothing.  A passage that
repeats within one document only stays.  Null texts have no words.  Documents without an
id neither repeat others nor are repeated; they stay whole.  Texts may be of any length.

Windows count as equal if their 64-bit hashes are.  Two given windows that differ share a
hash with a chance of one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

_BASE = 0x9E3779B97F4A7C15
_SEED = 13
# Windows that a task gathers before it sends them off.
_WINDOWS_AT_ONCE = 1_000_000
# Text bytes whose windows are compared in one task.
_BUCKET_BYTES = 32 << 20
_LEAST_BUCKETS = 32
# A task that sent its million windows to more buckets than this would make tiny rows.
_BUCKETS_AT_ONCE = 8192
_LEAST_GROUPS = 1024

_SENT = "bucket int, hashes binary, owners binary, ids binary, doc_id long"
_FOUND = "doc_id long, hashes binary"


def _powers(base: int, number: int) -> np.ndarray:
    powers = np.full(number, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, rolled over the hashes of the words."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(partial(xxh64_intdigest, seed=_SEED), words), np.uint64, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(words)), out=sums[1:])
    # Dividing by the power at its start makes a window's hash independent of where it stands.
    back = _powers(pow(_BASE, -1, 2**64), len(words) - width + 1)
    hashes = (sums[width:] - sums[:-width]) * back
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(_BASE)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _by_document(hashes: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """One row for each document with its hashes packed."""
    order = np.argsort(ids, kind="stable")
    documents, first = np.unique(ids[order], return_index=True)
    parts = np.split(hashes[order], first[1:]) if len(documents) else []
    return pd.DataFrame({"doc_id": documents, "hashes": [p.tobytes() for p in parts]})


def _firsts(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ids in order, and which of them stand in the smallest document of their hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    starts = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    smallest = ids[np.maximum.accumulate(np.where(starts, np.arange(len(ids)), 0))]
    return hashes, ids, ids == smallest


def _pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as steps, byte by byte: the leading bytes are zeros that compress away."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class _Outbox:
    """Gathers windows and sends them off by bucket, about a million at a time.

    Each hash goes once, with the smallest id that holds it here.  Which windows are
    thereby known to be repeated goes along by document, in rows without ``owners``.
    """

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.hashes: list[np.ndarray] = []
        self.ids: list[np.ndarray] = []
        self.held = 0

    def add(self, hashes: np.ndarray, ids: np.ndarray) -> Iterator[pd.DataFrame]:
        self.hashes.append(hashes)
        self.ids.append(ids)
        self.held += len(hashes)
        if self.held >= _WINDOWS_AT_ONCE:
            yield from self.send()

    def send(self) -> Iterator[pd.DataFrame]:
        if not self.held:
            return
        values, owners, first = _firsts(np.concatenate(self.hashes), np.concatenate(self.ids))
        self.__init__(self.buckets)
        repeats = _by_document(values[~first], owners[~first])
        if len(repeats):
            yield pd.DataFrame({
                "bucket": (repeats["doc_id"] % self.buckets).astype("int32"),
                "hashes": repeats["hashes"], "owners": None, "ids": None, "doc_id": repeats["doc_id"],
            })
        first &= np.r_[True, values[1:] != values[:-1]]
        values, owners = values[first], owners[first]
        known, places = np.unique(owners, return_inverse=True)
        # Ascending hashes fall into ascending buckets.
        bucket = (values >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        present, cuts = np.unique(bucket, return_index=True)
        rows = []
        for value, chosen in zip(present, np.split(np.arange(len(values)), cuts[1:])):
            held, own = np.unique(places[chosen], return_inverse=True)
            kind = np.uint16 if len(held) < 1 << 16 else np.uint32
            rows.append((int(value), _pack(values[chosen]), own.astype(kind).tobytes(), known[held].tobytes(), None))
        yield pd.DataFrame(rows, columns=["bucket", "hashes", "owners", "ids", "doc_id"])


def _received(row) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ids of a row that an outbox sent."""
    held = np.frombuffer(row.ids, np.int64)
    kind = np.uint16 if len(held) < 1 << 16 else np.uint32
    return _unpack(row.hashes), held[np.frombuffer(row.owners, kind)]


def repeated_windows(
    docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text",
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """(doc_id, hashes): the windows of each document that a smaller id also holds.

    A task sends each hash once for about a million windows, with the smallest id it
    saw, so a passage in a large part of all documents is no burden for the task that
    compares it.  A bucket holds the windows of about ``bucket_bytes`` of text.  Where that
    makes many thousands of buckets, windows are sent twice, first to groups of buckets.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(_LEAST_BUCKETS, size // bucket_bytes)
    groups = max(_LEAST_GROUPS, buckets // _LEAST_GROUPS) if buckets > _BUCKETS_AT_ONCE else None

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        outbox = _Outbox(groups or buckets)
        for batch in batches:
            for own_id, value in zip(batch["doc_id"], batch["text"]):
                hashes = window_hashes(_words(value), width)
                if len(hashes):
                    yield from outbox.add(hashes, np.full(len(hashes), own_id, np.int64))
        yield from outbox.send()

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        outbox = _Outbox(buckets)
        for batch in batches:
            known = batch["owners"].isna()
            yield batch[known].assign(bucket=batch["doc_id"][known].astype("int64") % buckets)
            for row in batch[~known].itertuples():
                yield from outbox.add(*_received(row))
        yield from outbox.send()

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        known = bucket["owners"].isna()
        found = [bucket.loc[known, ["doc_id", "hashes"]]]
        received = [_received(row) for row in bucket[~known].itertuples()]
        if received:
            values, owners, first = _firsts(*map(np.concatenate, zip(*received)))
            found.append(_by_document(values[~first], owners[~first]))
        return pd.concat(found, ignore_index=True).astype({"doc_id": "int64"})

    sent = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .where(F.col("doc_id").isNotNull())
        .mapInPandas(gather, _SENT)
    )
    if groups:
        sent = sent.repartition(groups, "bucket").mapInPandas(divide, _SENT)
    return sent.groupBy("bucket").applyInPandas(compare, _FOUND)


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_words, removed, kept_text) for each document.

    ``removed`` lists the intervals of words that went, as (first, behind the last);
    ``kept_text`` joins the other words with single blanks.
    """
    repeated = (
        repeated_windows(docs, width, doc_id, text)
        .groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes"))
    )

    def cut(value: str | None, repeats: np.ndarray | None) -> tuple[int, list, str]:
        words = _words(value)
        if repeats is None or not len(repeats):
            return len(words), [], b" ".join(words).decode("utf-8")
        known = np.concatenate([np.frombuffer(r, np.uint64) for r in repeats])
        starts = np.nonzero(np.isin(window_hashes(words, width), known))[0]
        gaps = np.nonzero(np.diff(starts) > width)[0]
        firsts = starts[np.r_[0, gaps + 1]].tolist()
        ends = (starts[np.r_[gaps, len(starts) - 1]] + width).tolist()
        kept, position = [], 0
        for first, end in zip(firsts, ends):
            kept += words[position:first]
            position = end
        kept += words[position:]
        spans = [{"first": i, "end": j} for i, j in zip(firsts, ends)]
        return len(words), spans, b" ".join(kept).decode("utf-8")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [cut(t, r) for t, r in zip(batch["text"], batch["hashes"])]
            result = pd.DataFrame(rows, columns=["n_words", "removed", "kept_text"])
            yield result.assign(doc_id=batch["doc_id"].to_numpy())

    whole = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return whole.join(repeated, "doc_id", "left").mapInPandas(
        apply,
        "doc_id long, n_words long, removed array<struct<first: int, end: int>>, kept_text string",
    )
