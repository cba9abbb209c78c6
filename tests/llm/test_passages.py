"""Removal of repeated passages against a word-by-word version."""

import random

from pyspark.sql import functions as F

from candyfloss.llm import passages
from candyfloss.llm.passages import remove_repeated_passages


def expected(rows, width):
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            first[window] = min(i, first.get(window, i))
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < i:
                gone.update(range(k, k + width))
        yield i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_against_word_by_word_removal(documents):
    pick = random.Random(3)
    rows = [
        (i, " ".join(pick.choice("a b ab ba é c").strip() or "d" for _ in range(pick.randrange(0, 60))))
        for i in range(40)
    ]
    rows += [(50, None), (51, ""), (52, rows[7][1]), (53, rows[7][1]), (53, rows[7][1]), (-4, rows[9][1])]
    docs = documents(rows).withColumn("hashes", F.lit("clash")).withColumn("bucket", F.lit(0))
    for width in (3, 13):
        got = [
            (r["doc_id"], r["n_words"], sum(s["end"] - s["first"] for s in r["removed"]), r["kept_text"])
            for r in remove_repeated_passages(docs, width).collect()
        ]
        assert sorted(got) == sorted(expected(rows, width))


def test_windows_may_go_through_groups_of_buckets(documents, monkeypatch):
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice("abcd") for _ in range(pick.randrange(60)))) for i in range(-20, 40)]

    def found():
        windows = passages.repeated_windows(documents(rows), 4, bucket_bytes=40)
        return {(r["doc_id"], r["hashes"][i:i + 8]) for r in windows.collect() for i in range(0, len(r["hashes"]), 8)}

    straight = found()
    monkeypatch.setattr(passages, "_BUCKETS_AT_ONCE", 8)
    monkeypatch.setattr(passages, "_LEAST_GROUPS", 4)
    assert straight == found() and len(straight) > 100


def test_intervals_are_maximal_and_ids_may_be_missing(documents):
    words = [f"w{i}" for i in range(30)]
    docs = documents([(1, " ".join(words)), (2, "x " + " ".join(words[5:25]) + " y"), (None, " ".join(words))])
    got = {r["doc_id"]: [tuple(s) for s in r["removed"]] for r in remove_repeated_passages(docs).collect()}
    assert got == {1: [], 2: [(1, 21)], None: []}


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_patterned_words_are_told_apart(documents):
    """Two long words built from one pattern and its opposite, made up for the test: sums of
    powers over their letters are equal."""
    pattern = "a"
    while len(pattern) < 1024:
        pattern += pattern.translate({97: "b", 98: "a"})
    rest = " ".join(f"w{i}" for i in range(12))
    docs = documents([(1, f"{pattern} {rest}"), (2, f"{pattern.translate({97: 'b', 98: 'a'})} {rest}")])
    assert all(r["removed"] == [] for r in remove_repeated_passages(docs).collect())
