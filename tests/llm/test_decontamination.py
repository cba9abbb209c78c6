"""Matches within the error budget against plain dynamic programming."""

import random

from candyfloss.llm.decontamination import Matcher, drop_contaminated, find_contamination, plain

ITEM = "Which planet of the solar system has the largest number of known moons around it?"


def distance(item, text):
    """Least edit distance of an item to any part of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edits_match_dynamic_programming():
    pick = random.Random(2)
    matcher, item = Matcher([ITEM], 0.1), plain(ITEM)
    budget = int(len(item) * 0.1)
    for _ in range(60):
        letters = list(ITEM)
        for _ in range(pick.randrange(budget + 4)):
            place = pick.randrange(len(letters))
            letters[place:place + pick.randrange(2)] = pick.choice(["", "x", "yz"])
        text = f"Some words before. {''.join(letters)} And some behind."
        least = distance(item, plain(text))
        assert [edits for _, edits, _ in matcher.find(text)] == ([least] if least <= budget else [])


def test_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "?!"), (None, "Été ou hiver")], "item_id long, text string")
    docs = documents([(1, ITEM.upper().replace(" ", "\n ")), (2, "clean"), (3, None), (4, ""), (5, "un été, ou hiver")])
    for block_bytes in (1 << 20, 20):
        found = find_contamination(docs, benchmark, block_bytes=block_bytes, least_chars=10)
        assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()} == {(1, 1, 0), (5, None, 0)}
        kept = drop_contaminated(docs, benchmark, block_bytes=block_bytes, least_chars=10)
        assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert find_contamination(docs, benchmark.limit(0)).collect() == []
    assert find_contamination(documents([]), benchmark).collect() == []


def test_common_words_are_no_benchmark(spark, documents):
    benchmark = spark.createDataFrame([(1, "the"), (2, "What is this?"), (3, ITEM)], "item_id long, text string")
    docs = documents([(1, "What is this? It is the moon."), (2, "so " * 200_000 + ITEM), (2, "so " * 200_000 + ITEM)])
    found = find_contamination(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(2, 3, 0)] * 2
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [1]
