"""Fingerprints, links and components against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from candyfloss.llm import simhash
from candyfloss.llm.components import connected_components


def fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node of each, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def sample():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \t\n", "One", "one", "A b c", "Été  x y z q"]
    for _ in range(15):
        base = [pick.choice(words) for _ in range(pick.randrange(5, 400))]
        texts.append(" ".join(base))
        for _ in range(3):
            base[pick.randrange(len(base))] = "changed"
            texts.append("  ".join(base))
    return list(enumerate(texts))


def test_components_of_documents(documents):
    rows = sample()
    prints = {i: fingerprint(t) for i, t in rows}
    linked = [
        (a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4
    ]
    expected = components(prints, linked)
    found = simhash.near_duplicate_components(documents(rows + rows[-1:]).withColumn("node", F.lit(1)))
    got = {
        r["doc_id"]: (r["digits"], r["component_id"])
        for r in found.withColumn("digits", simhash.fingerprint_digits(F.col("fingerprint"))).collect()
    }
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


def test_one_document_of_each_group_stays_whole(documents):
    docs = documents([(4, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (7, "other words stand here"), (None, "x")])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, "x"), (2, "A b c d e"), (7, "other words stand here")
    ]


def test_different_texts_stay_whatever_their_ids(documents):
    rows = [
        (1, "the first text of this id"), (1, "quite another one below it"), (1, "quite another one below it"),
        (3, "quite another one below it"), (None, "without any id"), (None, "nor has this"), (5, "a last text"),
    ]
    docs = documents(rows)
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one_of_each(docs).collect()]
    assert len(kept) == 5 and set(kept) == set(rows) - {rows[3]}
    found = simhash.near_duplicate_components(documents([(4, rows[0][1]), (4, rows[1][1]), (2, rows[1][1])]))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(2, 2), (4, 2), (4, 4)]


def test_empty_table(documents):
    assert simhash.near_duplicate_components(documents([])).collect() == []


def test_long_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "src long, dst long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}
    }
