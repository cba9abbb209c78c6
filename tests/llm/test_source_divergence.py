"""Divergence of sources against sums over all terms."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from candyfloss.llm import source_divergence
from candyfloss.llm.source_divergence import source_divergence as diverge

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, most_terms):
    frequency, of_source, of_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        frequency[lang or ""].update(set(words))
        of_source[lang or "", source or ""].update(words)
        of_lang[lang or ""].update(words)

    def shares(counts, kept):
        total = sum(counts[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

    def ranked(group, part, values, limit):
        order = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
        return [(*group, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]

    result = []
    for group in of_source:
        kept = [t for t, n in frequency[group[0]].items() if n >= 3]
        own, whole = shares(of_source[group], kept), shares(of_lang[group[0]], kept)
        peers = []
        for (lang, source), counts in of_source.items():
            if lang == group[0] and source != group[1]:
                other = shares(counts, kept)
                peers.append((source, sum((own[t] - other[t]) ** 2 // other[t] for t in kept)))
        over = [
            (t, (own[t] - whole[t]) ** 2 // whole[t])
            for t in kept if of_source[group][t] and own[t] > whole[t]
        ]
        result += ranked(group, "pair", peers, None) + ranked(group, "term", over, most_terms)
    return sorted(result)


def test_pairs_and_terms(documents, monkeypatch):
    monkeypatch.setattr(source_divergence, "_BLOCK_ENTRIES", 40)
    monkeypatch.setattr(source_divergence, "_COUNTED_BYTES", 500)
    pick = random.Random(8)
    words = ["the", "Été", "ß", "a1b"] + [f"{a}{b}" for a in "klmnp" for b in "aeiou"]
    rows = [
        (i, pick.choice(" 1-").join(pick.choices(words, [20, 9, 5, 3] + [1] * 25, k=pick.randrange(30))),
         pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "c", "é", None]))
        for i in range(150)
    ]
    rows += [(i, rows[3][1], "en", "copies") for i in range(200, 230)]
    rows += [(300, None, "fr", "x"), (301, "rare words", "fr", "y"), (302, "word", "fr", None)]
    rows += [(303, "the " * 300_000, "en", "long"), (304, None, "en", "silent"), (304, "Été", "xx", "alone")]
    docs = documents(rows).withColumn("term", F.lit(1)).withColumn("share", F.lit("clash"))
    assert sorted(map(tuple, diverge(docs, most_terms=5).collect())) == expected(rows, 5)


def test_empty_table(documents):
    assert diverge(documents([])).collect() == []
