"""Language and quality on held-out texts that the tests make up."""

import random

from pyspark.sql import functions as F

from candyfloss.llm import language_id, quality_rules

SYLLABLES = {"xa": ["ba", "do", "ki", "lu"], "xb": ["str", "en", "ung", "ich"], "xc": ["éo", "eau", "que", "oi"]}


def made_up(lang, pick, words=40):
    """A text of invented words."""
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(2, 5))) for _ in range(words))


def test_languages(documents):
    pick = random.Random(8)
    rows = [(i, made_up(lang, pick), lang, "a") for i, lang in enumerate(list(SYLLABLES) * 40)]
    dictionaries = language_id.fit_dictionaries(documents(rows + [(900, None, "xa", "a"), (901, "x", None, "a")]))
    held_out = [(i, made_up(lang, pick), lang, "a") for i, lang in enumerate(list(SYLLABLES) * 10)]
    odd = [(100, None), (101, ""), (102, "123 !?"), (103, "made " * 50_000)]
    found = documents(held_out).unionByName(documents(odd)).select(
        "doc_id", "lang", language_id.identify_language(F.col("text"), dictionaries).alias("found")
    ).collect()
    for r in found:
        if r["lang"]:
            assert r["found"]["language"] == r["lang"] and not r["found"]["rejected"]
        assert 0 <= r["found"]["score"] <= 1
    assert [r["found"]["language"] for r in found if 100 <= r["doc_id"] < 103] == ["und"] * 3
    kept = language_id.keep_identified(documents(held_out + [(100, "5", None, "a")]), dictionaries)
    assert kept.count() == len(held_out)
    assert language_id.fit_dictionaries(documents([])) == []


def test_a_language_of_copies_keeps_its_dictionary(documents):
    pick = random.Random(10)
    copied = made_up("xa", pick)
    rows = [(i, copied, "xa", "a") for i in range(20_000)]
    rows += [(i, made_up(lang, pick), lang, "a") for i, lang in enumerate(["xa", "xb"] * 20)]
    dictionaries = dict(language_id.fit_dictionaries(documents(rows)))
    assert all(text.encode() in dictionaries[lang] for _, text, lang, _ in rows[-40:])


def test_a_common_opening_does_not_fill_a_dictionary(documents):
    pick = random.Random(11)
    opening = made_up("xb", pick, 400)
    rows = [(i, opening + " 12 " + made_up("xa", pick, 1500), "xa", "a") for i in range(150)]
    [(_, dictionary)] = language_id.fit_dictionaries(documents(rows))
    words = dictionary.decode("utf-8", "ignore").split()
    own = [w for w in words if w[:2] in SYLLABLES["xa"]]
    assert len(own) > len(words) / 2


def test_documents_stay_when_no_language_is_known(documents):
    docs = documents([(1, "some text"), (2, "more text"), (3, None)])
    assert language_id.keep_identified(docs, language_id.fit_dictionaries(docs)).count() == 3


def test_quality(spark, documents):
    pick = random.Random(9)
    good = [(i, made_up("xa", pick) + ".") for i in range(200)]
    bad = [(i, made_up("xa", pick, 3) * 5 + " ### $$$ " * 9) for i in range(200, 300)]
    docs = documents(good + bad + [(500, None), (501, "")])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)] + [(7, None), (None, 1)], "doc_id long, quality int")

    def scores(ensemble):
        column = ensemble.score(quality_rules.text_statistics(F.col("text")))
        return {r["doc_id"]: r["score"] for r in docs.select("doc_id", column.alias("score")).collect()}

    found = scores(quality_rules.fit_rules(docs, labels))
    assert all((found[i] > 0.5) == (i < 200) for i in range(1, 300, 2))
    assert 0 <= found[500] == found[501] <= 1
    one_class = quality_rules.fit_rules(docs, labels.where("quality = 1"))
    assert set(map(lambda s: s > 0.9, scores(one_class).values())) == {True}
    assert set(scores(quality_rules.fit_rules(docs, labels.limit(0))).values()) == {0.5}
