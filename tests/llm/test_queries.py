"""The corpus queries over whole tables: folds, thresholds and digests by value."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from test_classifiers import made_up
from test_near_duplicates import fingerprint
from test_passages import expected
from tokenizers import Tokenizer

from candyfloss.llm import queries


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def texts(spark, small):
    rows = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect()
    return sorted(map(tuple, rows))


def stored(spark, folder, rows, labels=()):
    """Tables of made-up documents (doc_id, text, lang) and labels (doc_id, quality)."""
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_quality_learns_nothing_from_its_held_out_fold(spark, tmp_path):
    pick = random.Random(21)
    rows = [(i, made_up("xa", pick, 40 if i % 2 else 4) + ("." if i % 2 else " ## $$" * 9), None) for i in range(150)]
    true = [(i, i % 2) for i in range(150)]
    turned = [(i, 1 - q if fold(i, 5) == 0 else q) for i, q in true]
    found = [
        {r["doc_id"]: r for r in queries.document_quality(spark, stored(spark, tmp_path / name, rows, labels)).collect()}
        for name, labels in (("true", true), ("turned", turned))
    ]
    assert found[0] == found[1] and set(found[0]) == set(range(150))
    for i, r in found[0].items():
        assert r["held_out"] == (fold(i, 5) == 0) and r["predicted"] == int(r["score"] >= 0.3) == i % 2


def test_language_learns_nothing_from_its_held_out_fold(spark, tmp_path):
    pick = random.Random(22)
    rows = [(i, made_up(lang, pick), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 30)] + [(90, "1 2", "xa")]
    turned = [(i, text, "xd" if fold(i, 4) == 2 else lang) for i, text, lang in rows]
    found = [
        {r["doc_id"]: r for r in queries.document_language(spark, stored(spark, tmp_path / name, docs)).collect()}
        for name, docs in (("true", rows), ("turned", turned))
    ]
    assert found[0] == found[1]
    assert {i: (r["held_out"], r["lang_pred"]) for i, r in found[0].items()} == {
        i: (fold(i, 4) == 2, lang if i < 90 else "und") for i, _, lang in rows
    }


def test_kept_words_and_their_digest(spark, small, texts):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages(spark, small).collect()}
    assert found == {
        i: (words, removed, hashlib.sha256(kept.encode()).hexdigest()) for i, words, removed, kept in expected(texts, 13)
    }
    assert any(removed for _, removed, _ in found.values())


def test_fingerprints_in_hexadecimal(spark, small, texts):
    found = {r["doc_id"]: r["fingerprint"] for r in queries.near_duplicates(spark, small).collect()}
    assert found == {i: f"{fingerprint(text):016x}" for i, text in texts}


def test_token_ids_in_order_of_documents(spark, small, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r["doc_id"]: r for r in queries.token_files(spark, small).collect()}
    start = 0
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        r = found.pop(i)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_every_twentieth_vector_is_a_query(spark, small):
    rows = spark.read.parquet(os.path.join(small, "embeddings.parquet")).collect()
    column = next(c for c, value in rows[0].asDict().items() if isinstance(value, list))
    whole = {
        r["vec_id"]: [math.floor(64 * x) for x in r[column]]
        for r in rows if r[column] and all(x is not None and math.isfinite(x) for x in r[column])
    }
    best = []
    for i in sorted(i for i in whole if i % 20 == 0):
        scores = sorted((-sum(map(int.__mul__, whole[i], v)), j) for j, v in whole.items() if j != i)
        best += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:20], 1)]
    found = queries.nearest_vectors(spark, small).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == best
