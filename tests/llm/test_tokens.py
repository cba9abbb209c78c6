"""Token lengths and token files against the tokenizers themselves."""

import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from candyfloss.llm import token_lengths, token_store
from candyfloss.llm.common import run_folder

TEXTS = [
    "Hello, world!! It's <|endoftext|> <|ENDOFTEXT|>", None, "", "ÉTÉ ΣΣ İx", "a b c\x1cd \x85",
    "don't stop... 12345 é", "word" * 300, "one two " * 700, "x", "x",
]


def test_histogram_and_suffix_sums(documents):
    ranks = token_lengths.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "test", pat_str=token_lengths.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    lengths = [len(encoding.encode_ordinary(t or "")) for t in TEXTS]
    sums = token_lengths.with_suffix_sums(
        token_lengths.length_histogram(documents(list(enumerate(TEXTS))), ranks)
    ).cache()
    for r in sums.collect():
        n = r["n_tokens"]
        assert r["documents"] == lengths.count(n)
        assert r["documents_at_least"] == sum(x >= n for x in lengths)
        assert r["tokens_at_least"] == sum(x for x in lengths if x >= n)
        assert r["kept_tokens"] == sum(min(x, n) for x in lengths)
    limits = [0, 1, 7, 100, 10**6]
    assert [tuple(r) for r in token_lengths.context_limits(sums, limits).collect()] == [
        (m, sum(x > m for x in lengths), sum(min(x, m) for x in lengths)) for m in limits
    ]
    assert [r["n_tokens"] for r in token_lengths.length_quantiles(sums, [0.5, 1.0]).collect()] == [
        sorted(lengths)[4], max(lengths)
    ]
    assert token_lengths.with_suffix_sums(token_lengths.length_histogram(documents([]), ranks)).collect() == []


def test_long_runs_of_blanks():
    ranks = token_lengths.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "test", pat_str=token_lengths.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    count = token_lengths.TokenCounter(ranks).count
    for blanks in (" " * 20_000, "\n" * 20_001, " \t\u3000\n" * 5_000, "\x1c" * 12_000):
        for text in (blanks, f"a{blanks}", f"{blanks}b", f"a {blanks}b c{blanks}\nd", f"{blanks}.{blanks}"):
            assert count(text) == len(encoding.encode_ordinary(text))
    # What follows a run takes its last blank along.
    assert count("a" + " " * 2_000_000 + "b") == 1_999_999 + 2


def test_words_encode_as_in_their_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    tokenizer = Tokenizer.from_str(model)
    ids_of = token_store._WordIds(model)
    latin = [chr(c) for c in range(0x21, 0x260) if chr(c).strip()]
    words = [a + "x" + b for a in latin for b in "aßÉ.ı"] + ["e\u0301t", "l'Été", "ﬁn", "мир!", "ǅ", "naïve...", "x" * 900]
    for word in words:
        ids = np.frombuffer(ids_of[word.encode()], np.int32).tolist()
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids, word
    assert "x" * 900 not in ids_of


def test_token_files_round_trip(spark, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    tokenizer = Tokenizer.from_str(model)
    docs = documents([(3 * i, t) for i, t in enumerate(TEXTS)][::-1])
    path = run_folder(spark, "tokens")
    token_store.write_token_store(docs, path, model, end_id=2)
    start, expected = 0, []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        if i == 5:
            found = token_store.read_tokens(spark, path).where("doc_id = 15").collect()
            assert [r["ids"] for r in found] == [ids]
    assert [tuple(r) for r in token_store.token_index(spark, path).orderBy("doc_id").collect()] == expected


def test_no_documents(spark, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    path = run_folder(spark, "tokens")
    token_store.write_token_store(documents([]), path, model, end_id=2)
    assert token_store.token_index(spark, path).collect() == []
