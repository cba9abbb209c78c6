"""Language identification by compression.

For each language a dictionary of raw sample text is kept.  A text belongs to the
language whose dictionary lets zstandard encode it in the fewest bytes.  Texts are
encoded in short blocks, so that the dictionary and not the text's own earlier
part decides, and every block of a text counts.  A text is rejected when the
runner-up needs hardly more bytes.

Texts that are null or hold no letter are ``und`` with score 0 and rejected.  Ties
go to the language with more training documents.  With a single known language
every text with a letter belongs to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
# ASCII bytes that are not letters become blanks.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_BLOCK_BYTES = 512
_LEVEL = 6


def _words_only(text: str) -> bytes:
    """Lower-case letters with single blanks between words."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


def fit_dictionaries(
    examples: DataFrame,
    text: str = "text",
    lang: str = "lang",
    documents_per_language: int = 100,
    excerpt_chars: int = 1500,
) -> list[tuple[str, bytes]]:
    """(language, raw dictionary) pairs, the language with most examples first.

    Each dictionary joins at most ``documents_per_language`` distinct excerpts of at
    most ``excerpt_chars`` characters.  The labelled texts and the place of the excerpt
    in each are chosen by hash, so that a common opening does not fill a dictionary.
    This bounded sample is all that reaches the driver.
    """
    labelled = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # All copies of a text are drawn together, so the share to draw depends on distinct texts.
    copies = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).count()
    found = copies.groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).collect()
    if not found:
        return []
    counts = {r["lang"]: r["rows"] for r in found}
    # Twice the wanted number is drawn, as a draw by hash only comes near its share.
    shares = F.create_map(*[
        F.lit(x) for r in found for x in (r["lang"], min(1.0, 2.0 * documents_per_language / r["texts"]))
    ])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # Without digits and signs, no excerpt can miss all letters of its text.
    words = F.regexp_replace("text", r"[\p{ASCII}&&\P{L}]+", " ")
    places = F.greatest(F.length("words") - excerpt_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text", F.lit(1)), places) + 1).cast("int")
    drawn = (
        labelled.where(draw < shares[F.col("lang")])
        .select("lang", "text", draw.alias("draw"), words.alias("words"))
        .select("lang", "draw", F.substring("words", start, F.lit(excerpt_chars)).alias("excerpt"))
        .groupBy("lang", "excerpt")
        .agg(F.min("draw").alias("draw"))
    )
    best = drawn.groupBy("lang").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("draw", "excerpt"))), 1, documents_per_language)
        .getField("excerpt")
        .alias("excerpts")
    )
    samples = {r["lang"]: b" ".join(map(_words_only, r["excerpts"])) for r in best.collect()}
    return sorted(samples.items(), key=lambda x: (-counts[x[0]], x[0]))


def identify_language(
    text: Column, dictionaries: list[tuple[str, bytes]], least_margin: float = 0.005
) -> Column:
    """A struct (language, score, rejected) for each text.

    ``score`` grows from 0 to 1 with the share of bytes that the best dictionary
    saves against the runner-up; below ``least_margin`` of saved bytes a text is
    rejected.
    """
    names = [name for name, _ in dictionaries]

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_LEVEL)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)

    @F.pandas_udf("language string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = [compressor(content) for _, content in dictionaries]

        def judge(value: str | None) -> tuple[str, float, bool]:
            if not names or not value or not _LETTER.search(value):
                return UNDETERMINED, 0.0, True
            data = _words_only(value)
            blocks = [data[i:i + _BLOCK_BYTES] for i in range(0, len(data), _BLOCK_BYTES)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
            best = min(range(len(names)), key=sizes.__getitem__)
            others = sizes[:best] + sizes[best + 1:]
            if not others:
                return names[best], 1.0, False
            margin = 1 - sizes[best] / min(others)
            return names[best], margin, margin < least_margin

        for texts in batches:
            yield pd.DataFrame(
                [judge(t) for t in texts], columns=["language", "score", "rejected"]
            )

    return identify(text)


def keep_identified(docs: DataFrame, dictionaries: list[tuple[str, bytes]], text: str = "text") -> DataFrame:
    """The documents whose language is told with a sufficient margin, unchanged.

    Without any dictionary no language can be told, and all documents stay.
    """
    if not dictionaries:
        return docs
    return docs.where(~identify_language(docs[text], dictionaries)["rejected"])
