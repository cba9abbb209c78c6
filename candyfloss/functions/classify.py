"""Channel of a lead from its ``utm_source`` tag.

The tag is trimmed and lower-cased, then held against the rules in order; the
first that fits names the channel and no fit gives NULL.  Letters are ASCII
letters, so a word next to Cyrillic text stands alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from candyfloss.functions.cleansing import trim_text


@dataclass(frozen=True)
class TagRule:
    """Words that lead to a channel, by how they must stand in the tag."""

    channel: str
    contains: tuple[str, ...] = ()
    starts: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()
    letters_alone: tuple[str, ...] = ()  # no letter on either side
    word_alone: tuple[str, ...] = ()  # no letter, digit or underscore on either side

    def fits(self, tag: Column) -> Column:
        tests = [tag.contains(w) for w in self.contains]
        tests += [tag.startswith(w) for w in self.starts]
        tests += [tag == w for w in self.equals]
        tests += [F.array_contains(F.split(tag, "[^a-z]+"), w) for w in self.letters_alone]
        tests += [F.array_contains(F.split(tag, "[^a-z0-9_]+"), w) for w in self.word_alone]
        return reduce(or_, tests)


TAG_RULES = [
    TagRule("vk_ads", letters_alone=("vk", "vkontakte", "vkads")),
    TagRule("yandex_direct", contains=("yandex", "direct", "rsya"), word_alone=("ya",)),
    TagRule("telegram", contains=("telegram", "tg_ads", "tgads"), starts=("tg",)),
    TagRule("instagram", contains=("insta",), equals=("ig",)),
    TagRule("blogger", contains=("blog", "influen")),
    TagRule("avito", contains=("avito",)),
    TagRule("yandex_metrika", contains=("metrika", "metrica")),
]


def classify_utm(c: Column | str) -> Column:
    """Channel code for a ``utm_source`` column; NULL when empty or unmatched."""
    tag = F.lower(trim_text(F.col(c) if isinstance(c, str) else c))
    return F.coalesce(*[F.when(rule.fits(tag), F.lit(rule.channel)) for rule in TAG_RULES])
