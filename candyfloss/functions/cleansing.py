"""Column expressions that clean raw text into keys, numbers and instants.

All of them are native Spark expressions (regular expressions, casts and
``make_timestamp``), so they run inside whole-stage code generation.  Every one
reproduces how uploaded cells have always been read; the quirks are deliberate
and documented per function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's trim() and \s see it: ASCII blanks, every Unicode
# space separator (the no-break space included), line separators and the BOM.
WS = r"[\s\p{Z}\x{FEFF}]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Trim leading and trailing white space, the no-break space included.

    ``F.trim`` only strips the ASCII space, so tabs and no-break spaces would stay.
    """
    return F.regexp_replace(_c(c), rf"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    t = trim_text(c)
    return F.when(t != F.lit(""), t)


def empty_to_null(c: Column | str) -> Column:
    """NULL for the empty string; other text unchanged."""
    c = _c(c)
    return F.when(c != F.lit(""), c)


def clean_phone(c: Column | str) -> Column:
    """Customer key from a phone as typed: digits only; an 11-digit number that
    starts with 8 gets 7 instead; fewer than 10 digits gives NULL.

    Ten-digit numbers get no country code, so ``9001234567`` and
    ``79001234567`` stay two different keys.
    """
    digits = F.regexp_replace(_c(c), r"\D+", "")
    fixed = F.when((F.length(digits) == 11) & digits.startswith("8"),
                   F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)
    return F.when(F.length(digits) >= 10, fixed)


# A leading decimal number as parseFloat reads it: sign, digits, point, exponent.
_NUMBER_PREFIX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number(c: Column | str) -> Column:
    """Read an amount typed by a person: ``"1 234,56"`` is 1234.56.

    White space (no-break too) is removed, the first comma becomes a point and
    the leading number is read; anything else, NULL or empty gives 0.  So
    ``"1,234.56"`` reads as 1.234 and ``"150 руб."`` as 150.  Returns a double.
    """
    squeezed = F.regexp_replace(_c(c), rf"{WS}+", "")
    pointed = F.regexp_replace(squeezed, r"^([^,]*),", "$1.")
    prefix = F.regexp_extract(pointed, _NUMBER_PREFIX, 0)
    return F.coalesce(prefix.try_cast("double"), F.lit(0.0))


def parse_int_prefix(c: Column | str) -> Column:
    """The leading integer of a cell as parseInt reads it; 0 when there is none."""
    prefix = F.regexp_extract(trim_text(c), r"^[+-]?[0-9]+", 0)
    return F.coalesce(prefix.try_cast("bigint"), F.lit(0).cast("bigint"))


def to_money(x: Column) -> Column:
    """A double rounded to cents, halves away from zero, as ``decimal(14,2)``."""
    return x.try_cast("decimal(14,2)")


_ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
        r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
        r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def _whole_number(text: Column, most_digits: int) -> Column:
    """Text of one to ``most_digits`` ASCII digits as an integer; NULL for any other."""
    only_digits = F.translate(text, "0123456789", "") == F.lit("")
    return F.when(F.length(text).between(1, most_digits) & only_digits, text.cast("int"))


def _day_first_instant(s: Column, tz: str) -> Column:
    """Read ``day.month.year`` with an optional clock time; NULL for any other text.

    The three separators count alike, so all become points and the text is cut at the
    first two.  What follows the month starts with the year.
    """
    day_month_rest = F.split(F.translate(s, "/-", ".."), "[.]", 3)
    rest = F.get(day_month_rest, 2)
    year = F.regexp_extract(rest, "^[0-9]{1,4}", 0)
    clock = F.split(F.regexp_extract(rest, rf"^[0-9]{{2,4}}{WS}+([0-9]{{1,2}}:[0-9]{{2}})", 1), ":")
    century = F.when(F.length(year) == 2, F.lit(2000)).when(F.length(year) == 4, F.lit(0))
    return F.try_make_timestamp(
        century + _whole_number(year, 4), _whole_number(F.get(day_month_rest, 1), 2),
        _whole_number(F.get(day_month_rest, 0), 2),
        F.coalesce(_whole_number(F.get(clock, 0), 2), F.lit(0)),
        F.coalesce(_whole_number(F.get(clock, 1), 2), F.lit(0)),
        F.lit(0).cast("decimal(8,6)"), F.lit(tz))


def parse_instant(c: Column | str, tz: str = "UTC") -> Column:
    """Read a date as typed in an export and return the instant (a timestamp).

    Accepted forms, first match wins:

    * ISO ``YYYY-MM-DD`` (midnight UTC), optionally with ``THH:mm[:ss[.fff]]``
      and an offset ``Z``/``+HH:mm``; a time without offset is local to ``tz``.
    * Day first: ``D.M.YY``, ``DD.MM.YYYY``, with ``.``, ``/`` or ``-`` between the
      parts and an optional `` H:mm`` (local to ``tz``); a two-digit year is 20yy.
      Seconds and anything after the minutes are ignored.

    Impossible dates (30 February, month 13) and every other form give NULL.
    """
    return read_instant(trim_text(c), tz)


def read_instant(s: Column, tz: str = "UTC") -> Column:
    """``parse_instant`` of text that is trimmed already.

    The text is looked at many times, so a job over many lines gives it as a column of its
    own, which is trimmed once.
    """
    # ISO: once the whole text matches, every part sits at a fixed position
    # except the fraction and the offset, which two small patterns pick out.
    has_time = F.substring(s, 11, 1).isin("T", " ")
    has_seconds = has_time & (F.substring(s, 17, 1) == F.lit(":"))
    offset = F.regexp_extract(s, r"(Z|[+-][0-9]{2}:?[0-9]{2})$", 1)
    zone = (F.when(offset == F.lit(""), F.when(has_time, F.lit(tz)).otherwise(F.lit("UTC")))
             .when(offset == F.lit("Z"), F.lit("UTC"))
             .when(F.length(offset) == 5,
                   F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2)))
             .otherwise(offset))
    frac = F.regexp_extract(s, r"\.([0-9]+)", 1)
    millis = F.when(frac == F.lit(""), F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 3), 3, "0").cast("int"))
    whole = F.when(has_seconds, F.substring(s, 18, 2).cast("int")).otherwise(F.lit(0))
    seconds = ((whole * F.lit(1000) + millis).cast("decimal(10,0)") / F.lit(1000)).cast("decimal(8,6)")
    iso_ts = F.try_make_timestamp(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"), F.substring(s, 9, 2).cast("int"),
        F.when(has_time, F.substring(s, 12, 2).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, F.substring(s, 15, 2).cast("int")).otherwise(F.lit(0)),
        seconds, zone)

    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.when(s.rlike(_ISO), iso_ts))
             .otherwise(_day_first_instant(s, tz)))


def clean_promo_code(c: Column | str) -> Column:
    """Join key of a promo code: NULL for NULL or empty, else trimmed and upper-cased.

    White space alone becomes ``''``, not NULL.
    """
    c = _c(c)
    return F.when(c.isNotNull() & (c != F.lit("")), F.upper(trim_text(c)))
