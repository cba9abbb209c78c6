"""Read CSV files that arrive as whole bodies in a table column.

Uploads land as one row per file with the text in ``body``.  A file is split
into records with one linear-time regular expression (possessive quantifiers,
no backtracking); the records are exploded into one row per line, and each
line is cut into cells with column expressions that whole-stage code
generation compiles.  Only the cells a job maps are unquoted.  A table of many
files parallelises across tasks like any other scan, and a single small
landing file is spread over the cluster's cores before parsing.

Reading rules, as the shop staff's upload form has always read them:

* a leading BOM is ignored;
* the separator is ``;`` when the first line has more ``;`` than ``,``, else ``,``;
* ``"`` starts a quoted section anywhere in a field; inside it ``""`` is a quote
  and separators and line breaks are text;
* a carriage return outside quotes is dropped;
* records whose cells are all blank are dropped before numbering, and the
  header is record (line) 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.functions.cleansing import WS, trim_text

# One record: quoted sections (which may hold line breaks) or any other
# characters up to a line break.  Possessive quantifiers keep it linear.
_RECORD = r'(?:"(?:[^"]++|"")*+"?+|[^"\n]++)++'
_QUOTED_OR_CR = r'"((?:[^"]++|"")*+)"?+|\r'
_SEPARATORS = (";", ",")


def _cells_pattern(sep: str) -> str:
    # One separator followed by one cell; the record is prefixed by a separator,
    # so every cell, empty ones included, is exactly one match.
    return sep + r'((?:"(?:[^"]++|"")*+"?+|[^"' + sep + r']++)*+)'


def _blank_pattern(sep: str) -> str:
    # A record whose cells all unquote to white space: separators, white space
    # and quoted sections holding only white space.  A quote right after a
    # quote is an escaped quote, which is text.
    return rf'^(?:[{WS[1:-1]}{sep}]++|"{WS}*+(?:"(?!")|$))*+$'


def separator(text: Column) -> Column:
    """``;`` when the first line has more semicolons than commas, else ``,``."""
    first = F.regexp_extract(text, r"^[^\n]*", 0)
    first = F.regexp_replace(first, r"\r$", "")
    semis = F.length(first) - F.length(F.regexp_replace(first, ";", ""))
    commas = F.length(first) - F.length(F.regexp_replace(first, ",", ""))
    return F.when(semis > commas, F.lit(";")).otherwise(F.lit(","))


def unquote(cell: Column) -> Column:
    """Cell text: quotes removed, ``""`` inside quotes as ``"``, bare CR dropped."""
    stripped = F.regexp_replace(cell, _QUOTED_OR_CR, "$1")
    return F.regexp_replace(stripped, '""', '"')


def _by_separator(sep: Column, make) -> Column:
    out = make(_SEPARATORS[-1])
    for s in _SEPARATORS[:-1]:
        out = F.when(sep == F.lit(s), make(s)).otherwise(out)
    return out


def raw_cells(record: Column, sep: Column) -> Column:
    """``array<string>``: the cells of one record, still quoted."""
    return _by_separator(sep, lambda s: F.regexp_extract_all(
        F.concat(F.lit(s), record), F.lit(_cells_pattern(s)), 1))


def is_blank(record: Column, sep: Column) -> Column:
    """Whether every cell of a record is blank once unquoted and trimmed."""
    return _by_separator(sep, lambda s: record.rlike(_blank_pattern(s)))


def split_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``sep``, ``header`` (unquoted cells of line 1), ``n_records`` (non-blank
    records, header included) and ``records`` (the raw text of each non-blank
    record, header first).

    Every expression here is per file and each is computed once: later steps
    read the columns, never their definitions.
    """
    text = F.regexp_replace(F.col(body), r"^\x{FEFF}", "")
    step = df.select("*", separator(text).alias("sep"),
                     F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("_raw"))
    step = step.select("*", F.filter("_raw", lambda r: ~is_blank(r, F.col("sep"))).alias("records")) \
        .drop("_raw")
    first = F.get(F.col("records"), 0)
    return step.select(
        "*",
        F.when(first.isNotNull(), F.transform(raw_cells(first, F.col("sep")), unquote)).alias("header"),
        F.size("records").alias("n_records"),
    )


def explode_data_lines(files: DataFrame, keep: list[str], take: Column) -> DataFrame:
    """One row per data record of the files where ``take`` holds: ``keep``
    columns, ``line`` (the header is line 1) and ``_rec`` (the raw record).

    The records leave their file through a generator, so nothing above it
    can re-evaluate the per-file parse.
    """
    data = F.when(take, F.slice("records", 2, F.greatest(F.size("records") - F.lit(1), F.lit(0))))
    return (files.select(*keep, F.posexplode(data).alias("_i", "_rec"))
            .select(*keep, (F.col("_i") + F.lit(2)).cast("bigint").alias("line"), "_rec"))


def lowered_header(header: Column) -> Column:
    """Header cells trimmed and lower-cased, for alias matching."""
    return F.transform(header, lambda h: F.lower(trim_text(h)))


def header_positions(lowered: Column, aliases: dict[str, list[str]]) -> dict[str, Column]:
    """For each field, the 1-based column of its first matching alias, else NULL.

    ``lowered`` holds the header cells trimmed and lower-cased (see
    ``lowered_header``); alias order wins over column order.
    """
    out = {}
    for field, names in aliases.items():
        candidates = [F.nullif(F.array_position(lowered, F.lit(a.lower())), F.lit(0)) for a in names]
        out[field] = F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]
    return out


def cell(cells: Column, position: Column) -> Column:
    """The cell at a 1-based position; NULL when the column is absent or the
    record is short."""
    return F.when(position.isNotNull(), F.get(cells, position - F.lit(1)))


def columns_mapped(header: Column, positions: dict[str, Column]) -> Column:
    """``map<string,string>`` of each matched field to its header cell as written."""
    entries = F.array(*[F.struct(F.lit(f).alias("key"), cell(header, p).alias("value"))
                        for f, p in positions.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute a table of files over the cluster's cores.

    Parsing is CPU work per file, so a landing table stored as a few small files
    would otherwise parse in as few tasks.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, key)
