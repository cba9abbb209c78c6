"""The one-pass blank-record test agrees with the cell-by-cell definition."""

import random

from pyspark.sql import functions as F

from candyfloss.functions.cleansing import trim_text
from candyfloss.sources import csv_files


def test_blank_records_match_cell_definition(spark):
    rng = random.Random(7)
    alphabet = ["a", " ", ";", ",", '"', "\t", " ", "\r", "\n", "﻿"]
    records = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(4000)]
    records += ['""""', '" "', '"" ""', '"";""', '"\n"', '" ;"', 'a"', '"""', '" "x']
    df = spark.createDataFrame([(r, s) for r in records for s in (";", ",")], "rec string, sep string")
    by_rule = csv_files.is_blank(F.col("rec"), F.col("sep"))
    cells = csv_files.raw_cells(F.col("rec"), F.col("sep"))
    by_cells = F.forall(cells, lambda c: trim_text(csv_files.unquote(c)) == F.lit(""))
    bad = df.filter(by_rule != by_cells).collect()
    assert not bad, bad[:5]


DATES = [
    "2024-01-05", "2024-01-05T10:30", "2024-01-05 10:30:15", "2024-01-05T10:30:15.5Z",
    "2024-01-05T10:30:15.123456+03:00", "2024-01-05T23:30-0300", "2024-01-05+03:00", "2024-01-05Z",
    "2024-02-30", "2024-13-01", "2024-1-5", "2024-01-05 junk", "  2024-01-05\\t", "2024-01-05T25:00",
    "5.6.24", "05.06.2024", "5/6/2024 9:05", "05-06-2024 23:59:59 extra", "31.02.2024", "1.1.202",
    "12.13.2024", "7.8.24  10:30", " 01.06.2026 ", "", None, "n/a", "2024/01/05", "05.06.2024T10:00",
]


def test_day_first_dates(spark):
    from candyfloss.functions.cleansing import parse_instant

    want = {
        "5.3.24": "2024-03-05 00:00:00", "05/03/2024 7:45": "2024-03-05 07:45:00",
        "05-03-2024 17:45:59": "2024-03-05 17:45:00", "5.3/2024 later": "2024-03-05 00:00:00",
        "05.03.2024г.": "2024-03-05 00:00:00", "05.03.2024 123:45": "2024-03-05 00:00:00",
        "30.02.2024": None, "1.13.2024": None, "5.3.202": None, "5.3.4": None, "005.3.2024": None,
        "5 .3.2024": None, "5.3": None, ".3.2024": None, "": None, "5.3.2024 25:00": None,
    }
    df = spark.createDataFrame([(d,) for d in want], "d string")
    got = {r.d: r.t for r in df.select("d", parse_instant("d").cast("string").alias("t")).collect()}
    assert got == want
