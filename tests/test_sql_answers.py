"""Queries whose answer is also stated in plain SQL agree with DuckDB on it."""

from functools import partial

import pytest

from candyfloss.plans import leads, reference_sql, reports

from oracle import assert_same_rows, duckdb_rows


def test_validate_tables_matches_sql(spark, odd, medium):
    from candyfloss.plans import validation
    for location in (medium, odd):
        got = validation.validate_tables(spark, location).collect()
        want = duckdb_rows(location, reference_sql("validate_tables"))
        assert_same_rows(got, want)
