"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this checkout."""
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture
def documents(spark):
    """Makes a document table of (doc_id, text) or (doc_id, text, lang, source) rows."""

    def make(rows):
        full = [(*r, *[None, "a"][len(r) - 2:], len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
