"""What several corpus operators share: table access, materialised results and
packed Arrow columns."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candyfloss.session import ensure_rdd_checkpoint_dir, job_folder
from candyfloss.sources.tables import table_path


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one corpus table from Parquet."""
    return spark.read.parquet(table_path(location, name))


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where it
    survives the loss of any executor."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared checkpoint folder for one run of a job."""
    return job_folder(spark, "corpus", f"{job}-{uuid.uuid4().hex}")


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose rows take ``sizes`` consecutive ``values``."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it from there: more
    compact than :func:`materialise` for rows that repeat values."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def term_bytes(kept: bytes) -> bytes:
    """A table for ``bytes.translate`` that keeps letters, ``kept`` and everything beyond
    ASCII, lower-cases A-Z and blanks out all else, so that ``split`` finds the terms."""
    return bytes(
        c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or c in kept else 32
        for c in range(256)
    )
