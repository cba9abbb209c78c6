"""Session settings every job relies on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Make timestamp-to-date conversions happen in UTC.

    Stored timestamps are UTC instants; months, days and ISO weeks are all cut
    from their UTC wall-clock reading.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate tables.

    It comes from ``spark.checkpoint.dir``, which a cluster points at storage that
    every executor and the driver can reach.  Jobs never invent a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jvm_dir.isDefined():
            root = jvm_dir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before "
            "running streaming or materialising jobs"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, for one job's state or output."""
    return os.path.join(checkpoint_root(spark), *parts)


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder when the
    context has no checkpoint directory yet."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
