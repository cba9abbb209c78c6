"""Continuous lead ingestion from lead form posts.

Each micro-batch writes its own posts, parsed and keyed.  The new leads are,
per ``dedup_key`` not already stored, the acceptable post with the lowest
``post_id`` over all batches, and every post's outcome follows from the same
rule.  Taking the minimum makes the result independent of how posts are split
into micro-batches and of the order batches arrive in, so it equals the batch
job over all posts; a redelivered post carries the same key and id and
changes nothing.  Supplied keys never expire and no watermark drops late
posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import leads as op
from candyfloss.session import pin_utc
from candyfloss.sources.tables import load_table
from candyfloss.streaming.common import read_deltas, run_deltas, stream_table, work_folder

NEW_LEAD_COLUMNS = ["post_id"] + op.LEAD_COLUMNS
_POSTS = "post_id bigint, received_at timestamp, body string"


def _no_posts(spark: SparkSession) -> DataFrame:
    return op.parse_lead_posts(spark.createDataFrame([], _POSTS))


def streamed_posts(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Run the lead-post stream to the end of what has landed and return every
    post parsed, once per ``post_id``.  Each micro-batch writes only its own
    posts, parsed."""
    pin_utc(spark)
    folder = work_folder(spark, "lead_posts", location)
    run_deltas(stream_table(spark, location, "lead_posts", max_files), folder, op.parse_lead_posts)
    return read_deltas(spark, folder, lambda: _no_posts(spark),
                       lambda posts: posts.dropDuplicates(["post_id"]))


def stream_lead_posts(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """New leads from ``lead_posts`` read as a stream."""
    stored = load_table(spark, location, "leads")
    posts = streamed_posts(spark, location, max_files)
    return op.new_leads(op.decide_posts(posts, stored)).select(*NEW_LEAD_COLUMNS)


def stream_lead_post_outcomes(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """The outcome of every post seen by the lead-post stream."""
    stored = load_table(spark, location, "leads")
    return op.lead_post_outcomes(streamed_posts(spark, location, max_files), stored).drop("reason")
