"""Streaming jobs end with the same tables as their batch jobs, whatever the
file boundaries, the order files land in, and a restart in between."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candyfloss.plans import daily, imports, leads, overview, sales, streams
from candyfloss.sources.tables import SCHEMAS, load_table, table_path

from oracle import assert_same_rows, whole_period

ORDER_KEY = {"lead_posts": "post_id", "shop_sales": "id", "csv_uploads": "upload_id",
             "feed_payloads": "payload_id", "change_requests": "request_id",
             "campaign_daily": "id", "leads": "id"}


def _split(spark, src, streamed, parts=4):
    """Copy the tables of ``src`` to a new location; the ``streamed`` ones become
    folders landed in two rounds: the later id ranges first."""
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for name in SCHEMAS:
        if name not in streamed:
            load_table(spark, src, name).coalesce(1).write.parquet(table_path(dst, name))
    pieces = {}
    for name in streamed:
        df = load_table(spark, src, name)
        key = ORDER_KEY[name]
        bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
        edges = [None, *bounds, None]
        chunks = []
        for lo, hi in zip(edges, edges[1:]):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col(key) > lo)
            if hi is not None:
                cond = cond & (F.col(key) <= hi)
            chunks.append(df.filter(cond))
        pieces[name] = chunks
    return dst, pieces


def _land(pieces, dst, which):
    for name, chunks in pieces.items():
        for i in which:
            chunks[i].coalesce(1).write.mode("append").parquet(table_path(dst, name))


CASES = [
    ("lead_posts", ["lead_posts"], streams.stream_lead_posts, leads.ingest_lead_posts),
    ("attribution", ["shop_sales"], streams.stream_customer_attribution, sales.update_customer_attribution),
    ("uploads", ["csv_uploads"], streams.stream_sales_uploads, imports.import_sales_uploads),
    ("daily", ["csv_uploads", "feed_payloads", "change_requests"], streams.stream_campaign_daily,
     daily.refresh_campaign_daily),
    ("overview", ["campaign_daily", "leads"], whole_period(streams.stream_channel_overview),
     whole_period(overview.channel_overview)),
]


def test_stream_outcomes_equal_batch_outcomes(spark, small):
    from candyfloss.streaming.leads import stream_lead_post_outcomes

    dst, pieces = _split(spark, small, ["lead_posts"])
    _land(pieces, dst, [3, 1])
    stream_lead_post_outcomes(spark, dst, max_files=1).collect()
    _land(pieces, dst, [0, 2])
    got = stream_lead_post_outcomes(spark, dst, max_files=1).collect()
    assert_same_rows(got, leads.lead_post_outcomes(spark, small).collect())
