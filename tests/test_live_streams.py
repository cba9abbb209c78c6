"""Streams that run on: files land while the query runs, and work follows the new rows."""

import pytest

from candyfloss.plans import leads, sales
from candyfloss.sources.tables import load_table, table_path
from candyfloss.streaming import live

from oracle import assert_same_rows
from test_streams import _land, _split

CASES = {
    "lead_posts": (live.start_leads, live.leads_so_far, leads.ingest_lead_posts),
    "shop_sales": (live.start_attribution, live.attribution_so_far, sales.update_customer_attribution),
}


@pytest.mark.parametrize("table", CASES)
def test_files_land_while_the_query_runs(spark, small, table):
    start, so_far, batch = CASES[table]
    location, pieces = _split(spark, small, [table])
    _land(pieces, location, [2])
    query = start(spark, location, every="0 seconds")
    try:
        query.processAllAvailable()
        first = so_far(spark, location).count()
        _land(pieces, location, [0])
        query.processAllAvailable()
        assert query.isActive and so_far(spark, location).count() >= first > 0
    finally:
        query.stop()

    _land(pieces, location, [1, 3])
    query = start(spark, location, every="0 seconds")
    try:
        query.processAllAvailable()
        assert_same_rows(so_far(spark, location).collect(), batch(spark, small).collect())
        # One more sale or post: the batch updates and writes one row, whatever came before.
        row = load_table(spark, location, table).limit(40).collect()
        row = next(r for r in row if r.asDict().get("customer_phone_normalized", "any") is not None)
        again = spark.createDataFrame([row], load_table(spark, location, table).schema)
        again.coalesce(1).write.mode("append").parquet(table_path(location, table))
        query.processAllAvailable()
        worked = [p for p in query.recentProgress if p["numInputRows"]][-1]
        assert worked["numInputRows"] == 1
        assert worked["stateOperators"][0]["numRowsUpdated"] <= 1
    finally:
        query.stop()
