"""Properties that hold whatever the data: every line of an upload is either
accepted or rejected, and how the input is split into files and partitions
does not change any answer."""

import pytest
from pyspark.sql import functions as F

from candyfloss.plans import daily, imports, leads, overview, sales
from candyfloss.sources.tables import SCHEMAS, load_table, table_path

from oracle import assert_same_rows, whole_period


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_accepted_plus_rejected_is_every_line(spark, request, data):
    location = request.getfixturevalue(data)
    report = imports.sales_upload_report(spark, location)
    accepted = imports.import_sales_uploads(spark, location).groupBy("upload_id").count()
    rejected = imports.sales_upload_rejects(spark, location).groupBy("upload_id").count()
    rows = (report.join(accepted.withColumnRenamed("count", "a"), "upload_id", "left")
            .join(rejected.withColumnRenamed("count", "r"), "upload_id", "left")
            .select("upload_id", "status", "total_rows", "inserted", "error_count",
                    F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("r", F.lit(0)).alias("r"))
            .collect())
    assert rows
    for r in rows:
        assert (r.inserted, r.error_count) == (r.a, r.r)
        if r.status == "ok":
            assert r.inserted + r.error_count == r.total_rows
        else:
            assert r.inserted == r.error_count == 0


QUERIES = [whole_period(overview.channel_overview), sales.first_touch,
           sales.update_customer_attribution, daily.refresh_campaign_daily, imports.import_sales_uploads,
           leads.lead_post_outcomes, sales.top_products]


@pytest.fixture(scope="module")
def reshuffled(spark, small, tmp_path_factory):
    """The small tables rewritten as many files in a random row order."""
    dst = str(tmp_path_factory.mktemp("reshuffled"))
    for name in SCHEMAS:
        load_table(spark, small, name).repartition(7).write.parquet(table_path(dst, name))
    return dst


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_file_layout_changes_nothing(spark, small, reshuffled, fn):
    want = fn(spark, small).drop("imported_at").collect()
    got = fn(spark, reshuffled).drop("imported_at").collect()
    assert_same_rows(got, want)
