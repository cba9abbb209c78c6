"""Uploads read from a folder of files equal the same bodies in the upload table."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from candyfloss import jobs
from candyfloss.operators import imports
from candyfloss.sources.tables import load_table
from candyfloss.sources.upload_folders import read_upload_folder

from oracle import assert_same_rows


def _land(uploads, folder):
    """Write each body as a file, a second apart, as they arrived."""
    for row in uploads.orderBy("upload_id").collect():
        place = Path(folder) / (f"campaign_id={row['campaign_id']}" if row["campaign_id"] is not None else "shops")
        place.mkdir(parents=True, exist_ok=True)
        path = place / f"{row['upload_id']} сладости+1%.csv"
        path.write_bytes(row["body"].encode("utf-8"))
        os.utime(path, (1_700_000_000 + row["upload_id"],) * 2)
    (Path(folder) / "notes.txt").write_text("date;amount\n2026-01-01;5\n")


def test_folder_gives_the_lines_of_the_table(spark, small, tmp_path):
    uploads = load_table(spark, small, "csv_uploads")
    sales, spend = uploads.filter("kind = 'sales'"), uploads.filter("kind = 'spend'")
    _land(sales, tmp_path / "sales")
    _land(spend, tmp_path / "spend")
    campaigns = load_table(spark, small, "campaigns")

    def sales_lines(files):
        return imports.sales_lines(imports.read_sales_files(files)).drop("received_at")

    def spend_lines(files):
        return imports.spend_lines(imports.read_spend_files(files, campaigns)).drop("received_at")

    for kind, table, lines in (("sales", sales, sales_lines), ("spend", spend, spend_lines)):
        landed = read_upload_folder(spark, str(tmp_path / kind), kind)
        # Ids follow the order of arrival; the file's name tells which upload it was.
        number = F.regexp_extract("file_name", "^[0-9]+", 0).cast("bigint")
        pairs = landed.select("upload_id", number.alias("was"), "file_name").orderBy("upload_id").collect()
        assert [r["was"] for r in pairs] == [r[0] for r in table.select("upload_id").orderBy("upload_id").collect()]
        assert pairs[0]["file_name"].endswith(" сладости+1%.csv")
        assert_same_rows(lines(landed.withColumn("upload_id", number)).collect(), lines(table).collect())


def test_job_imports_a_folder_once(spark, small, tmp_path):
    uploads = load_table(spark, small, "csv_uploads").filter("kind = 'sales'")
    _land(uploads, tmp_path / "sales")
    folder, added, other = str(tmp_path / "sales"), str(tmp_path / "added"), str(tmp_path / "other")
    jobs.import_sales_folder(spark, folder, small, added)
    jobs.import_sales_folder(spark, folder, small, added)
    jobs.import_sales(spark, small, other)
    got, want = (load_table(spark, (small, place), "shop_sales") for place in (added, other))
    assert_same_rows(got.collect(), want.collect())
