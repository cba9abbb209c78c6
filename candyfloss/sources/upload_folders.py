"""CSV uploads that lie as files in a folder instead of a table column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candyfloss.sources.tables import conform

# Files that one millisecond may bring before their ids run into the next one's.
_FILES_PER_MILLISECOND = 1_000_000


def read_upload_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """All ``.csv`` files below ``folder`` as rows of ``csv_uploads``.

    ``upload_id`` follows the time at which a file was written, then its path, so it stays
    the same as more files arrive and imports take files in their order of arrival.  Spend
    files name their campaign by folder, as in ``campaign_id=12/june.csv``.  Files are
    UTF-8; each is read whole, as one row.
    """
    files = (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True)
        .select(F.col("value").alias("body"), "_metadata.file_path", "_metadata.file_name",
                F.col("_metadata.file_modification_time").alias("received_at"))
    )
    millisecond = F.unix_millis("received_at")
    # Ids are given without the bodies, of which a window would have to sort whole files.
    order = Window.partitionBy("received_at").orderBy("file_path")
    ids = files.select("file_path", "received_at").select(
        "file_path", (millisecond * _FILES_PER_MILLISECOND + F.row_number().over(order) - 1).alias("upload_id"))
    campaign = F.regexp_extract("file_path", r"/campaign_id=([0-9]{1,18})/", 1)
    return conform(files.join(ids, "file_path").withColumns({
        "kind": F.lit(kind), "campaign_id": F.nullif(campaign, F.lit("")).cast("bigint"),
        "file_name": F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))),
    }), "csv_uploads")
