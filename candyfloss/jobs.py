"""Jobs that write what the queries compute.

Each job reads the tables at ``location`` and writes to ``target``, which must differ.
Imports of sales, leads and daily spend add their rows run by run (see ``sources.additions``).
The other jobs write the new version of each table that they change, with its rejects,
reports and outcomes, as ``<target>/<table>.parquet``; tables a job does not change stay
where they are.  Intermediate results are written tables too, which cuts lineage before
they are reused.

Ids of new rows follow the stored maximum and are derived from the rows' own
order keys, so a task retried after a lost executor writes the same ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyfloss.functions.periods import MONTHS, WEEKS, Calendar
from candyfloss.operators import admin, validation
from candyfloss.operators import attribution as attr
from candyfloss.operators import daily as daily_ops
from candyfloss.operators import imports
from candyfloss.operators import leads as lead_ops
from candyfloss.operators import people, repairs
from candyfloss.operators import replay as replay_ops
from candyfloss.plans import daily as daily_plans
from candyfloss.plans import reports as report_plans
from candyfloss.plans import validation as validation_plans
from candyfloss.session import pin_utc
from candyfloss.sources.additions import Run, added_rows, in_months, path_exists
from candyfloss.sources.tables import Tables, load_table, schema_of, table_path
from candyfloss.sources.upload_folders import read_upload_folder
from candyfloss.streaming.admin import streamed_admin
from candyfloss.streaming.common import run_batches, stream_table, work_folder
from candyfloss.streaming.daily import daily_envelopes, landing_rows
from candyfloss.streaming.leads import streamed_posts


def _same_place(a: str, b: str) -> bool:
    return a.rstrip("/") == b.rstrip("/")


def _check(location: str, target: str) -> None:
    if _same_place(location, target):
        raise ValueError("target must differ from the location that is read")


def _write(df: DataFrame, target: str, name: str) -> str:
    path = table_path(target, name)
    df.write.mode("overwrite").parquet(path)
    return path


def _stored(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[f.name for f in schema_of(name).fields])


def _add_sales(run: Run, uploads: DataFrame, location: str, target: str) -> None:
    """Import those of the uploads that no finished run has dealt with."""
    spark = run.spark
    now = Tables(spark, (location, target))
    done = added_rows(spark, target, "sales_upload_reports", "upload_id bigint")
    files = imports.read_sales_files(uploads.join(done, "upload_id", "left_anti"))
    # Parsed once; sales, rejects and reports all read the written lines.
    lines = run.write(imports.sales_lines(files), "staged_sales_lines")
    reports = run.write(imports.upload_report(files, lines, imports.SALES_ERROR_CAP), "sales_upload_reports")
    run.write(imports.rejected_lines(lines).unionByName(imports.rejected_files(reports)),
              "sales_upload_rejects")
    new = imports.assign_sale_ids(imports.accepted_sales_lines(lines), now.shop_sales)
    new = run.write(_stored(new, "shop_sales"), "shop_sales", "period")
    buyers = new.select(F.col("customer_phone_normalized").alias("phone_normalized")).distinct()
    known = now.customer_attribution.join(buyers, "phone_normalized", "left_semi")
    run.write(_stored(attr.merge_attribution(known, new, now.campaigns), "customer_attribution"),
              "customer_attribution")


def import_sales(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Import every sales upload not imported before.

    Adds accepted lines to ``shop_sales`` (a folder per month) with new ids in upload and
    line order, the customers they changed to ``customer_attribution``, every rejected
    line or file to ``sales_upload_rejects`` and one row per file to
    ``sales_upload_reports``, which also tells later runs what is done.  Returns the
    paths of the added rows.
    """
    _check(location, target)
    pin_utc(spark)
    run = Run(spark, target)
    _add_sales(run, Tables(spark, location).csv_uploads, location, target)
    return run.finish()


def import_sales_folder(spark: SparkSession, folder: str, location: str, target: str) -> dict[str, str]:
    """Import the sales files of a folder as ``import_sales`` does those of the upload table.
    Running it again takes up only files that are new or written anew."""
    _check(location, target)
    pin_utc(spark)
    run = Run(spark, target)
    _add_sales(run, read_upload_folder(spark, folder, "sales"), location, target)
    return run.finish()


def stream_sales(spark: SparkSession, location: str, target: str, max_files: int | None = None) -> None:
    """Import sales uploads as they land, each micro-batch as ``import_sales`` would.
    A micro-batch that Spark repeats finds its uploads done and adds nothing."""
    _check(location, target)
    pin_utc(spark)

    def add(uploads: DataFrame, _: int) -> None:
        run = Run(spark, target)
        _add_sales(run, uploads, location, target)
        run.finish()

    run_batches(stream_table(spark, location, "csv_uploads", max_files),
                work_folder(spark, "import_sales", f"{location}>{target}"), add)


_WRITES = ("campaign_id bigint, date date, kind string, source string, cost decimal(14,2), impressions bigint, "
           "clicks bigint, conversions bigint, _t timestamp, _o int, _id bigint, _line bigint, origin string, "
           "origin_id bigint, month string")


def _add_daily(run: Run, uploads: DataFrame, payloads: DataFrame, requests: DataFrame,
               location: str, target: str) -> None:
    """Apply those landing rows that no finished run has applied, month by month.

    Every accepted write is kept by month.  A month that new writes touch is folded again
    from its stored rows and all of its writes, so a write that lands late still takes its
    place in the order of arrival; all other months are neither read nor written.
    """
    spark = run.spark
    t, now = Tables(spark, location), Tables(spark, (location, target))
    done = added_rows(spark, target, "applied_daily_inputs", "source_table string, id bigint")

    def unseen(rows: DataFrame, name: str, key: str) -> DataFrame:
        seen = done.filter(F.col("source_table") == F.lit(name)).select(F.col("id").alias(key))
        return rows.join(seen, key, "left_anti").select(*rows.columns)

    uploads = unseen(uploads.filter(F.col("kind") == F.lit("spend")), "csv_uploads", "upload_id")
    payloads = unseen(payloads, "feed_payloads", "payload_id")
    requests = unseen(requests.filter(F.col("action").isin("enter_daily", "delete_daily")),
                      "change_requests", "request_id")
    files = imports.read_spend_files(uploads, t.campaigns)
    # Parsed once; writes, rejects and reports all read the written lines.
    lines = run.write(imports.spend_lines(files), "staged_spend_lines")
    accepted, unknown = daily_ops.known_campaign_writes(
        daily_plans.all_daily_writes(lines, payloads, requests, t.campaigns), t.campaigns)
    writes = run.write(accepted.withColumn("month", F.date_format("date", "yyyy-MM"))
                       .filter(F.col("month").isNotNull()), "daily_writes", "month")
    months = [r["month"] for r in writes.select("month").distinct().collect()]

    earlier = added_rows(spark, target, "daily_writes", _WRITES).filter(F.col("month").isin(months))
    of_months = daily_ops.merge_daily(
        t.campaign_daily.filter(in_months(F.col("date"), months)),
        earlier.select(*daily_ops.WRITE_COLUMNS).unionByName(writes.select(*daily_ops.WRITE_COLUMNS)))
    written = writes.select(*daily_ops.KEY).distinct().withColumn("_written", F.lit(True))
    before = now.campaign_daily.filter(in_months(F.col("date"), months)).select(
        *daily_ops.KEY, F.col("imported_at").alias("_before"))
    merged = (daily_ops.with_row_ids(of_months, t.campaign_daily)
              .join(written, daily_ops.KEY, "left").join(before, daily_ops.KEY, "left")
              .withColumn("imported_at", F.when(F.col("_written").isNull(), F.col("_before"))
                          .otherwise(F.col("imported_at"))))
    run.write(_stored(merged, "campaign_daily").withColumn("month", F.date_format("date", "yyyy-MM")),
              "campaign_daily", "month")
    run.write(writes.select("month").distinct(), "campaign_daily_months")

    def rejects(rows: DataFrame, name: str, key: str, line) -> DataFrame:
        return rows.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("source_table"), F.col(key).alias("id"), line.cast("bigint").alias("line"), "reason")

    run.write(unknown
              .unionByName(rejects(daily_ops.manual_entries(requests, t.campaigns), "change_requests",
                                   "request_id", F.lit(0)))
              .unionByName(rejects(lines, "csv_uploads", "upload_id", F.col("line"))), "campaign_daily_rejects")
    run.write(imports.upload_report(files, lines, imports.SPEND_ERROR_CAP), "spend_upload_reports")
    inputs = [(uploads, "csv_uploads", "upload_id"), (payloads, "feed_payloads", "payload_id"),
              (requests, "change_requests", "request_id")]
    run.write(reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("source_table"), F.col(key).alias("id")) for rows, name, key in inputs
    ]), "applied_daily_inputs")


def refresh_daily(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Fold spend uploads, feed syncs, manual entries and deletions not applied before into
    ``campaign_daily`` in arrival order.

    Adds a new version of each month that they touch; other months keep their files.
    Stored rows keep their ids and import times; written keys get a new import time and
    new keys a new id.  Writes to unknown campaigns and unreadable lines and entries go to
    ``campaign_daily_rejects``; ``spend_upload_reports`` has one row per file.
    """
    _check(location, target)
    pin_utc(spark)
    t = Tables(spark, location)
    run = Run(spark, target)
    _add_daily(run, t.csv_uploads, t.feed_payloads, t.change_requests, location, target)
    return run.finish()


def _add_leads(run: Run, posts: DataFrame, location: str, target: str) -> None:
    """Decide those of the parsed posts that no finished run has decided."""
    spark = run.spark
    leads = load_table(spark, (location, target), "leads")
    done = added_rows(spark, target, "lead_post_outcomes", "post_id bigint")
    posts = run.write(posts.join(done, "post_id", "left_anti"), "staged_lead_posts")
    base = load_table(spark, location, "leads").agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    lead_id = F.lit(base) + F.col("post_id")
    new = lead_ops.new_leads(lead_ops.decide_posts(posts, leads)).withColumn("id", lead_id)
    run.write(_stored(new, "leads"), "leads")
    run.write(lead_ops.lead_post_outcomes(posts, leads)
              .withColumn("lead_id", F.when(F.col("outcome") == F.lit("new"), lead_id)), "lead_post_outcomes")


def ingest_leads(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Add new leads from the lead form posts to ``leads`` and every post's outcome to
    ``lead_post_outcomes``, which also tells later runs what is done.

    A new lead's id is the stored maximum plus its post id, so ids follow post order.
    """
    _check(location, target)
    pin_utc(spark)
    run = Run(spark, target)
    _add_leads(run, lead_ops.parse_lead_posts(Tables(spark, location).lead_posts), location, target)
    return run.finish()


def stream_leads(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Run the lead-post stream over what has landed and add its new leads and outcomes
    as ``ingest_leads`` does."""
    _check(location, target)
    run = Run(spark, target)
    _add_leads(run, streamed_posts(spark, location), location, target)
    return run.finish()


def nightly_refresh(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Load everything that has landed: sales and spend files, feeds, manual spend and lead forms.

    Adds what ``import_sales``, ``refresh_daily`` and ``ingest_leads`` add, as one run: none of
    its rows count before all tables are written, so a run that stops halfway changes nothing
    and the next one loads the same rows.  A run over rows loaded before changes no table.
    """
    _check(location, target)
    pin_utc(spark)
    t, run = Tables(spark, location), Run(spark, target)
    _add_sales(run, t.csv_uploads, location, target)
    _add_daily(run, t.csv_uploads, t.feed_payloads, t.change_requests, location, target)
    _add_leads(run, lead_ops.parse_lead_posts(t.lead_posts), location, target)
    return run.finish()


def stream_daily(spark: SparkSession, location: str, target: str, max_files: int | None = None) -> None:
    """Apply spend files, feeds and admin entries as they land, each micro-batch as
    ``refresh_daily`` would.  A micro-batch that Spark repeats finds its rows applied."""
    _check(location, target)
    pin_utc(spark)

    def add(batch: DataFrame, _: int) -> None:
        run = Run(spark, target)
        _add_daily(run, *landing_rows(batch), location, target)
        run.finish()

    run_batches(daily_envelopes(spark, location, max_files),
                work_folder(spark, "refresh_daily", f"{location}>{target}"), add)


def replay_admin(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Apply the admin request log one request after another and write the new
    ``campaigns``, ``promo_codes``, ``campaign_daily`` and ``leads`` with one
    outcome row per request (``change_request_outcomes``).  Requests that already have an
    outcome at ``location`` were applied to its tables before and are left out."""
    _check(location, target)
    pin_utc(spark)
    t = Tables(spark, location)
    earlier = table_path(location, "change_request_outcomes")
    done = spark.read.parquet(earlier) if path_exists(spark, earlier) else None
    requests = t.change_requests
    if done is not None:
        requests = requests.join(done.select("request_id"), "request_id", "left_anti").select(*requests.columns)
    result = replay_ops.replay(requests, t.campaigns, t.channels, t.customer_attribution,
                               t.leads, t.campaign_daily, t.promo_codes)
    if done is not None:
        result["outcomes"] = done.unionByName(result["outcomes"])
    return _write_admin(t, result, target)


def _write_admin(t: Tables, result: dict[str, DataFrame], target: str) -> dict[str, str]:
    daily = daily_ops.with_row_ids(result["campaign_daily"], t.campaign_daily)
    codes = (result["promo_codes"].drop("created_at").join(t.promo_codes.select("code", "created_at"), "code", "left")
             .withColumn("created_at", F.coalesce("created_at", F.current_timestamp())))
    return {
        "change_request_outcomes": _write(result["outcomes"], target, "change_request_outcomes"),
        "campaigns": _write(_stored(result["campaigns"], "campaigns"), target, "campaigns"),
        "promo_codes": _write(_stored(codes, "promo_codes"), target, "promo_codes"),
        "campaign_daily": _write(_stored(daily, "campaign_daily"), target, "campaign_daily"),
        "leads": _write(_stored(result["leads"], "leads"), target, "leads"),
    }


def stream_admin(spark: SparkSession, location: str, target: str, max_files: int | None = None) -> dict[str, str]:
    """Apply admin requests as they land, each exactly once, and write the same tables as
    ``replay_admin``."""
    _check(location, target)
    return _write_admin(Tables(spark, location), streamed_admin(spark, location, max_files), target)


def fold_attribution(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Fold every stored sale that is not in it yet into the stored first-touch state and
    write the new ``customer_attribution`` (``updated_at`` moves on touched phones).

    Sale ids follow import order, so ``folded_sales`` beside the state tells by the
    highest id folded what is in it."""
    _check(location, target)
    pin_utc(spark)
    t = Tables(spark, location)
    sales, highest = t.shop_sales, t.shop_sales.agg(F.max("id").alias("highest_id"))
    folded = _highest_folded(spark, location)
    if folded is not None:
        sales = sales.filter(F.col("id") > folded)
        highest = highest.select(F.greatest("highest_id", F.lit(folded)).alias("highest_id"))
    state = attr.merge_attribution(t.customer_attribution, sales, t.campaigns)
    return {
        "customer_attribution": _write(_stored(state, "customer_attribution"), target, "customer_attribution"),
        "folded_sales": _write(highest, target, "folded_sales"),
    }


def _highest_folded(spark: SparkSession, location: str) -> int | None:
    """The highest sale id in the stored first-touch state, None if no sale was folded into it."""
    path = table_path(location, "folded_sales")
    return spark.read.parquet(path).agg(F.max("highest_id")).first()[0] if path_exists(spark, path) else None


def repair_sales_history(spark: SparkSession, location: str, target: str, min_lines: int = 5) -> dict[str, str]:
    """Undo second imports of the same sales file.

    Writes ``shop_sales`` without the sales that repeat at least ``min_lines`` earlier ones in
    a row, those sales as ``removed_sales``, and ``customer_attribution`` with all remaining
    sales in it.  What an earlier fold had added for removed sales is taken back.
    """
    _check(location, target)
    pin_utc(spark)
    t = Tables(spark, location)
    again = repairs.imported_again(t.shop_sales, min_lines)
    out = {"removed_sales": _write(_stored(t.shop_sales.join(again, "id", "left_semi"), "shop_sales"),
                                   target, "removed_sales")}
    removed = spark.read.schema(schema_of("shop_sales")).parquet(out["removed_sales"])
    out["shop_sales"] = _write(_stored(t.shop_sales.join(removed.select("id"), "id", "left_anti"), "shop_sales"),
                               target, "shop_sales")
    kept = new = spark.read.schema(schema_of("shop_sales")).parquet(out["shop_sales"])
    state, folded = t.customer_attribution, _highest_folded(spark, location)
    if folded is not None:
        in_state = F.col("id") <= folded
        state, new = repairs.take_back(state, removed.filter(in_state), kept.filter(in_state)), kept.filter(~in_state)
    state = attr.merge_attribution(state, new, t.campaigns)
    out["customer_attribution"] = _write(_stored(state, "customer_attribution"), target, "customer_attribution")
    highest = t.shop_sales.agg(F.greatest(F.max("id"), F.lit(folded).cast("bigint")).alias("highest_id"))
    return out | {"folded_sales": _write(highest, target, "folded_sales")}


def unify_customers(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Write the person behind every phone (``customer_people``) and each person's leads,
    orders and revenue (``customer_totals``)."""
    _check(location, target)
    pin_utc(spark)
    t = Tables(spark, location)
    persons = people.people(people.lead_contacts(t.leads, t.lead_posts), t.shop_sales)
    path = _write(persons, target, "customer_people")
    totals = people.unify_customers(spark.read.parquet(path), t.leads, t.shop_sales)
    return {"customer_people": path, "customer_totals": _write(totals, target, "customer_totals")}


def seed_channels(spark: SparkSession, location: str, target: str, seed=None) -> dict[str, str]:
    """Write ``channels`` with every standard channel present; running it on
    its own output changes nothing."""
    _check(location, target)
    t = Tables(spark, location)
    rows = [(i, c, n, k) for i, (c, n, k) in enumerate(seed or admin.STANDARD_CHANNELS)]
    seed_df = spark.createDataFrame(rows, "seed_order int, code string, name string, category string")
    return {"channels": _write(_stored(admin.seed_channels(t.channels, seed_df), "channels"), target,
                               "channels")}


def validate(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Split each stored table into the rows no rule objects to (written as
    the table) and ``<table>_rejects``, whose ``reasons`` list every broken rule
    and column.  Rules name rows by their first column, so every row sharing
    a rejected key is rejected with it."""
    _check(location, target)
    pin_utc(spark)
    # As stored: casting to the declared types first would hide what breaks them.
    tables = {name: spark.read.parquet(table_path(location, name)) for name in validation_plans.STORED_TABLES}
    found = validation.table_violations(tables)
    out = {}
    for name, df in tables.items():
        key = df.columns[0]
        reasons = (found.filter(F.col("table_name") == F.lit(name))
                   .groupBy("row_key")
                   .agg(F.sort_array(F.collect_set(F.struct("rule", "column"))).alias("reasons")))
        joined = df.join(reasons, df[key].cast("string").eqNullSafe(reasons["row_key"]), "left")
        out[name] = _write(joined.filter(F.col("reasons").isNull()).select(*df.columns), target, name)
        out[f"{name}_rejects"] = _write(
            joined.filter(F.col("reasons").isNotNull()).select(*df.columns, "reasons"), target,
            f"{name}_rejects")
    return out


def _append_reports(spark: SparkSession, location: str, target: str, calendar: Calendar) -> dict[str, str]:
    _check(location, target)
    path = table_path(target, "reports")
    if not path_exists(spark, path):
        _write(Tables(spark, location).reports, target, "reports")
    report_plans.append_reports(spark, location, path, calendar=calendar)
    return {"reports": path}


def monthly_reports(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """Append one monthly report per sales month to ``<target>/reports.parquet``
    (starting from the stored reports when the target has none yet)."""
    return _append_reports(spark, location, target, MONTHS)


def weekly_reports(spark: SparkSession, location: str, target: str) -> dict[str, str]:
    """The same as ``monthly_reports``, one report per ISO week with sales."""
    return _append_reports(spark, location, target, WEEKS)


__all__ = ["fold_attribution", "import_sales", "import_sales_folder", "ingest_leads", "monthly_reports", "nightly_refresh",
           "refresh_daily",
           "repair_sales_history", "replay_admin", "seed_channels", "stream_admin", "stream_daily", "stream_leads", "stream_sales", "unify_customers", "validate",
           "weekly_reports"]
