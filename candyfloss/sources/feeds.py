"""Flatten landed ad and analytics API responses into typed rows.

Responses are stored as they came back (``feed_payloads.body``), one row per
request.  Each reader here turns a provider's body into rows with Spark's JSON
and string functions (``from_json``, ``inline``, ``split``), keeping the
payload's own columns so later merges can order the writes.

Daily feeds yield ``payload_id, provider, campaign_id, fetched_at, date, pos``
and the measures the provider reports (others NULL):

* search ads (TSV): cost, impressions, clicks, conversions;
* social ads (JSON): the same four, summed over items per date;
* web analytics (JSON): clicks (visits) and conversions (goal reaches);
* photo feed (JSON): impressions (daily reach).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.functions.cleansing import parse_int_prefix, trim_text
from candyfloss.functions.numbers import half_up_integer

DAILY_PROVIDERS = ["yandex_direct", "vk_ads", "yandex_metrika_stats", "instagram"]
MONEY = "decimal(14,2)"

_VK_SCHEMA = ("items array<struct<id:string, rows:array<struct<date:string, "
              "base:struct<spent:string, shows:string, clicks:string, goals:string>>>>>")
_METRIKA_SCHEMA = "data array<struct<dimensions:array<struct<name:string>>, metrics:array<double>>>"
_INSTAGRAM_SCHEMA = "data array<struct<name:string, values:array<struct<value:double, end_time:string>>>>"
_COUNTERS_SCHEMA = ("counters array<struct<id:bigint, name:string, site:string, status:string, "
                    "permission:string>>")
_GOALS_SCHEMA = "goals array<struct<id:bigint, name:string, type:string, is_retargeting:string>>"
_CHAT_SCHEMA = ("ok boolean, result struct<id:bigint, type:string, title:string, username:string, "
                "description:string>")
_COUNT_SCHEMA = "ok boolean, result bigint"

_PAYLOAD_KEYS = ["payload_id", "provider", "campaign_id", "fetched_at"]


def _float_prefix(c: Column) -> Column:
    """parseFloat of a cell: leading number after leading blanks, else 0."""
    prefix = F.regexp_extract(trim_text(c), r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", 0)
    return F.coalesce(prefix.try_cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))


def _iso_day(c: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; anything else (totals lines too) NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def _of(payloads: DataFrame, provider: str) -> DataFrame:
    return payloads.filter(F.col("provider") == F.lit(provider))


# The common shape of one daily row inside a payload, whatever the provider.
_ROW = ("struct<pos:int, date:date, cost:decimal(38,10), impressions:bigint, clicks:bigint, "
        "conversions:bigint>")


def _row(pos: Column, date: Column, cost: Column | None = None, impressions: Column | None = None,
         clicks: Column | None = None, conversions: Column | None = None) -> Column:
    def typed(c, t):
        return (F.lit(None) if c is None else c).cast(t)
    return F.struct(pos.cast("int").alias("pos"), date.alias("date"),
                    typed(cost, "decimal(38,10)").alias("cost"),
                    typed(impressions, "bigint").alias("impressions"),
                    typed(clicks, "bigint").alias("clicks"),
                    typed(conversions, "bigint").alias("conversions"))


def _direct_rows(lines: Column, positions: dict[str, Column]) -> Column:
    """Search-ads TSV data lines (header removed) as rows; ``positions`` are the
    1-based header positions of Date, Cost, Impressions, Clicks, Conversions.

    The cost reads its numeric prefix once the first comma is a point,
    counters their integer prefix; missing or unreadable values are 0.  Lines
    whose date is not ``YYYY-MM-DD`` (such as a closing totals line) get no
    date and are dropped later.
    """
    def field(cells: Column, name: str) -> Column:
        idx = positions[name]
        return F.when(idx > 0, F.get(cells, idx - F.lit(1)))

    def one(cells: Column, i: Column) -> Column:
        cost_text = F.regexp_replace(F.coalesce(field(cells, "cost"), F.lit("0")), r"^([^,]*),", "$1.")
        return _row(i, _iso_day(field(cells, "date")), _float_prefix(cost_text),
                    parse_int_prefix(field(cells, "impressions")), parse_int_prefix(field(cells, "clicks")),
                    parse_int_prefix(field(cells, "conversions")))

    return F.transform(F.transform(lines, lambda l: F.split(l, "\t")), one)


def _vk_rows(body: Column) -> Column:
    """Social-ads statistics: every row of every item; spend reads its numeric
    prefix, counters their integer prefix, anything missing 0."""
    j = F.from_json(body, _VK_SCHEMA)

    def one(r: Column, k: Column) -> Column:
        text = r["date"]
        date = F.when(text.isNotNull() & (text != F.lit("")), F.try_to_date(text, "yyyy-MM-dd"))
        return _row(k, date, _float_prefix(r["base"]["spent"]), parse_int_prefix(r["base"]["shows"]),
                    parse_int_prefix(r["base"]["clicks"]), parse_int_prefix(r["base"]["goals"]))

    items = F.coalesce(j["items"], F.array())
    return F.flatten(F.transform(items, lambda it: F.transform(F.coalesce(it["rows"], F.array()), one)))


def _metrika_rows(body: Column) -> Column:
    """Web-analytics rows: visits (metric 0) as clicks and the sum of metrics 4
    onward (goal reaches) as conversions, both rounded halves up."""
    j = F.from_json(body, _METRIKA_SCHEMA)

    def one(row: Column, i: Column) -> Column:
        m = row["metrics"]
        goals = F.aggregate(F.slice(m, 5, F.greatest(F.size(m) - F.lit(4), F.lit(0))),
                            F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
        return _row(i, F.try_to_date(F.get(row["dimensions"], 0)["name"], "yyyy-MM-dd"),
                    clicks=half_up_integer(F.coalesce(F.get(m, 0), F.lit(0.0))),
                    conversions=half_up_integer(F.coalesce(goals, F.lit(0.0))))

    return F.transform(F.coalesce(j["data"], F.array()), one)


def _instagram_rows(body: Column, metric: str) -> Column:
    """Photo-feed insights: the series named ``metric`` (else the first) as daily
    impressions; the date is the first ten characters of ``end_time``."""
    j = F.from_json(body, _INSTAGRAM_SCHEMA)
    series = F.coalesce(F.get(F.filter(j["data"], lambda s: s["name"] == F.lit(metric)), 0),
                        F.get(j["data"], 0))

    def one(v: Column, i: Column) -> Column:
        day = F.try_to_date(F.substring(F.coalesce(v["end_time"], F.lit("")), 1, 10), "yyyy-MM-dd")
        return _row(i, day, impressions=half_up_integer(F.coalesce(v["value"], F.lit(0.0))))

    return F.transform(F.coalesce(series["values"], F.array()), one)


def provider_rows(payloads: DataFrame, providers: list[str] | None = None,
                  metric: str = "reach") -> DataFrame:
    """Daily rows of the landed feed payloads of ``providers`` (default: all four
    daily feeds), one per payload and date.

    Each payload is parsed by its provider's reader inside one generator, so
    the payload table is scanned once for all providers.  Within a payload,
    social-ads rows of one date are summed (spend rounded to cents after
    summing) and for the other feeds the last row of a date wins, as a
    one-by-one upsert of the body's rows would leave it.  ``pos`` is the body
    position of the deciding row.
    """
    wanted = providers or DAILY_PROVIDERS
    provider = F.col("provider")
    p = payloads.filter(provider.isin(wanted)).select(*_PAYLOAD_KEYS, "body")
    tsv = F.filter(F.split(F.col("body"), r"\r?\n"), lambda l: trim_text(l) != F.lit(""))
    p = p.select("*", F.when(provider == F.lit("yandex_direct"), tsv).alias("_tsv"))
    p = p.select("*", F.transform(F.split(F.get(F.col("_tsv"), 0), "\t"),
                                  lambda h: F.lower(trim_text(h))).alias("_hdr"))
    names = ["date", "cost", "impressions", "clicks", "conversions"]
    p = p.select(*_PAYLOAD_KEYS, "body", "_tsv",
                 *[F.array_position(F.col("_hdr"), F.lit(n)).alias(f"_h_{n}") for n in names])
    data_lines = F.slice(F.col("_tsv"), 2, F.greatest(F.size("_tsv") - F.lit(1), F.lit(0)))
    rows = (F.when(provider == F.lit("yandex_direct"),
                   _direct_rows(data_lines, {n: F.col(f"_h_{n}") for n in names}))
             .when(provider == F.lit("vk_ads"), _vk_rows(F.col("body")))
             .when(provider == F.lit("yandex_metrika_stats"), _metrika_rows(F.col("body")))
             .when(provider == F.lit("instagram"), _instagram_rows(F.col("body"), metric))
             .cast(f"array<{_ROW}>"))
    flat = (p.select(*_PAYLOAD_KEYS, F.inline(rows))
            .filter(F.col("date").isNotNull()))
    vk = provider == F.lit("vk_ads")

    def summed_or_last(name: str) -> Column:
        # One max_by per column keeps the aggregation buffer fixed-width, so
        # Spark plans a hash aggregate rather than a sort-based one.
        return F.when(vk, F.sum(name)).otherwise(F.max_by(name, F.col("pos")))

    return (flat.groupBy(*_PAYLOAD_KEYS, "date")
            .agg(F.when(vk, F.min("pos")).otherwise(F.max("pos")).alias("pos"),
                 F.round(summed_or_last("cost"), 2).alias("_cost"),
                 summed_or_last("impressions").cast("bigint").alias("impressions"),
                 summed_or_last("clicks").cast("bigint").alias("clicks"),
                 summed_or_last("conversions").cast("bigint").alias("conversions"))
            # A day whose cost is too large to store is left out, the others stay.
            .withColumn("cost", F.col("_cost").try_cast(MONEY))
            .filter(F.col("_cost").isNull() | F.col("cost").isNotNull())
            .select(*_PAYLOAD_KEYS, "pos", "date", "cost", "impressions", "clicks", "conversions"))


def direct_rows(payloads: DataFrame) -> DataFrame:
    """Search-ads TSV reports: daily spend and counters per payload and date."""
    return provider_rows(payloads, ["yandex_direct"])


def vk_rows(payloads: DataFrame) -> DataFrame:
    """Social-ads statistics summed per payload and date across all items."""
    return provider_rows(payloads, ["vk_ads"])


def metrika_rows(payloads: DataFrame) -> DataFrame:
    """Web-analytics visits and goal conversions per payload and date."""
    return provider_rows(payloads, ["yandex_metrika_stats"])


def instagram_rows(payloads: DataFrame, metric: str = "reach") -> DataFrame:
    """Photo-feed daily reach per payload and date."""
    return provider_rows(payloads, ["instagram"], metric)


def daily_feed_rows(payloads: DataFrame) -> DataFrame:
    """All four daily feeds, one row per payload and date, from one scan."""
    return provider_rows(payloads)


def flatten_daily_feeds(payloads: DataFrame) -> DataFrame:
    """One row per payload and date with its typed measures."""
    return provider_rows(payloads).select("payload_id", "provider", "campaign_id", "date", "cost",
                                          "impressions", "clicks", "conversions")


def metrika_counters(payloads: DataFrame) -> DataFrame:
    """One row per payload and counter listed in it."""
    parsed = _of(payloads, "yandex_metrika_counters").select(
        "payload_id", F.from_json("body", _COUNTERS_SCHEMA).alias("_j"))
    return parsed.select("payload_id", F.inline("_j.counters"))


def metrika_goals(payloads: DataFrame) -> DataFrame:
    """One row per payload and goal, with the counter id from the request key."""
    parsed = _of(payloads, "yandex_metrika_goals").select(
        "payload_id", F.col("request_key").try_cast("bigint").alias("counter_id"),
        F.from_json("body", _GOALS_SCHEMA).alias("_j"))
    return parsed.select("payload_id", "counter_id", F.inline("_j.goals"))


def telegram_snapshot(payloads: DataFrame) -> DataFrame:
    """Latest chat description and member count per requested chat.

    Both payload kinds are reduced to their newest payload per request key with
    ``max_by`` before the two meet, so the join is one row against one row.
    """
    kinds = payloads.filter(F.col("provider").isin("telegram_chat", "telegram_count"))
    latest = kinds.groupBy("request_key").agg(
        F.max_by("body", F.when(F.col("provider") == F.lit("telegram_chat"), F.col("payload_id")))
        .alias("_chat"),
        F.max_by("body", F.when(F.col("provider") == F.lit("telegram_count"), F.col("payload_id")))
        .alias("_count"))
    chat = F.from_json("_chat", _CHAT_SCHEMA)
    count = F.from_json("_count", _COUNT_SCHEMA)
    ok_chat = F.coalesce(chat["ok"], F.lit(False))

    def text(field):
        v = chat["result"][field]
        return F.when(ok_chat & (v != F.lit("")), v).alias(field)

    return latest.select(
        "request_key",
        F.when(ok_chat, chat["result"]["id"]).alias("chat_id"),
        text("type"), text("title"), text("username"), text("description"),
        F.when(F.coalesce(count["ok"], F.lit(False)), count["result"]).alias("members"),
    )
