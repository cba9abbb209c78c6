"""Lists read from API answers, and the filters of the campaign list, on made-up rows."""

import datetime as dt
import json
from candyfloss.sources import feeds

PAYLOADS = "payload_id bigint, provider string, request_key string, body string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counters_come_one_per_row_and_errors_give_none(spark):
    bodies = [
        {"counters": [{"id": 11, "name": "Shop", "site": "shop.example", "status": "Active"},
                      {"id": 12, "name": None}]},
        {"counters": []}, {"errors": [{"message": "quota"}]},
    ]
    rows = [(i, "yandex_metrika_counters", None, json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [(7, "yandex_metrika_counters", None, "{broken"), (8, "yandex_metrika_counters", None, None),
             (9, "yandex_metrika_goals", "11", rows[0][3])]
    got = feeds.metrika_counters(spark.createDataFrame(rows, PAYLOADS))
    assert _rows(got.select("payload_id", "id", "name")) == [(0, 11, "Shop"), (0, 12, None)]


def test_goals_carry_the_counter_they_were_asked_for(spark):
    body = json.dumps({"goals": [{"id": 5, "name": "Order", "type": "url"}, {"id": 6, "name": "Call"}]})
    rows = [(1, "yandex_metrika_goals", "11", body), (2, "yandex_metrika_goals", "no number", body),
            (3, "yandex_metrika_counters", "11", body)]
    got = feeds.metrika_goals(spark.createDataFrame(rows, PAYLOADS))
    assert _rows(got.select("payload_id", "counter_id", "id", "name")) == [
        (1, 11, 5, "Order"), (1, 11, 6, "Call"), (2, None, 5, "Order"), (2, None, 6, "Call")]


def test_chat_snapshot_takes_the_latest_answer_of_each_kind(spark):
    def chat(title, ok=True):
        return json.dumps({"ok": ok, "result": {"id": -100, "type": "channel", "title": title, "username": ""}})

    rows = [
        (1, "telegram_chat", "@sweets", chat("Old")), (4, "telegram_chat", "@sweets", chat("New")),
        (2, "telegram_count", "@sweets", json.dumps({"ok": True, "result": 250})),
        (3, "telegram_count", "@sweets", json.dumps({"ok": True, "result": 260})),
        (5, "telegram_chat", "@closed", chat("Hidden", ok=False)),
    ]
    got = feeds.telegram_snapshot(spark.createDataFrame(rows, PAYLOADS))
    assert _rows(got.select("request_key", "title", "username", "members")) == [
        ("@closed", None, None, None), ("@sweets", "New", None, 260)]
