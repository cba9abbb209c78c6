"""Persons behind several phones, against links followed one by one."""

import json
import tempfile

from candyfloss import jobs
from candyfloss.operators.people import linked_phones
from candyfloss.plans import leads as plans
from candyfloss.sources.tables import load_table


def _full(text):
    digits = "".join(c for c in text or "" if c in "0123456789")
    if len(digits) == 10:
        return "7" + digits
    return "7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits if len(digits) > 10 else None


def _persons(pairs):
    """The lowest phone that each phone reaches by shared external ids."""
    near = {}
    for phone, external_id in pairs:
        if external_id:
            near.setdefault(("phone", phone), set()).add(("id", external_id))
            near.setdefault(("id", external_id), set()).add(("phone", phone))
    found = {}
    for start in sorted(n for n in near if n[0] == "phone"):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start[1]
                todo += near[node]
    return {phone: person for (kind, phone), person in found.items() if kind == "phone"}


def test_chains_of_phones_are_one_person(spark):
    # Made-up phones: a long chain in mixed order, a shared id and two that stay alone.
    chain = [(i * 37) % 101 for i in range(60)]
    pairs = [(f"7{n:010}", f"c{i + k}") for i, n in enumerate(chain) for k in (0, 1)]
    pairs += [(f"79{n:09}", "shared") for n in range(50)] + [("79990000001", ""), ("79990000002", None)]
    contacts = spark.createDataFrame(pairs, "phone string, external_id string")
    got = {r["phone"]: r["person"] for r in linked_phones(contacts).collect()}
    assert got == _persons(pairs) and len(set(got.values())) == 2
    assert linked_phones(contacts.limit(0)).collect() == []


def test_everything_of_a_person_adds_up(spark, medium, odd):
    for location in (medium, odd):
        leads = load_table(spark, location, "leads").select("phone", "external_id").collect()
        sales = load_table(spark, location, "shop_sales").select("customer_phone_normalized", "amount").collect()
        pairs = [(_full(r["phone"]), r["external_id"]) for r in leads]
        for (body,) in load_table(spark, location, "lead_posts").select("body").collect():
            try:
                post = json.loads(body)
            except ValueError:
                continue
            if isinstance(post, dict):
                phone = post.get("phone")
                pairs.append((_full(None if phone is None else str(phone)), post.get("external_id")))
        pairs = [p for p in pairs if p[0]]
        persons = _persons(pairs)
        want = {}
        for phone in {p for p, _ in pairs} | {_full(r[0]) for r in sales} - {None}:
            want.setdefault(persons.get(phone, phone), [0, 0, 0, 0])[0] += 1
        for r in leads:
            if phone := _full(r["phone"]):
                want[persons.get(phone, phone)][1] += 1
        for number, amount in sales:
            if phone := _full(number):
                total = want[persons.get(phone, phone)]
                total[2] += 1
                total[3] += amount
        got = plans.unify_customers(spark, location).collect()
        assert {r["person"]: [r["phones"], r["leads"], r["orders"], r["revenue"]] for r in got} == want
        assert len(got) == len(want)


def test_the_person_of_every_phone_is_written(spark, small):
    paths = jobs.unify_customers(spark, small, tempfile.mkdtemp(prefix="people-"))
    phones = spark.read.parquet(paths["customer_people"])
    totals = spark.read.parquet(paths["customer_totals"])
    assert phones.count() == phones.select("phone").distinct().count() == totals.agg({"phones": "sum"}).first()[0]
