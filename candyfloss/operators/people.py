"""Customers known under several phones.

Leads and lead forms that carry the same external id belong to one person, whatever
phones they name.  Such links chain: two phones may meet only by way of a third.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyfloss.functions.cleansing import clean_phone
from candyfloss.operators.leads import is_json_object
from candyfloss.session import ensure_rdd_checkpoint_dir


def full_phone(phone: Column | str) -> Column:
    """A phone with its country code: ten digits get a 7 in front."""
    digits = clean_phone(phone)
    return F.when(F.length(digits) == 10, F.concat(F.lit("7"), digits)).otherwise(digits)


def lead_contacts(leads: DataFrame, posts: DataFrame) -> DataFrame:
    """(phone, external_id) of leads and readable lead forms, each pair once."""
    body = F.from_json("body", "phone string, external_id string")
    read = posts.filter(is_json_object(F.col("body"))).select(body.alias("_b")).select("_b.phone", "_b.external_id")
    both = leads.select("phone", "external_id").unionByName(read)
    return both.select(full_phone("phone").alias("phone"), "external_id").filter(
        F.col("phone").isNotNull()).distinct()


def linked_phones(contacts: DataFrame) -> DataFrame:
    """(phone, person) of all phones with an external id; a person is named by its lowest phone.

    In each round, every person with a lower one beside it under some external id becomes
    that one, and by it the one which that became.  Rounds about halve the length of chains;
    each is checkpointed, so a lost executor repeats one round at most.  An external id
    that very many phones share adds one row for each of them, never their pairs.
    """
    ensure_rdd_checkpoint_dir(contacts.sparkSession)
    linked = contacts.filter(F.col("external_id") != F.lit(""))
    state = linked.select("phone", "external_id", F.col("phone").alias("person")).checkpoint()
    while True:
        lowest = state.groupBy("external_id").agg(F.min("person").alias("_lowest"))
        moves = (state.join(lowest, "external_id").groupBy("person")
                 .agg(F.min("_lowest").alias("to")).filter("to < person").checkpoint())
        if moves.isEmpty():
            return state.select("phone", "person").distinct()
        onward = moves.select(F.col("person").alias("to"), F.col("to").alias("_onward"))
        moves = moves.join(onward, "to", "left").select("person", F.coalesce("_onward", "to").alias("_to"))
        state = (state.join(moves, "person", "left")
                 .select("phone", "external_id", F.coalesce("_to", "person").alias("person")).checkpoint())


def people(contacts: DataFrame, sales: DataFrame) -> DataFrame:
    """(phone, person) of every phone of leads, lead forms and sales."""
    bought = sales.select(full_phone("customer_phone_normalized").alias("phone")).filter(F.col("phone").isNotNull())
    return (contacts.select("phone").unionByName(bought).distinct()
            .join(linked_phones(contacts), "phone", "left")
            .select("phone", F.coalesce("person", "phone").alias("person")))


def unify_customers(persons: DataFrame, leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Each person with the number of its phones, leads and orders, and its revenue.

    Leads and sales are summed up by phone before they meet their person.
    """
    led = leads.groupBy(full_phone("phone").alias("phone")).agg(F.count(F.lit(1)).alias("leads"))
    bought = sales.groupBy(full_phone("customer_phone_normalized").alias("phone")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    return (persons.join(led, "phone", "left").join(bought, "phone", "left").groupBy("person")
            .agg(F.count(F.lit(1)).alias("phones"),
                 *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
                   for name, kind in (("leads", "bigint"), ("orders", "bigint"), ("revenue", "decimal(24,2)"))]))
