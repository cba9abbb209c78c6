"""Lead queries: lists, reclassification, ingestion of form posts and admin edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candyfloss.operators import leads as op
from candyfloss.operators import listing
from candyfloss.operators import people
from candyfloss.operators.overview import report_period
from candyfloss.session import pin_utc
from candyfloss.sources.tables import Tables


def _tables(spark: SparkSession, location: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, location)


def list_leads(spark: SparkSession, location: str, start: str | None = None, end: str | None = None,
               channel: str | None = None, limit=500) -> DataFrame:
    """The newest leads in a date range (the current month by default), optionally of one channel."""
    return listing.list_leads(_tables(spark, location).leads, *report_period(start, end), channel, limit)


def reclassify_leads(spark: SparkSession, location: str) -> DataFrame:
    """Stored leads with their channel under today's UTM rules."""
    return op.reclassify_leads(_tables(spark, location).leads)


def ingest_lead_posts(spark: SparkSession, location: str) -> DataFrame:
    """Lead form posts that become new leads, normalised, classified and keyed."""
    t = _tables(spark, location)
    parsed = op.parse_lead_posts(t.lead_posts)
    return op.new_leads(op.decide_posts(parsed, t.leads))


def lead_post_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """What happened to each lead form post: new, deduped or rejected."""
    t = _tables(spark, location)
    return op.lead_post_outcomes(op.parse_lead_posts(t.lead_posts), t.leads).drop("reason")


def patch_leads(spark: SparkSession, location: str) -> DataFrame:
    """Every lead's status and revenue after the admin patch requests."""
    t = _tables(spark, location)
    return op.patch_leads(t.leads, op.lead_patches(t.change_requests, t.leads)).select(
        "id", "status", "revenue")


def delete_leads(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of each admin request to delete a lead."""
    t = _tables(spark, location)
    return op.delete_lead_outcomes(t.change_requests, t.leads)


def lead_purchases(spark: SparkSession, location: str) -> DataFrame:
    """Every lead with the orders and revenue that followed on its phone."""
    pin_utc(spark)
    t = Tables(spark, location)
    return op.lead_purchases(t.leads, t.shop_sales)


def unify_customers(spark: SparkSession, location: str) -> DataFrame:
    """Every person with its phones, leads, orders and revenue, whatever phone they came by."""
    t = _tables(spark, location)
    persons = people.people(people.lead_contacts(t.leads, t.lead_posts), t.shop_sales)
    return people.unify_customers(persons, t.leads, t.shop_sales)
