"""Loyalty jobs: reminder preferences, spend summaries, add-ons and the daily recommendation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import loyalty as ops
from storeline.operators import quality as q
from storeline.operators import store
from storeline.plans.base import Job
from storeline.sources.files import fallback_ingest
from storeline.sources.sinks import json_export
from storeline.sources.tables import parts_of, read_table_or_empty

AS_OF = "2026-01-01 00:00:00"


def latest_reminder_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reminder preference per customer and product."""
    return ops.latest_per_key(Job(spark, data_dir, "latest_reminder_prefs").tables.reminder_prefs)


def reminder_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable reminder schedule per customer."""
    t = Job(spark, data_dir, "reminder_schedule").tables
    return ops.reminder_schedule(ops.latest_per_key(t.reminder_prefs))


def loyalty_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = 45) -> DataFrame:
    """Spend, orders, favourite category, segment and tier per customer over the lookback."""
    return ops.loyalty_summary(Job(spark, data_dir, "loyalty_summary").tables.order_feed, as_of, lookback_days)


def top_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best add-ons per customer."""
    return ops.top_addons(Job(spark, data_dir, "top_addons").tables.product_affinity)


def _recommendations(feed: DataFrame, prefs: DataFrame, affinity: DataFrame, as_of: str) -> DataFrame:
    return ops.loyalty_recommendations(
        ops.loyalty_summary(feed, as_of), ops.reminder_schedule(ops.latest_per_key(prefs)),
        ops.top_addons(affinity), as_of,
    )


def loyalty_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  fallback_dir: str | None = None, raw_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Daily loyalty run: ingests the three feeds (primary folder, else the fallback) as new versions of
    the raw tables under ``raw_dir``, which all runs share by default (an empty feed keeps the previous version), ranks the
    recommendations, publishes this run's recommendation table and exports it as JSON Lines."""
    job = Job(spark, data_dir, "loyalty_daily", out_dir)
    locations = [data_dir] + ([fallback_dir] if fallback_dir else [])
    raw_root = raw_dir or job.shared_path("raw")
    feed, prefs, affinity = (
        fallback_ingest(spark, name, locations, f"{raw_root}/{name}")
        for name in ("order_feed", "reminder_prefs", "product_affinity")
    )
    recs = job.publish(_recommendations(feed, prefs, affinity, as_of), "loyalty_recommendations")
    json_export(recs, job.path("loyalty_recommendations_json"))
    return recs


def recommendations_by_segment(spark: SparkSession, data_dir: str, segment: str | None = "growth",
                               limit: int = 200, as_of: str = AS_OF) -> DataFrame:
    """Ranked recommendations of one segment with parsed add-on ids."""
    t = Job(spark, data_dir, "recommendations_by_segment").tables
    recs = _recommendations(t.order_feed, t.reminder_prefs, t.product_affinity, as_of)
    return ops.recommendations_by_segment(recs, segment, limit)


def purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty follow-up score per purchase line."""
    t = Job(spark, data_dir, "purchase_scores").tables
    return ops.purchase_scores(t.order_feed, t.product_affinity, ops.latest_per_key(t.reminder_prefs))


def loyalty_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and last purchase per order, customer and product with default recommendation values."""
    return ops.loyalty_line_rollup(Job(spark, data_dir, "loyalty_line_rollup").tables.order_feed)


def reminder_adherence(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cadence, next send and adherence per customer."""
    t = Job(spark, data_dir, "reminder_adherence").tables
    return ops.reminder_adherence(t.shoppers, ops.latest_per_key(t.reminder_prefs), as_of)


def reminder_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending notifications for reminder preference changes."""
    t = Job(spark, data_dir, "reminder_outbox").tables
    return ops.reminder_outbox(t.reminder_prefs, t.shoppers, t.products)


def preference_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the history of contact consent."""
    job = Job(spark, data_dir, "preference_history", out_dir)
    return job.publish(ops.preference_history(job.tables.reminder_prefs), "preference_history")


def customer_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Publishes one profile per customer. The feeds of preferences and support may be missing; customers, products
    and orders may not."""
    job = Job(spark, data_dir, "customer_profile", out_dir)
    t = job.tables
    feed = t.order_feed
    prefs, support = (read_table_or_empty(spark, data_dir, name) for name in ("reminder_prefs", "support_interactions"))
    # Lines are dealt out by order, as one customer may have a large share of them all, and are never sorted by product.
    parts = parts_of(feed)
    dealt = feed.select(*store.PURCHASE, "total_amount").repartition(parts, "order_id")
    checked = q.order_line_checks(dealt, t.shoppers, t.products.hint("shuffle_hash"))
    lines = q.silver_lines(checked).repartition(parts, "order_id")
    profiles = store.customer_profile(t.shoppers, lines, ops.loyalty_summary(feed, as_of), ops.latest_per_key(prefs), support)
    return job.publish(profiles, "customer_profiles")
