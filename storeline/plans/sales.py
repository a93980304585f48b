"""Sales jobs: feed normalisation, the line fact and category marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import attribution
from storeline.operators import logistics as lg
from storeline.operators import sales as ops
from storeline.plans.base import Job

MOST_INCOMPLETE = 0.005  # share of feed rows without a customer or an amount


def feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension split out of the wide order feed."""
    return ops.feed_products(Job(spark, data_dir, "feed_products").tables.order_feed)


def feed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment table split out of the wide order feed."""
    return ops.feed_payments(Job(spark, data_dir, "feed_payments").tables.order_feed)


def fact_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order-line fact, written as a table and returned as read back."""
    job = Job(spark, data_dir, "fact_order_items", out_dir)
    t = job.tables
    return job.publish(ops.fact_order_items(t.order_feed, t.shoppers), "fact_order_items")


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and summed order amount per category."""
    t = Job(spark, data_dir, "order_metrics").tables
    return ops.order_metrics(ops.line_fact(t.order_feed))


def category_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """SLA, delay, unlinked share and penalty per category."""
    t = Job(spark, data_dir, "category_delivery_metrics").tables
    fact = ops.line_fact(t.order_feed)
    return ops.category_delivery_metrics(fact, lg.current_deliveries(t.delivery_status))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order metrics with average order value and delivery metrics, without publishing."""
    t = Job(spark, data_dir, "category_kpis").tables
    return ops.category_kpis(t.order_feed, lg.current_deliveries(t.delivery_status))


def riskiest_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Categories with the highest share of lines lacking a linked distributor."""
    t = Job(spark, data_dir, "riskiest_categories").tables
    fact = ops.line_fact(t.order_feed)
    return ops.riskiest_categories(ops.category_delivery_metrics(fact, lg.current_deliveries(t.delivery_status)), k)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per day, payment channel and delivery region."""
    t = Job(spark, data_dir, "daily_revenue").tables
    return ops.daily_revenue(t.order_feed, lg.current_delivery_per_order(t.delivery_status))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice amounts per order."""
    return ops.invoice_totals(Job(spark, data_dir, "invoice_totals").tables.order_feed)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested order documents."""
    t = Job(spark, data_dir, "order_documents").tables
    return ops.order_documents(t.order_feed, t.shoppers)


def revenue_feed_fault(feed: DataFrame) -> str | None:
    """Why no revenue may be published from ``feed``: 'empty', or 'rejected' if too many rows lack a customer or an amount."""
    missing = F.count_if(F.col("customer_id").isNull() | F.col("total_amount").isNull())
    found = feed.agg(F.count("*").alias("rows"), missing.alias("incomplete")).first()
    if found.rows == 0:
        return "empty"
    return "rejected" if found.incomplete > MOST_INCOMPLETE * found.rows else None


def publish_category_revenue(job: Job, feed: DataFrame, period: str) -> str:
    """Publishes the revenue of each category in the feed rows of one ``period`` and returns 'published', or the
    ``revenue_feed_fault`` that prevents it.

    Readers find the table by its name, ``category_revenue`` (``Job.current``). They see it only once it is complete, and keep
    the one before if a run publishes nothing or breaks off."""
    fault = revenue_feed_fault(feed)
    if fault is None:
        job.publish(ops.category_revenue(feed).select(F.lit(period).alias("period"), "*"), "category_revenue")
    return fault or "published"


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the last visit before it and that visit's channel."""
    t = Job(spark, data_dir, "order_attribution").tables
    return attribution.order_attribution(t.order_feed, t.app_events)


def net_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes net revenue per day and channel."""
    job = Job(spark, data_dir, "net_revenue", out_dir)
    t = job.tables
    visits = attribution.order_attribution(t.order_feed, t.app_events)
    return job.publish(attribution.net_revenue(t.order_feed, t.products, visits), "net_revenue")


def bundle_affinity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes which products are bought together, and how strongly."""
    job = Job(spark, data_dir, "bundle_affinity", out_dir)
    return job.publish(attribution.bundle_affinity(job.tables.order_feed), "bundle_affinity")
