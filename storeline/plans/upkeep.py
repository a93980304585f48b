"""Table upkeep jobs: quality gate, schema contracts, model tests, validation with quarantine, the silver
order layer, bronze landing and the recurring order refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import logistics as lg
from storeline.operators import quality as q
from storeline.operators import sales
from storeline.plans.base import Job
from storeline.sources.files import land_bronze
from storeline.sources.tables import feed_schema, table_path
from storeline.sources.versions import next_version, read_newest_partitions

# Columns each incoming feed must carry.
REQUIRED_FEED_COLUMNS = {
    "order_feed": ["order_id", "customer_id", "order_date", "total_amount", "product_id", "payment_id"],
    "delivery_status": ["delivery_id", "order_id", "sla_due_date", "actual_delivery_date", "delivery_zone"],
    "support_interactions": ["interaction_id", "order_id", "csr_id", "interaction_ts", "resolution_minutes",
                             "resolution_status"],
    "stock_snapshots": ["area_id", "erp_quantity", "warehouse_quantity", "snapshot_ts"],
    "reminder_prefs": ["customer_id", "preferred_channel", "updated_at"],
    "product_affinity": ["customer_id", "product_id", "affinity_score"],
}
# Columns the order refresh cannot run without.
REFRESH_REQUIRED = ["order_id", "customer_id", "order_date", "total_amount"]
# Model assertions: not-null and unique key columns.
NOT_NULL_TESTS = [
    ("shoppers", "customer_id"), ("shoppers", "email"), ("products", "product_id"), ("products", "name"),
    ("products", "category"), ("reviews", "review_id"), ("reviews", "rating"), ("order_feed", "order_id"),
    ("order_feed", "customer_id"), ("delivery_status", "delivery_id"), ("delivery_status", "order_id"),
    ("support_interactions", "interaction_id"), ("support_interactions", "csr_id"), ("app_events", "event_id"),
    ("app_events", "event_type"),
]
UNIQUE_TESTS = [
    ("shoppers", "customer_id"), ("products", "product_id"), ("reviews", "review_id"),
    ("support_interactions", "interaction_id"), ("app_events", "event_id"),
]
# Accepted order and transaction statuses (exact case).
ORDER_STATUSES = ["Paid", "Pending", "Refunded"]
TRANSACTION_STATUSES = ["Completed", "Pending", "Refunded"]


def order_quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the gate report over the raw order lines and returns it (``require_order_quality`` also
    stops on failure)."""
    job = Job(spark, data_dir, "order_quality_gate", out_dir)
    return job.publish(q.order_quality_gate(job.tables.order_feed), "order_quality_report")


def require_order_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the gate report and stops the run with a ``QualityGateError`` if a check failed."""
    report = order_quality_gate(spark, data_dir, out_dir)
    q.enforce_gate(report)
    return report


def feed_schema_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks each feed's columns against its contract; unexpected columns are copied to a quarantine
    table of the feed."""
    job = Job(spark, data_dir, "feed_schema_check", out_dir)
    feeds = {name: getattr(job.tables, name) for name in REQUIRED_FEED_COLUMNS}
    declared = {name: [f.name for f in feed_schema(name).fields] for name in feeds}
    report = q.schema_contract(feeds, REQUIRED_FEED_COLUMNS, declared, spark)
    for row in report.collect():
        if row.unexpected:
            feeds[row.feed].select(*row.unexpected).write.mode("errorifexists").parquet(
                job.path(f"quarantine_{row.feed}_columns"))
    return report


def column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and unique assertions on key columns."""
    t = Job(spark, data_dir, "column_tests").tables
    tables = {name: getattr(t, name) for name in {tb for tb, _ in NOT_NULL_TESTS + UNIQUE_TESTS}}
    return q.column_tests(tables, NOT_NULL_TESTS, UNIQUE_TESTS)


def domain_and_reference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-value and foreign-key rules across the tables."""
    t = Job(spark, data_dir, "domain_and_reference_tests").tables
    feed, shoppers, products = t.order_feed, t.shoppers, t.products
    return q.rule_report([
        ("order_status_values", q.accepted_values_failures(feed, "order_level_payment_status", ORDER_STATUSES)),
        ("transaction_status_values",
         q.accepted_values_failures(feed, "transaction_payment_status", TRANSACTION_STATUSES)),
        ("order_customer_fk", q.reference_failures(feed, "customer_id", shoppers, "customer_id")),
        ("order_product_fk", q.reference_failures(feed, "product_id", products, "product_id")),
        ("delivery_order_fk", q.reference_failures(t.delivery_status, "order_id", feed, "order_id")),
        ("delivery_distributor_fk",
         q.reference_failures(t.delivery_status, "distributor_id", t.distributor_master, "distributor_id")),
        ("review_product_fk", q.reference_failures(t.reviews, "product_id", products, "product_id")),
        ("review_customer_fk", q.reference_failures(t.reviews, "customer_id", shoppers, "customer_id")),
    ])


def review_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates reviews: valid rows go to the clean table, rejects with reasons to quarantine."""
    job = Job(spark, data_dir, "review_quarantine", out_dir)
    checked = job.publish(q.review_validation(job.tables.reviews, job.tables.products), "reviews_checked")
    good, bad = q.split_valid(checked)
    good.drop("valid", "reasons").write.mode("errorifexists").parquet(job.path("reviews_clean"))
    bad.write.mode("errorifexists").parquet(job.path("reviews_quarantine"))
    return checked.select("review_id", "product_id", "rating", "valid", "reasons")


def shopper_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates customer records; rejects with reasons go to quarantine."""
    job = Job(spark, data_dir, "shopper_validation", out_dir)
    checked = job.publish(q.shopper_validation(job.tables.shoppers), "shoppers_checked")
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(job.path("shoppers_quarantine"))
    return checked.select("customer_id", "normalized_email", "valid", "reasons")


def silver_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, deduplicated order lines that pass the reference checks; failing lines are written to
    quarantine with the names of the rules they fail."""
    job = Job(spark, data_dir, "silver_order_lines", out_dir)
    t = job.tables
    checked = job.publish(q.order_line_checks(t.order_feed, t.shoppers, t.products), "order_lines_checked")
    checked.where(F.size("failed_rules") > 0).write.mode("errorifexists").parquet(job.path("order_lines_quarantine"))
    return job.publish(q.silver_lines(checked), "silver_order_lines")


def replay_order_months(spark: SparkSession, raw: DataFrame, shoppers: DataFrame, products: DataFrame,
                        out_dir: str) -> DataFrame:
    """Runs the silver checks over the raw order lines of one or more months and rebuilds these months in the order
    line and revenue tables under ``out_dir``; all other months keep their files. Returns the revenue table.

    A month's clean and quarantined lines are stored together, told apart by ``failed_rules``, so that they are
    replaced together even if all of them pass or fail. Lines count once their revenue is complete, too:
    ``order_month_lines`` reads them so."""
    lines, months = f"{out_dir}/order_lines", f"{out_dir}/month_revenue"
    checked = q.order_line_checks(raw, shoppers, products).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    version = next_version(spark, (lines, "v="), (months, "v="))
    checked.write.mode("errorifexists").partitionBy("order_month").parquet(f"{lines}/v={version}")
    stored = spark.read.schema(checked.schema).parquet(f"{lines}/v={version}")
    clean = F.size("failed_rules") == 0
    stored.groupBy("order_month").agg(
        F.count_if(clean).alias("silver_lines"), F.count_if(~clean).alias("quarantined_lines"),
        F.coalesce(F.sum(F.when(clean, F.col("price") * F.col("quantity"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    ).write.mode("errorifexists").partitionBy("order_month").parquet(f"{months}/v={version}")
    return read_newest_partitions(spark, months, "order_month").select(
        "order_month", "silver_lines", "quarantined_lines", "revenue")


def order_month_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order lines behind the revenue that ``replay_order_months`` keeps under ``out_dir``. Those of a run that broke off
    before its revenue was complete don't count."""
    return read_newest_partitions(spark, f"{out_dir}/order_lines", "order_month", f"{out_dir}/month_revenue")


def cart_event_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates cart and wishlist events; rejects with reasons go to quarantine."""
    job = Job(spark, data_dir, "cart_event_validation", out_dir)
    checked = job.publish(q.cart_event_validation(job.tables.app_events), "cart_events_checked")
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(job.path("cart_events_quarantine"))
    return checked.select("event_id", "event_type", "valid", "reasons")


def bronze_order_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands the raw order feed unchanged in the bronze table that all runs share (partitioned by order year
    and month, with the source file of each row) and returns its rows; landing a feed again replaces them."""
    job = Job(spark, data_dir, "bronze_order_landing", out_dir)
    bronze = land_bronze(table_path(data_dir, "order_feed"), spark, job.shared_path("bronze_order_feed"))
    columns = [f.name for f in feed_schema("order_feed").fields]
    return bronze.select(*columns, F.col("order_year").cast("int"), F.col("order_month").cast("int"))


def order_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recurring refresh: reads the wide order feed with its declared schema (rejecting it when a required
    column is missing), writes the raw lines, the product and payment tables split from it and the line
    fact, runs the quality gate and publishes the category KPIs only when the gate passes. Returns the
    KPIs either way."""
    job = Job(spark, data_dir, "order_refresh", out_dir)
    raw = spark.read.parquet(table_path(data_dir, "order_feed"))
    missing = [c for c in REFRESH_REQUIRED if c not in raw.columns]
    if missing:
        raise ValueError("order feed rejected, missing columns: " + ", ".join(missing))
    declared = feed_schema("order_feed")
    raw = raw.select(*[F.col(f.name).cast(f.dataType) if f.name in raw.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields])
    lines = job.publish(raw, "raw_order_lines")
    job.publish(sales.feed_products(lines), "feed_products")
    job.publish(sales.feed_payments(lines), "feed_payments")
    job.publish(sales.fact_order_items(lines, job.tables.shoppers), "fact_order_items")
    report = job.publish(q.order_quality_gate(lines), "order_quality_report")
    current = lg.current_deliveries(job.tables.delivery_status)
    kpis = sales.category_kpis(lines, current)
    if report.where(~F.col("gate_passed")).isEmpty():
        return job.publish(kpis, "category_kpis")
    return kpis

