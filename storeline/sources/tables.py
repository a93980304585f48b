"""Raw feed tables: names, declared schemas and readers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMAS: dict[str, str] = {
    "order_feed": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(18,2), "
        "order_level_payment_status string, product_id bigint, product_name string, category string, "
        "price decimal(18,2), quantity int, payment_id bigint, payment_method string, "
        "transaction_payment_status string"
    ),
    "shoppers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, address string, "
        "role string, signup_date timestamp_ntz"
    ),
    "products": (
        "product_id bigint, name string, category string, price decimal(18,2), image_url string, "
        "created_at timestamp_ntz, csr struct<carbon_footprint_kg:decimal(10,2), supplier_certifications:string, "
        "last_verified:date, data_source:string, data_completeness:string>"
    ),
    "delivery_status": (
        "delivery_id string, order_id bigint, distributor_id string, stockist_id string, delivery_status string, "
        "status_timestamp timestamp_ntz, delivery_agent_id string, sla_due_date date, "
        "estimated_delivery_date date, actual_delivery_date date, delivery_zone string, shipped_at timestamp_ntz"
    ),
    "distributor_master": (
        "distributor_id string, distributor_name string, parent_distributor_id string, zone string, "
        "address_line1 string, address_line2 string, city string, state string, postal_code string, "
        "country string, effective_from date, effective_to date, is_current boolean"
    ),
    "support_interactions": (
        "interaction_id bigint, order_id bigint, customer_id bigint, csr_id bigint, interaction_ts timestamp_ntz, "
        "channel string, resolution_minutes int, resolution_status string, sentiment string, "
        "breach_flag boolean, notes string"
    ),
    "csr_badges": "csr_id bigint, badge_type string, awarded_at timestamp_ntz, expires_at timestamp_ntz",
    "stock_snapshots": (
        "snapshot_id string, stockist_id string, distributor_id string, area_id string, inventory_date date, "
        "snapshot_ts timestamp_ntz, sku_id string, sku_name string, on_hand_qty decimal(18,2), "
        "on_order_qty decimal(18,2), erp_quantity string, warehouse_quantity string, days_on_hand int"
    ),
    "app_events": (
        "event_id bigint, customer_id bigint, session_id string, event_type string, source string, "
        "product_id bigint, quantity int, coupon_code string, payload string, created_at timestamp_ntz"
    ),
    "reviews": (
        "review_id bigint, product_id bigint, customer_id bigint, rating int, comment string, "
        "created_at timestamp_ntz"
    ),
    "reminder_prefs": (
        "customer_id bigint, product_id bigint, preferred_channel string, frequency string, "
        "frequency_per_month int, reminder_window string, timezone string, quiet_hours_start string, "
        "quiet_hours_end string, bundle_preferences string, last_notified timestamp_ntz, "
        "next_scheduled timestamp_ntz, updated_at timestamp_ntz"
    ),
    "product_affinity": (
        "customer_id bigint, product_id bigint, add_on_name string, affinity_score double, "
        "primary_category string, segment string"
    ),
}


def feed_schema(name: str) -> T.StructType:
    return T.DataType.fromDDL(FEED_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table that may not have arrived yet: if its path is missing, no rows with the declared schema. Any other fault is
    raised."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], feed_schema(name))


def parts_of(rows: DataFrame, size: int = 250_000) -> int:
    """How many parts of about ``size`` rows a stored table fills (at least one per core), so that what a task holds in
    memory doesn't grow with the table. Counts from the files' footers, without reading the rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // size))


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
