"""Staging jobs: typed copies of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.operators.staging import STAGING_SPECS, typed_staging
from storeline.plans.base import Job

# Raw table each staged model reads.
STAGING_SOURCES = {"support_interactions": "support_interactions", "shoppers": "shoppers",
                   "csr_badges": "csr_badges", "distributor_master": "distributor_master",
                   "stock_snapshots": "stock_snapshots", "order_items": "order_feed"}


def stage_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Writes every staged model as a table; returns them as read back."""
    job = Job(spark, data_dir, "stage_feeds", out_dir)
    return {name: job.publish(typed_staging(getattr(job.tables, STAGING_SOURCES[name]), STAGING_SPECS[name]),
                              f"stg_{name}")
            for name in STAGING_SPECS}


def staged_distributor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor master with blank parents as NULL and a missing current flag as false."""
    t = Job(spark, data_dir, "staged_distributor_master").tables
    return typed_staging(t.distributor_master, STAGING_SPECS["distributor_master"])


def staged_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockist inventory lines with blank distributors as NULL."""
    t = Job(spark, data_dir, "staged_stock_snapshots").tables
    return typed_staging(t.stock_snapshots, STAGING_SPECS["stock_snapshots"])
