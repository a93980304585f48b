"""Inventory jobs: current stock lines and the stock alert run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import inventory as ops
from storeline.plans.base import Job

log = logging.getLogger(__name__)

ALERT_AS_OF = "2025-12-31 21:00:00"
RISK_AS_OF = "2026-01-01 00:00:00"


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock lines flagged with the newest line per stockist and SKU."""
    return ops.latest_inventory(Job(spark, data_dir, "latest_inventory").tables.stock_snapshots)


def _alerts(t, as_of: str) -> DataFrame:
    return ops.stock_alerts(ops.current_stock_lines(t.stock_snapshots), as_of)


def stock_alert_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    as_of: str = ALERT_AS_OF) -> DataFrame:
    """Publishes the area alerts (replacing the table even when empty) and logs the critical-area digest."""
    job = Job(spark, data_dir, "stock_alert_run", out_dir)
    alerts = job.publish(_alerts(job.tables, as_of), "fact_stock_alerts", skip_empty=False)
    digest = ops.stock_alert_digest(alerts).first()
    if digest is not None:
        log.warning(digest.message)
    return alerts


def stock_alert_digest(spark: SparkSession, data_dir: str, as_of: str = ALERT_AS_OF) -> DataFrame:
    """The one-line critical-area message."""
    return ops.stock_alert_digest(_alerts(Job(spark, data_dir, "stock_alert_digest").tables, as_of))


def inventory_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = RISK_AS_OF) -> DataFrame:
    """Publishes the days of cover of each product at the demand of the last 30 days."""
    job = Job(spark, data_dir, "inventory_risk", out_dir)
    return job.publish(ops.inventory_risk(job.tables.stock_snapshots, job.tables.order_feed, as_of), "inventory_risk")
