"""Trust jobs: daily signals and rollup, badges, per-customer scores and the transparency run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import logistics as lg
from storeline.operators import trust as ops
from storeline.operators.quality import row_hash_total
from storeline.plans.base import Job, current_run

log = logging.getLogger(__name__)


def support_with_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support interactions with the agent badges active at their time."""
    t = Job(spark, data_dir, "support_with_badge").tables
    return ops.support_with_badge(t.support_interactions, t.csr_badges).drop("customer_id")


def _daily(t) -> DataFrame:
    return ops.trust_daily_signals(
        t.order_feed, lg.current_deliveries(t.delivery_status),
        ops.support_with_badge(t.support_interactions, t.csr_badges),
    )


def trust_daily_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily delivery and support signals, written as the daily signal table."""
    job = Job(spark, data_dir, "trust_daily_signals", out_dir)
    return job.publish(_daily(job.tables), "trust_daily_signals")


def publish_trust_scores(job: Job, sums: DataFrame, applied: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Publishes the sums behind the daily signals, the late batches that are in them, the signal rollup and, last, the trust
    metrics, whose completeness makes the run count. Without any day the old metrics stay. Days that are as they were
    ``before`` keep their time of refresh."""
    sums = job.publish(sums, "trust_signal_sums")
    job.publish(applied, "applied_batches")
    rollup = ops.trust_rollup(ops.signals_of_sums(sums))
    if before is not None:
        rollup = ops.keep_refresh_times(before, rollup).select(rollup.columns)
    rollup = job.publish(rollup, "trust_signal_rollups")
    return job.publish(rollup, "mart_trust_scores", skip_empty=True)


def refresh_trust_scores(job: Job, feed: DataFrame, deliveries: DataFrame, support: DataFrame, badges: DataFrame) -> DataFrame:
    """Publishes trust metrics over whole feeds."""
    sums = ops.signal_sums(feed, lg.current_deliveries(deliveries), ops.support_with_badge(support, badges))
    return publish_trust_scores(job, sums, job.spark.createDataFrame([], "batch string"))


def trust_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily rollup with rolling means, flags and the composite trust score. Writes the signal rollup and
    replaces the published trust metrics; an empty result leaves the published table in place."""
    job = Job(spark, data_dir, "trust_refresh", out_dir)
    t = job.tables
    return refresh_trust_scores(job, t.order_feed, t.delivery_status, t.support_interactions, t.csr_badges)


def correct_trust_scores(job: Job, feed: DataFrame, deliveries: DataFrame, badges: DataFrame, late_deliveries: DataFrame,
                         late_support: DataFrame) -> DataFrame:
    """Corrects the published trust metrics by rows that arrive late and returns the table.

    ``deliveries`` are the delivery status rows known before. The signals of the days concerned change by what the late
    rows add or move; nothing else of the feeds is computed again. A batch that was applied before changes nothing: its
    contents are remembered as a count and a hash total."""
    run = current_run(job.spark, job.root, "mart_trust_scores")
    if run is None:
        raise FileNotFoundError(f"no trust metrics are published under {job.root}")
    totals = [row_hash_total(rows).first() for rows in (late_deliveries, late_support)]
    batch = "-".join(f"{t.rows}:{t.hash}" for t in totals)
    applied = job.spark.read.parquet(f"{run}/applied_batches")
    if not applied.where(F.col("batch") == batch).isEmpty():
        return job.current("mart_trust_scores")
    sums = ops.add_signal_sums(
        job.spark.read.parquet(f"{run}/trust_signal_sums"), ops.late_delivery_sums(feed, deliveries, late_deliveries),
        ops.support_signal_sums(ops.support_with_badge(late_support, badges)))
    applied = applied.unionByName(job.spark.createDataFrame([(batch,)], "batch string"))
    return publish_trust_scores(job, sums, applied, job.spark.read.parquet(f"{run}/mart_trust_scores"))


def trust_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public badge for each day's trust score."""
    t = Job(spark, data_dir, "trust_badges").tables
    return ops.trust_badges(ops.trust_rollup(_daily(t)))


def latest_trust_metrics(spark: SparkSession, data_dir: str, n: object = 30) -> DataFrame:
    """The newest ``n`` days of trust metrics."""
    t = Job(spark, data_dir, "latest_trust_metrics").tables
    return ops.latest_trust_metrics(ops.trust_rollup(_daily(t)), n)


def _customer_scores(t) -> DataFrame:
    return ops.customer_trust_scores(
        t.order_feed, lg.current_deliveries(t.delivery_status), t.support_interactions,
        ops.support_with_badge(t.support_interactions, t.csr_badges),
    )


def customer_trust_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-customer daily trust scores, written as the customer trust score table."""
    job = Job(spark, data_dir, "customer_trust_scores", out_dir)
    return job.publish(_customer_scores(job.tables), "customer_trust_scores")


def customer_trust_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer daily on-time share and support score with the SLA action."""
    t = Job(spark, data_dir, "customer_trust_mart").tables
    return ops.customer_trust_mart(t.order_feed, lg.current_deliveries(t.delivery_status), t.support_interactions)


def trust_transparency_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and writes the customer trust scores and the logistics snapshot, then reports their sizes and
    the latest score date in one row (also logged)."""
    job = Job(spark, data_dir, "trust_transparency_daily", out_dir)
    t = job.tables
    _, scores = job.publish_measured(
        _customer_scores(t), "customer_trust_scores", rows=F.count(F.lit(1)), latest=F.max("score_date"))
    _, snapshot = job.publish_measured(
        lg.logistics_snapshot(lg.current_deliveries(t.delivery_status), t.stock_snapshots, t.distributor_master),
        "logistics_snapshot", rows=F.count(F.lit(1)))
    row = scores["rows"], snapshot["rows"], scores["latest"]
    log.info("trust rows=%s logistics rows=%s latest score date=%s", *row)
    return spark.createDataFrame([row], "trust_rows bigint, logistics_rows bigint, latest_score_date date")
