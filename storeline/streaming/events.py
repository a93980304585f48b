"""Append-only application event log from the event stream.

Rows without a type are rejected with a reason; accepted rows get defaults and are deduplicated by
event_id in the checkpointed state store (a redelivered event is dropped whatever its timestamps), then
appended through the exactly-once Parquet file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.streaming.common import feed_stream, run_available

EVENT_LOG_COLUMNS = ["event_id", "customer_id", "event_type", "source", "product_id", "quantity", "payload",
                     "created_at"]


def accepted_events(events: DataFrame) -> DataFrame:
    """Typed events with defaults: type and source trimmed and lower-cased (source 'frontend' when blank),
    payload '{}' when blank."""
    typed = events.where(F.col("event_type").isNotNull() & (F.trim("event_type") != ""))
    source = F.lower(F.trim("source"))
    return typed.select(
        "event_id", "customer_id", F.lower(F.trim("event_type")).alias("event_type"),
        F.when(F.col("source").isNull() | (source == ""), F.lit("frontend")).otherwise(source).alias("source"),
        "product_id", "quantity",
        F.when(F.col("payload").isNull() | (F.trim("payload") == ""), F.lit("{}")).otherwise(F.col("payload"))
        .alias("payload"),
        "created_at",
    )


def rejected_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").isNull() | (F.trim("event_type") == "")).withColumn(
        "reason", F.lit("missing_event_type"))


def event_log_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes all event files available in ``source_dir``; returns the appended event log. Every event id
    is remembered, so a copy is dropped however late it comes and a new event is kept however old it is."""
    stream = feed_stream(spark, "app_events", source_dir, max_files_per_trigger)
    log_dir, rejects_dir = f"{out_dir}/event_log", f"{out_dir}/event_rejects"
    run_available(
        accepted_events(stream).dropDuplicates(["event_id"]).writeStream.format("parquet")
        .option("path", log_dir).option("checkpointLocation", f"{checkpoint_dir}/accepted").outputMode("append")
    )
    run_available(
        rejected_events(stream).writeStream.format("parquet").option("path", rejects_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/rejected").outputMode("append")
    )
    return spark.read.parquet(log_dir).select(*EVENT_LOG_COLUMNS)
