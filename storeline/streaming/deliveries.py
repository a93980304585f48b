"""Current status of every delivery, kept from the delivery status stream.

The newest row per delivery (greatest status_timestamp, ties by greatest status text) is a streaming
aggregate whose state lives in the checkpointed state store, so late, out-of-order and repeated rows are
handled exactly once across restarts. Each micro-batch appends the deliveries it changed to a change log
(one folder per batch id, rewritten if the batch is replayed); the current-status table is the newest
logged row per delivery, in staged form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions import latest_row
from storeline.operators.logistics import DELIVERY_COLUMNS, staged_delivery_status
from storeline.sources.tables import feed_schema
from storeline.operators.dedupe import dedupe_latest
from storeline.streaming.common import batch_versions, exists, feed_stream, run_available


def _newest(df: DataFrame) -> DataFrame:
    rest = [c for c in DELIVERY_COLUMNS if c not in ("delivery_id", "status_timestamp", "delivery_status")]
    return df.groupBy("delivery_id").agg(
        latest_row([F.col("status_timestamp"), F.col("delivery_status")], rest).alias("_r"))


def current_delivery_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None, materialize: bool = True) -> DataFrame:
    """Processes all delivery status files available in ``source_dir`` and returns the current-status
    table. With ``materialize`` each batch also writes the whole current-status table as that batch's
    version (``current/batch_id=N``); without it the table is read from the change log on demand, which
    keeps per-batch work proportional to the batch when the number of deliveries is very large."""
    stream = feed_stream(spark, "delivery_status", source_dir, max_files_per_trigger)
    changes_dir = f"{out_dir}/changes"

    def commit(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites only the folders this job wrote for that same batch id.
        rows = batch.select("delivery_id", "_r.*")
        rows.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")
        if materialize:
            # The previous version plus this batch's changes: work grows with the state and the batch,
            # not with the number of batches so far.
            changed = _raw(spark.read.parquet(f"{changes_dir}/batch_id={batch_id}"))
            earlier = [v for v in batch_versions(spark, f"{out_dir}/current") if v < batch_id]
            if earlier:
                changed = spark.read.parquet(f"{out_dir}/current/batch_id={earlier[-1]}").unionByName(changed)
            dedupe_latest(changed, ["delivery_id"], ["status_timestamp", "delivery_status"]).write.mode(
                "overwrite").parquet(f"{out_dir}/current/batch_id={batch_id}")

    run_available(
        _newest(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit)
    )
    return current_status_table(spark, out_dir)


def current_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staged current-status table: the newest written version, else derived from the change log."""
    changes_dir = f"{out_dir}/changes"
    if not exists(spark, changes_dir):
        return staged_delivery_status(spark.createDataFrame([], feed_schema("delivery_status")))
    versions = batch_versions(spark, f"{out_dir}/current")
    if versions:
        return staged_delivery_status(spark.read.parquet(f"{out_dir}/current/batch_id={versions[-1]}"))
    return staged_delivery_status(_raw(spark.read.parquet(changes_dir).drop("batch_id")))


def _raw(logged: DataFrame) -> DataFrame:
    """Change-log rows back in the feed's column layout."""
    return logged.select(
        "delivery_id", F.col("_o0").alias("status_timestamp"), F.col("_o1").alias("delivery_status"),
        *[c for c in DELIVERY_COLUMNS if c not in ("delivery_id", "status_timestamp", "delivery_status")],
    ).select(*DELIVERY_COLUMNS)

