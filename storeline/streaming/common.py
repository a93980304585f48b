"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.sources.tables import feed_schema
from storeline.sources.versions import next_version, versions


# Spark's file source skips files dated a week before the newest one; copied backfills keep such dates.
ANY_AGE = "365000d"


def feed_stream(spark: SparkSession, name: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of feed ``name`` arriving in ``folder``, whatever their dates, read with the feed's declared
    schema."""
    reader = spark.readStream.schema(feed_schema(name)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query_builder, available_now: bool = True):
    """Starts a stream writer, processes everything available, and stops."""
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    q = writer.start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc
    return q


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed ``batch_id=N`` versions under ``folder``, ascending."""
    return versions(spark, folder, "batch_id=")


ATTEMPTS = 1000  # numbers kept for each batch


def batch_number(spark: SparkSession, batch_id: int, *places: tuple[str, str]) -> tuple[int, int]:
    """The first number that belongs to a batch, and one that no folder in ``places`` has yet. State numbered below the
    first one is that of earlier batches, whatever earlier attempts at this batch have left."""
    first = batch_id * ATTEMPTS
    return first, max(first, next_version(spark, *places))
