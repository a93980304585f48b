"""Loads feeds that arrive as CSV files into typed raw tables and profiles what was loaded."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.plans.base import Job
from storeline.sources.files import csv_ingest, dated_csv_ingest
from storeline.sources.tables import feed_schema
from storeline.sources.versions import next_version, versions

log = logging.getLogger(__name__)

CARRIER_SCHEMA = (
    "delivery_id string, order_id bigint, delivery_status string, status_timestamp timestamp, shipped_at timestamp, "
    "sla_due_date date, actual_delivery_date date"
)


class DatedFeed(NamedTuple):
    """A CSV feed that writes dates and times its own way."""

    path: str
    formats: Mapping[str, str]  # of each date or time column, as in Spark's datetime patterns
    zone: str = "UTC"

NULL_TOKENS = ("", "None")


def field_text(name: str, kind: T.DataType) -> Column:
    """A value as the feeds' CSV files write it."""
    if isinstance(kind, T.TimestampNTZType):
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(name).cast("string")


def column_profile(feed: str, table: DataFrame) -> DataFrame:
    """Rows, filled values, characters, least and greatest value of every column, from one pass."""
    fields = table.schema.fields
    totals = [F.count("*").alias("rows")]
    for i, field in enumerate(fields):
        length = F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)) if field.dataType == T.StringType() else F.lit(None)
        totals += [
            F.count(field.name).alias(f"filled{i}"), length.cast("bigint").alias(f"characters{i}"),
            F.min(field.name).alias(f"least{i}"), F.max(field.name).alias(f"greatest{i}"),
        ]
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"filled{i}").alias("filled"),
            F.col(f"characters{i}").alias("characters"), field_text(f"least{i}", f.dataType).alias("least"),
            field_text(f"greatest{i}", f.dataType).alias("greatest"),
        )
        for i, f in enumerate(fields)
    ]
    return table.agg(*totals).select(F.lit(feed).alias("feed"), F.explode(F.array(*columns)).alias("c")).select("feed", "c.*")


def load_csv_feeds(spark: SparkSession, csv_dir: str, raw_dir: str, feeds: list[str]) -> DataFrame:
    """Replaces the raw table of every feed by its CSV files ``<csv_dir>/<feed>`` and returns the column profiles of
    the feeds loaded. A feed that is missing or can't be parsed keeps its old table; the others are loaded all
    the same. Tables are numbered versions under ``<raw_dir>/<feed>``, of which the newest complete one counts."""
    profiles = []
    for feed in feeds:
        version = next_version(spark, (f"{raw_dir}/{feed}", "v="))
        try:
            table = csv_ingest(spark, f"{csv_dir}/{feed}", feed_schema(feed), NULL_TOKENS)
            table.write.mode("errorifexists").parquet(f"{raw_dir}/{feed}/v={version}")
        except (PySparkException, Py4JError) as error:
            log.warning("feed %s is not loaded: %s", feed, str(error).splitlines()[0])
            continue
        profiles.append(column_profile(feed, current_feed(spark, raw_dir, feed)))
    if not profiles:
        raise FileNotFoundError(f"none of the feeds could be loaded from {csv_dir}")
    return reduce(DataFrame.unionByName, profiles)


def current_feed(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """The newest complete raw table of ``feed``."""
    return spark.read.parquet(f"{raw_dir}/{feed}/v={versions(spark, f'{raw_dir}/{feed}')[-1]}")


def load_carrier_feeds(job: Job, feeds: Mapping[str, DatedFeed]) -> DataFrame:
    """Publishes the deliveries of all carriers as one table, with times in UTC and the number of dates in each row that
    couldn't be read. ``unreadable_dates`` beside it counts these by feed and column."""
    parts = [
        dated_csv_ingest(job.spark, feed.path, CARRIER_SCHEMA, feed.formats, feed.zone).withColumn("feed", F.lit(name))
        for name, feed in feeds.items()
    ]
    loaded = job.publish(reduce(DataFrame.unionByName, parts), "carrier_deliveries")
    report = loaded.select("feed", F.explode("unreadable").alias("column_name")).groupBy("feed", "column_name").count()
    job.publish(report.withColumnRenamed("count", "rows"), "unreadable_dates")
    for row in job.current("unreadable_dates").collect():  # a row per feed and column at most
        log.warning("feed %s has %d unreadable values in %s", row.feed, row.rows, row.column_name)
    return loaded.withColumn("unreadable_dates", F.size("unreadable")).drop("feed", "unreadable")
