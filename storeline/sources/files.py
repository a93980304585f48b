"""File feeds: typed CSV reads, primary-or-fallback ingest, changed-file detection and bronze landing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.sources.csv_records import csv_records
from storeline.sources.tables import FEED_SCHEMAS, feed_schema
from storeline.sources.versions import next_version, read_parts, replace_part, versions


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | str, null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """Header CSV files read with a declared schema (no inference), large ones by many tasks. A field that is exactly one of
    ``null_tokens`` is NULL whatever its type; other text stays as it is, line breaks and spaces included. A header that
    differs from the schema, or a value that doesn't fit its type, fails the read."""
    fields = (schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)).fields
    names = [f.name for f in fields]
    records = csv_records(spark, path)
    text = ", ".join(f"`{n}` string" for n in names)
    # A file may begin with a byte order mark.
    record = F.regexp_replace("record", "^\ufeff", "")
    parsed = records.select("header", F.from_csv(record, text, {"escape": '"', "mode": "FAILFAST", "maxCharsPerColumn": "-1"}).alias("r"))
    fits = F.array(*[F.col("r").getField(n) for n in names]) == F.array(*map(F.lit, names))
    wrong = F.raise_error(F.concat(F.lit(f"the columns of a file in {path} are not {names} but "), F.to_json("r"))).cast("boolean")
    parsed = parsed.where(F.when(~F.col("header"), F.lit(True)).when(fits, F.lit(False)).otherwise(wrong))
    known = lambda name: F.when(~F.coalesce(name, F.lit("")).isin(list(null_tokens)), name)
    return parsed.select(*[known(F.col("r").getField(f.name)).cast(f.dataType).alias(f.name) for f in fields])


def dated_csv_ingest(spark: SparkSession, path: str, schema: T.StructType | str, formats: Mapping[str, str], zone: str = "UTC",
                     null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """``csv_ingest`` for a feed that writes the dates and times in the columns of ``formats`` its own way.

    Local times of ``zone`` become instants: the earlier one if the clock shows a time twice, and an hour later if it skips
    it. A value that doesn't fit its format is NULL, and its column is named in the added array ``unreadable``."""
    fields = (schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)).fields
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in formats else f.dataType) for f in fields])
    rows = csv_ingest(spark, path, as_text, null_tokens)

    def read(field: T.StructField) -> Column:
        # The text is read as a time in UTC, whatever the zone of the session, and then moved.
        found = F.try_to_timestamp(F.concat(field.name, F.lit(" Z")), F.lit(formats[field.name] + " X"))
        if field.dataType == T.DateType():
            return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(found) / 86400).cast("int"))
        return F.to_utc_timestamp(found, zone)

    dates = {f.name: read(f) for f in fields if f.name in formats}
    unreadable = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in dates.items()]
    return rows.select(
        *[dates[f.name].alias(f.name) if f.name in dates else f.name for f in fields],
        F.array_compact(F.array(*unreadable)).cast("array<string>").alias("unreadable"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def fallback_ingest(spark: SparkSession, name: str, locations: list[str], raw_dir: str) -> DataFrame:
    """Reads feed ``name`` (Parquet ``<location>/<name>.parquet``) from the first location holding it and
    stores it as the next numbered version of the raw table under ``raw_dir``. Fails when no location
    holds the feed; an empty feed adds no version, so the previous raw table stays current. Returns the
    current raw table."""
    for location in locations:
        path = f"{location.rstrip('/')}/{name}.parquet"
        if _exists(spark, path):
            feed = spark.read.parquet(path)
            if not feed.isEmpty():
                version = next_version(spark, (raw_dir, "v="))
                feed.write.mode("errorifexists").parquet(f"{raw_dir}/v={version}")
            stored = versions(spark, raw_dir)
            return spark.read.parquet(f"{raw_dir}/v={stored[-1]}") if stored else feed
    raise FileNotFoundError(f"feed {name} found in none of {locations}")


def land_bronze(feed_path: str, spark: SparkSession, bronze_path: str, date_column: str = "order_date") -> DataFrame:
    """Lands a raw feed unchanged in a bronze table partitioned by calendar year and month of ``date_column``,
    with each row's source file, and returns the table.

    The table keeps numbered versions of every feed, told apart by ``feed_path``, and consists of the newest
    complete one of each: landing a feed again replaces all its earlier rows, also those of months that the new
    copy lacks, and a landing that breaks off changes nothing."""
    raw = spark.read.parquet(feed_path)
    landed = raw.select(
        "*",
        F.year(date_column).alias("order_year"),
        F.month(date_column).alias("order_month"),
        F.input_file_name().alias("source_file"),
    )
    part = f"feed={hashlib.md5(feed_path.rstrip('/').encode()).hexdigest()}"
    replace_part(landed, bronze_path, part, ("order_year", "order_month"))
    return read_parts(spark, bronze_path)


def feed_columns(name: str) -> list[str]:
    return [f.name for f in feed_schema(name).fields]


__all__ = ["csv_ingest", "dated_csv_ingest", "fallback_ingest", "land_bronze", "feed_columns", "FEED_SCHEMAS"]
