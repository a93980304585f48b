"""Numbered versions of stored tables, one folder each. A version counts once Spark has marked it complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def versions(spark: SparkSession, folder: str, prefix: str = "v=", complete: bool = True) -> list[int]:
    """Numbers N of the folders ``<folder>/<prefix>N``, ascending; ``complete=False`` also lists what a crashed
    run left unfinished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(folder)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(top):
        return []
    found = [status.getPath() for status in files.listStatus(top)]
    return sorted(
        int(p.getName()[len(prefix):]) for p in found
        if p.getName().startswith(prefix) and (not complete or files.exists(path(p, "_SUCCESS")))
    )


def next_version(spark: SparkSession, *places: tuple[str, str]) -> int:
    """A number that no folder in any of the ``places`` (folder, prefix) has, unfinished ones included."""
    return max([-1, *(n for folder, prefix in places for n in versions(spark, folder, prefix, complete=False))]) + 1


def folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``, sorted."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(top) if s.isDirectory()) if files.exists(top) else []


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files in ``folder``, hidden ones (._) left out as Spark does, sorted."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in files.listStatus(top) if s.isFile()]
    return sorted(p.toString() for p in found if p.getName()[0] not in "._")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing the table in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def replace_part(rows: DataFrame, table: str, part: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new version of one part of a table and return its rows; ``read_parts`` then finds it in place of the
    earlier ones."""
    folder = f"{table}/{part}"
    version = next_version(rows.sparkSession, (folder, "v="))
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{folder}/v={version}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/v={version}")


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of every part of a table."""
    newest = [f"{table}/{part}/v={found[-1]}" for part in folders(spark, table) if (found := versions(spark, f"{table}/{part}"))]
    return reduce(DataFrame.unionByName, [spark.read.parquet(path) for path in newest])


def read_newest_partitions(spark: SparkSession, table: str, column: str, together_with: str | None = None) -> DataFrame:
    """A table whose versions each hold some partitions by ``column`` (text): every partition from the newest
    complete version that has it. With another table given, only versions that are complete there as well count."""
    known = versions(spark, table)
    if together_with:
        known = sorted(set(known) & set(versions(spark, together_with)))
    owner = {part: v for v in known for part in folders(spark, f"{table}/v={v}") if part.startswith(f"{column}=")}
    frames = []
    for version in sorted(set(owner.values())):
        base = f"{table}/v={version}"
        paths = [f"{base}/{part}" for part, v in owner.items() if v == version]
        stored = [f for f in spark.read.parquet(paths[0]).schema.fields if f.name != column]
        schema = StructType([*stored, StructField(column, StringType())])
        frames.append(spark.read.schema(schema).option("basePath", base).parquet(*paths))
    return reduce(DataFrame.unionByName, frames)
