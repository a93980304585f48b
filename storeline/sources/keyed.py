"""Tables stored in hash buckets of their key, so that a change rewrites only the buckets that it touches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.sources.versions import next_version, versions

BUCKETS = 32  # up to as many folders Spark lists without a job of its own; large tables need more
INDEX = "bucket long, version long, layout string"


class KeyedTable:
    """A table in ``folder`` whose rows are dealt to buckets by their ``keys``: to ``buckets`` of them by hash, or, for one
    ascending numeric key, by ranges of ``width`` ids, so that new ids don't touch old buckets.

    ``rows/v=N`` holds the buckets that change N wrote, and ``index/v=N`` names, for each bucket of the table, the
    change with its newest rows. A change counts once its index is complete: readers see all of it or nothing, and what
    a broken-off change left behind is never read. Buckets that a change doesn't touch keep their files.

    Rows without a key are dealt by the column ``otherwise`` if there is one, so that many of them don't share a
    bucket."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | T.StructType, keys: Sequence[str], buckets: int = BUCKETS,
                 otherwise: str | None = None, width: int | None = None):
        self.spark, self.folder, self.keys, self.otherwise = spark, folder.rstrip("/"), list(keys), otherwise
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.buckets, self.width = buckets, width
        self.layout = f"{','.join(self.keys)} " + (f"by {width}" if width else f"in {buckets}")

    def bucket(self, rows: DataFrame) -> Column:
        """The bucket of each row: the column ``bucket`` if there is one, else found from its key."""
        if "bucket" in rows.columns:
            return F.col("bucket").cast("long")
        if self.width:
            return F.call_function("div", F.coalesce(*self.keys, F.lit(0)), F.lit(self.width))
        code = F.xxhash64(*self.keys)
        if self.otherwise in rows.columns:
            code = F.when(F.coalesce(*self.keys).isNull(), F.xxhash64(self.otherwise)).otherwise(code)
        return F.pmod(code, F.lit(self.buckets)).cast("long")

    def places(self) -> list[tuple[str, str]]:
        """Where changes are numbered, for ``versions.next_version``."""
        return [(f"{self.folder}/{part}", "v=") for part in ("rows", "index")]

    def version(self, before: int | None = None) -> int | None:
        """The newest complete change, or the newest one numbered below ``before``."""
        found = [v for v in versions(self.spark, f"{self.folder}/index") if before is None or v < before]
        return found[-1] if found else None

    def index(self, before: int | None = None) -> dict[int, int]:
        newest = self.version(before)
        if newest is None:
            return {}
        rows = self.spark.read.schema(INDEX).parquet(f"{self.folder}/index/v={newest}").collect()
        if any(r.layout != self.layout for r in rows):
            raise ValueError(f"{self.folder} is dealt {rows[0].layout}, not {self.layout}")
        return {r.bucket: r.version for r in rows}

    def read(self, buckets: Iterable[int] | None = None, before: int | None = None, placed: bool = False) -> DataFrame:
        """The current rows, or those before a change; with ``buckets`` only theirs. ``placed`` adds the column
        ``bucket``, by which rows that lose their key stay where they are."""
        index = self.index(before)
        chosen = sorted(index) if buckets is None else sorted(set(buckets) & set(index))
        if chosen:
            rows = self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/rows/v={index[b]}/bucket={b}" for b in chosen])
        else:
            rows = self.spark.createDataFrame([], self.schema)
        if not placed:
            return rows
        place = F.regexp_extract("_metadata.file_path", r"/bucket=(-?\d+)/", 1).cast("long") if chosen else F.lit(0)
        return rows.select("*", place.alias("bucket"))

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``, at most all there are."""
        return sorted(r[0] for r in changes.select(self.bucket(changes)).distinct().collect())

    def replace(self, rows: DataFrame, touched: Iterable[int] | None = None, version: int | None = None,
                before: int | None = None) -> int:
        """Store ``rows`` as the whole content of the ``touched`` buckets, or of the table, and return the number of the
        change. Other buckets stay as they are (or were before change ``before``). Large buckets are written by several
        tasks."""
        if version is None:
            version = next_version(self.spark, *self.places())
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        target = f"{self.folder}/rows/v={version}"
        rows.select(*columns, self.bucket(rows).alias("bucket")).hint("rebalance", "bucket").write.mode("errorifexists").partitionBy(
            "bucket").parquet(target)
        written = set(versions(self.spark, target, "bucket=", complete=False))
        index = {}
        if touched is not None:
            touched = set(touched)
            if not written <= touched:
                raise ValueError(f"rows of untouched buckets: {sorted(written - touched)}")
            index = {b: v for b, v in self.index(before).items() if b not in touched}
        entries = [(b, v, self.layout) for b, v in (index | dict.fromkeys(written, version)).items()]
        self.spark.createDataFrame(entries, INDEX).coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/index/v={version}")
        return version

    def change(self, changes: DataFrame, apply: Callable[[DataFrame], DataFrame], version: int | None = None,
               before: int | None = None) -> int:
        """Replace the buckets that hold the keys of ``changes`` by what ``apply`` makes of their current rows."""
        touched = self.touched(changes)
        return self.replace(apply(self.read(touched, before)), touched, version, before)
