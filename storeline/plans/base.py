"""Plumbing shared by the jobs: table access and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storeline.session import new_run_dir, shared_root
from storeline.sources.sinks import write_table
from storeline.sources.tables import Tables
from storeline.sources.versions import folders, is_complete


def current_run(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest run folder under ``root`` that holds a complete ``table``. Runs that broke off while writing it, or
    that left the old table in place, are passed over."""
    runs = [name for name in folders(spark, root) if name.startswith("run-")]
    return next((f"{root}/{run}" for run in reversed(runs) if is_complete(spark, f"{root}/{run}/{table}")), None)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The published ``table`` that counts now, found by its name alone."""
    run = current_run(spark, root, table)
    if run is None:
        raise FileNotFoundError(f"no run under {root} has published {table}")
    return spark.read.parquet(f"{run}/{table}")


class Job:
    """One run of a job over the tables in ``data_dir``.

    Each run publishes into its own new folder under ``out_dir`` (or under the session's shared output
    root), named so that folders sort by start time. A table's current version is the newest complete one, which
    ``current`` finds: a run may leave a table out, or break off. A run never deletes or rewrites anything it did not
    write itself."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.name = name
        self._root = out_dir
        self._run_dir: str | None = None

    @property
    def root(self) -> str:
        """The folder of all runs of this job."""
        return (self._root or f"{shared_root(self.spark)}/{self.name}").rstrip("/")

    def current(self, table: str) -> DataFrame:
        """The version of ``table`` that readers of this job's tables get now."""
        return read_current(self.spark, self.root, table)

    @property
    def out_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, self.name, self._root)
        return self._run_dir

    def shared_path(self, table: str) -> str:
        """A place for ``table`` that all runs of this job share."""
        return f"{self.root}/{table}"

    def path(self, table: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{table}"

    def publish_measured(self, df: DataFrame, table: str, **measures: Column) -> tuple[DataFrame, dict[str, object]]:
        """``publish`` that also returns aggregates of the rows, gathered while they are written."""
        seen = Observation()
        published = self.publish(df.observe(seen, *[c.alias(name) for name, c in measures.items()]), table)
        return published, seen.get

    def publish(self, df: DataFrame, table: str, skip_empty: bool = False,
                partition_by: list[str] | None = None) -> DataFrame:
        """Writes this run's version of ``table`` and returns it as read back. With ``skip_empty`` an empty
        result writes nothing, so the previous run's version stays current; then ``df`` is returned."""
        if write_table(df, self.path(table), skip_empty=skip_empty, partition_by=partition_by):
            return self.spark.read.parquet(self.path(table))
        return df
