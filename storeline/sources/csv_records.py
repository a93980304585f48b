"""Records of CSV files of any size, read by many tasks at once.

Spark can cut a file between lines, but a quoted field may hold line breaks. A line starts a record if the quotes before it
in the file are even in number. So the quotes of each part of a file are counted first; then every part knows whether it
begins inside a field, and finds its own records. Only those that reach from one part into the next are put together
afterwards: at most two pieces for each part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file string, part long, place int, header boolean, record string"
# Where in its part a piece lies: a whole record, the end of one that began before, or the start of one that goes on.
WHOLE, END, START = 0, 1, 2


def never_split(spark: SparkSession) -> int:
    """The size in bytes up to which Spark reads a file in one part."""
    settings = [spark.conf.get(f"spark.sql.files.{name}") for name in ("maxPartitionBytes", "openCostInBytes")]
    return min(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(s) for s in settings)


def text_parts(spark: SparkSession, path: str, larger_than: int = -1) -> DataFrame:
    """The lines of the files at ``path`` with their file and the place where their part of it begins; only those of files
    ``larger_than`` some bytes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where(F.col("_metadata.file_size") > larger_than).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"))


class Part:
    """Finds the records of one part of a file in its lines, which come in several arrays."""

    def __init__(self, key: tuple[str, int], inside: bool):
        self.key, self.odd = key, inside
        self.open: list[str] = []  # lines of the record that hasn't ended yet
        self.place = END if inside else WHOLE
        self.header = key[1] == 0

    def piece(self, place: int) -> tuple[pa.Array, int]:
        record, self.open = "\n".join(self.open), []
        return pa.array([record], pa.string()), place

    def add(self, lines: pa.StringArray) -> Iterator[tuple[pa.Array, int]]:
        """Records, and the end of one that began in an earlier part."""
        quotes = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + self.odd) % 2 == 1  # after each line
        starts = np.append(not self.odd, ~quotes[:-1])
        self.odd = bool(quotes[-1])
        head = np.flatnonzero(starts)
        rest = int(head[0]) if len(head) else len(lines)
        self.open += lines[:rest].to_pylist()
        if self.open and (len(head) or not self.odd):
            yield self.piece(self.place)
        if not len(head):
            return
        self.place = WHOLE
        size = np.diff(np.append(head, len(lines)))
        if self.odd:  # the last record goes on
            self.open = lines[int(head[-1]) :].to_pylist()
            head, size = head[:-1], size[:-1]
        a = 0
        for i in np.flatnonzero(size > 1).tolist():  # records of several lines, between those of one
            yield lines.take(pa.array(head[a:i])), WHOLE
            yield pa.array(["\n".join(lines[int(head[i]) : int(head[i] + size[i])].to_pylist())], pa.string()), WHOLE
            a = i + 1
        yield lines.take(pa.array(head[a:])), WHOLE

    def end(self) -> Iterator[tuple[pa.Array, int]]:
        if self.open:
            yield self.piece(START if self.place == WHOLE else END)

    def rows(self, pieces: Iterator[tuple[pa.Array, int]]) -> Iterator[pa.RecordBatch]:
        for records, place in pieces:
            n = len(records)
            if n:
                header = np.zeros(n, bool)
                header[0], self.header = self.header, False
                file, part = [self.key[0]] * n, [self.key[1]] * n
                columns = [pa.array(file), pa.array(part), pa.array([place] * n, pa.int32()), pa.array(header), records]
                yield pa.RecordBatch.from_arrays(columns, ["file", "part", "place", "header", "record"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (its text without the line end) and ``header`` (whether it is the first of its file) for every record of the
    CSV files at ``path``. Blank lines between records are left out."""
    lines = text_parts(spark, path)
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = text_parts(spark, path, never_split(spark)).groupBy("file", "part").agg(F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes"))
    counted = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    inside = {(r.file, r.part) for r in counted.where("inside").collect()}  # at most a row for each part

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            file, start = batch.column("file"), batch.column("part").to_numpy()
            names = file.dictionary_encode().indices.to_numpy()
            new = np.flatnonzero(np.append(True, (start[1:] != start[:-1]) | (names[1:] != names[:-1])))
            for a, b in zip(new.tolist(), [*new[1:].tolist(), len(start)]):
                key = file[a].as_py(), int(start[a])
                if part is None or key != part.key:
                    if part is not None:
                        yield from part.rows(part.end())
                    part = Part(key, key in inside)
                yield from part.rows(part.add(batch.column("value").slice(a, b - a)))
        if part is not None:
            yield from part.rows(part.end())

    pieces = lines.mapInArrow(cut, PIECES)
    # A record over several parts: the pieces from one start to the next, in the order of the file.
    order = Window.partitionBy("file").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, 0)
    chained = pieces.where(F.col("place") != WHOLE).withColumn("chain", F.count_if(F.col("place") == START).over(order))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "record"))), lambda p: p["record"]), "\n")
    joined = chained.groupBy("file", "chain").agg(F.bool_or("header").alias("header"), text.alias("record"))
    found = pieces.where(F.col("place") == WHOLE).select("header", "record").unionByName(joined.select("header", "record"))
    return found.select("header", F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")
