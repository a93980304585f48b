"""Corpus-wide facts about the n-grams of texts, such as how many documents hold each.

Texts are handled in slices of a few megabytes. A slice asks for each of its distinct n-grams once; questions
are grouped by n-gram, answered together and sent back to the slice, which meanwhile kept its own structure.
However frequent an n-gram is, no task gets more than one question about it from each slice.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from storeline.llm.words import slices
from storeline.session import new_run_dir

Arrays = list[np.ndarray]
Parts = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, pa.RecordBatch]]]
ROWS = "bucket int, slice long, body binary"
ROW_TYPE = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), ("body", pa.binary())])
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CODEC = pa.Codec("zstd", 1)


def pack(arrays: Arrays) -> bytes:
    """Arrays as compressed bytes; 64-bit codes are stored as differences, which are small in ascending codes."""
    parts = []
    for array in arrays:
        steps = np.diff(array, prepend=array.dtype.type(0)) if array.dtype == np.uint64 else array
        planes = np.ascontiguousarray(np.ascontiguousarray(steps).view(np.uint8).reshape(len(array), array.itemsize).T)
        parts.append((array.dtype.str, len(array), CODEC.compress(planes.tobytes(), asbytes=True) if len(array) else b""))
    return pickle.dumps(parts)


def unpack(body: bytes) -> Arrays:
    arrays = []
    for kind, n, packed in pickle.loads(body):
        dtype = np.dtype(kind)
        planes = CODEC.decompress(packed, n * dtype.itemsize, asbytes=True) if n else b""
        array = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, n).T).view(dtype).reshape(n)
        arrays.append(np.cumsum(array, dtype=np.uint64) if dtype == np.uint64 else array)
    return arrays


def concatenate(parts: list[Arrays]) -> Arrays:
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written as a table to the folder that all executors share, and read again. Shuffle files go as
    soon as the table is complete, since nothing reads them again."""
    spark = frame.sparkSession
    path = f"{new_run_dir(spark, job)}/table"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def bucket_count(spark: SparkSession) -> int:
    return max(8, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of a task's texts, with numbers that are the same whenever the same table is read."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            yield number, part
            number += 1


def held(docs: DataFrame, keep: Callable[[pa.RecordBatch], Arrays], parts: Parts = each_slice) -> DataFrame:
    """What ``keep`` returns for each slice, packed."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in parts(batches):
            yield pa.record_batch([pa.array([-1], pa.int32()), pa.array([number]), pa.array([pack(keep(part))])], ROW_TYPE)

    return docs.mapInArrow(hold, ROWS)


def look_up(
    docs: DataFrame,
    ask: Callable[[pa.RecordBatch], Arrays],
    answer: Callable[[list[Arrays]], list[Arrays]],
    keep: Callable[[pa.RecordBatch], Arrays],
    conclude: Callable[[int, Arrays, Arrays], pa.Table],
    schema: str,
    parts: Parts = each_slice,
) -> DataFrame:
    """For every slice of ``docs``, the table that ``conclude`` makes from what ``keep`` returned for the slice
    and the answers to its questions.

    ``ask`` returns distinct codes in ascending order and arrays of equal length that belong to them. ``answer``
    gets the questions of all slices about a range of codes and returns arrays for each slice; ``conclude`` gets
    these end to end, in the order of the codes. ``docs`` is read twice and must have the same rows in the same
    order each time, as stored tables have. ``parts`` finds the numbered slices in the rows of a task.
    """
    buckets = bucket_count(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in parts(batches):
            question = ask(part)
            bucket = ((question[0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cut = np.searchsorted(bucket, np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(cut)) if len(bucket) else np.zeros(1, np.int64)  # a slice always asks
            bodies = [pack([a[cut[b] : cut[b + 1]] for a in question]) for b in used]
            columns = pa.array(used, pa.int32()), pa.array([number] * len(used), pa.int64()), pa.array(bodies, pa.binary())
            yield pa.record_batch(list(columns), ROW_TYPE)

    def respond(table: pa.Table) -> pa.Table:
        replies = answer([unpack(body) for body in table.column("body").to_pylist()])
        bodies = pa.array([pack(r) for r in replies], pa.binary())
        return pa.table([table.column("bucket"), table.column("slice"), bodies], schema=ROW_TYPE)

    def collect(replies: pa.Table, kept: pa.Table) -> pa.Table:
        replies = replies.sort_by("bucket")
        answers = concatenate([unpack(body) for body in replies.column("body").to_pylist()])
        return conclude(kept.column("slice")[0].as_py(), unpack(kept.column("body")[0].as_py()), answers)

    replies = docs.mapInArrow(send, ROWS).groupBy("bucket").applyInArrow(respond, ROWS)
    kept = held(docs, keep, parts)
    return replies.groupBy("slice").cogroup(kept.groupBy("slice")).applyInArrow(collect, schema)
