"""Exact search for the vectors with the highest inner products, by a three-phase uniform threshold.

Vectors are cut into parts, so that a score is the sum of a partial score for each part. First every task lists
its best partial scores; the true scores of what is listed give a cutoff that the final results reach at
least. A vector whose partial scores all lie below an equal share of the cutoff can't reach it, so the second
phase collects only partial scores from that share up. The third computes the scores that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.lookups import stored

PARTS = 2
ROWS = 2048  # vectors scored at a time
QUERIES = 2048  # queries sent to all tasks at a time
EXACT = 2.0**53  # whole numbers that a double holds


def _every(part: int):
    return lambda _, i: i % PARTS == part


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``parts``: the components times ``scale``, rounded down, in ``PARTS`` arrays. Leaves out
    vectors that are null or empty or hold a null or non-finite component, and rows without an id."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    parts = F.array(*[F.filter("whole", _every(p)) for p in range(PARTS)])
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    return kept.select("vec_id", whole.alias("whole")).select("vec_id", parts.alias("parts"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, with zeros up to ``width`` where a vector has fewer."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, size = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()
    if len(size) and (size == size[0]).all():
        flat = flat.reshape(len(size), int(size[0]))[:, :width]
        return np.pad(flat, ((0, 0), (0, width - flat.shape[1])))
    out, start = np.zeros((len(size), width), np.int64), np.cumsum(size) - size
    for i, (a, n) in enumerate(zip(start.tolist(), size.tolist())):
        out[i, : min(n, width)] = flat[a : a + min(n, width)]
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; in doubles where these are exact, which is much faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < EXACT else a @ b.T


class Queries:
    """A block of query vectors."""

    def __init__(self, rows: list):
        self.vec_id = np.array([r.vec_id for r in rows], np.int64)
        widths = [max(len(r.parts[p]) for r in rows) for p in range(PARTS)]
        self.parts = [matrix(pa.array([r.parts[p] for r in rows], pa.list_(pa.int64())), w) for p, w in enumerate(widths)]

    def partial_scores(self, batches: Iterator[pa.RecordBatch]):
        """(part, ids, scores of all queries) for rows of (part, vec_id, piece)."""
        for batch in batches:
            part = batch.column("part").to_numpy()
            for p in range(PARTS):
                rows = batch.filter(pa.array(part == p))
                for a in range(0, rows.num_rows, ROWS):
                    some = rows.slice(a, ROWS)
                    pieces = matrix(some.column("piece"), self.parts[p].shape[1])
                    yield p, some.column("vec_id").to_numpy(), product(self.parts[p], pieces)


def best_listed(pieces: DataFrame, queries: Queries, k: int) -> DataFrame:
    """For each query and part, the ``k`` vectors with the best partial scores in each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = np.iinfo(np.int64).min
        best = {p: (np.full((len(queries.vec_id), k), lowest), np.zeros((len(queries.vec_id), k), np.int64)) for p in range(PARTS)}
        for p, ids, score in queries.partial_scores(batches):
            score[queries.vec_id[:, None] == ids] = lowest  # a query doesn't find itself
            score = np.concatenate([best[p][0], score], axis=1)
            ids = np.concatenate([best[p][1], np.broadcast_to(ids, (len(queries.vec_id), len(ids)))], axis=1)
            top = np.argpartition(score, -k, axis=1)[:, -k:]
            best[p] = np.take_along_axis(score, top, 1), np.take_along_axis(ids, top, 1)
        for score, ids in best.values():
            query, place = np.nonzero(score > lowest)
            yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int32()), "vec_id": ids[query, place]})

    return pieces.mapInArrow(search, "query int, vec_id long").distinct()


def high_entries(pieces: DataFrame, queries: Queries, cutoff: np.ndarray) -> DataFrame:
    """All partial scores that reach an equal share of their query's cutoff."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, score in queries.partial_scores(batches):
            query, place = np.nonzero((score >= (cutoff / PARTS)[:, None]) & (queries.vec_id[:, None] != ids))
            yield pa.RecordBatch.from_pydict(
                {"query": pa.array(query, pa.int32()), "vec_id": ids[place], "partial": score[query, place]}
            )

    return pieces.mapInArrow(search, "query int, vec_id long, partial long")


def true_scores(pairs: DataFrame, vectors: DataFrame, queries: Queries) -> DataFrame:
    """``query``, ``vec_id`` and the whole score of each pair."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, total = batch.column("query").to_numpy(), np.zeros(batch.num_rows, np.int64)
            lists = batch.column("parts")
            for p in range(PARTS):
                piece = pa.compute.list_element(lists, p)
                own = queries.parts[p]
                total += np.einsum("ij,ij->i", own[query], matrix(piece, own.shape[1]))
            yield pa.RecordBatch.from_pydict({"query": batch.column("query"), "vec_id": batch.column("vec_id"), "score": total})

    joined = pairs.select("query", "vec_id").join(vectors, "vec_id").select("query", "vec_id", "parts")
    return joined.mapInArrow(score, "query int, vec_id long, score long")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` (vec_id, embedding) with the highest inner product
    of the components times ``scale``, rounded down: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Ties go to the smaller vec_id. Rows with the query's own vec_id don't count; fewer others than ``k`` are
    all returned. Vectors that are null or empty or hold null or non-finite components take no part; a vector
    with fewer components counts as if it had zeros. Repeated rows count once. Queries are handled in blocks
    of 2,048.
    """
    copies = Window.partitionBy("parts").orderBy("vec_id")
    # Of equal vectors only the first k + 1 can be among the best k of any query.
    usable = whole_vectors(vectors, scale).distinct().withColumn("copy", F.row_number().over(copies))
    usable = stored(usable.where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    pieces = usable.select("vec_id", F.posexplode("parts").alias("part", "piece")).select("part", "vec_id", "piece")
    found, block = None, []
    for row in whole_vectors(queries, scale).distinct().toLocalIterator():
        block.append(row)
        if len(block) == QUERIES:
            found = _with(found, _search(pieces, usable, Queries(block), k))
            block = []
    if block or found is None:
        found = _with(found, _search(pieces, usable, Queries(block), k) if block else _nothing(usable))
    return found


def _with(found: DataFrame | None, more: DataFrame) -> DataFrame:
    return more if found is None else found.unionByName(more)


def _nothing(usable: DataFrame) -> DataFrame:
    columns = "vec_id as query_id", "cast(0 as int) as rank", "vec_id", "cast(0 as long) as score"
    return usable.where("false").selectExpr(*columns)


def _search(pieces: DataFrame, usable: DataFrame, queries: Queries, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = true_scores(best_listed(pieces, queries, k), usable, queries)
    ranked = listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    cutoff = np.full(len(queries.vec_id), -np.inf)
    for row in ranked.select("query", "score").collect():  # one number for each query of the block
        cutoff[row["query"]] = row.score
    limits = F.broadcast(  # a row for each query of the block
        usable.sparkSession.createDataFrame(
            [(i, int(q), float(c)) for i, (q, c) in enumerate(zip(queries.vec_id, cutoff))],
            "query int, query_id long, cutoff double",
        )
    )
    collected = (
        high_entries(pieces, queries, cutoff)
        .groupBy("query", "vec_id")
        .agg(F.sum("partial").alias("score"), F.count("*").alias("known"))
        .join(limits, "query")
        .where(F.col("score") + (PARTS - F.col("known")) * F.col("cutoff") / PARTS >= F.col("cutoff"))
    )
    open_ = true_scores(collected.where(F.col("known") < PARTS), usable, queries)
    complete = collected.where(F.col("known") == PARTS).select("query", "vec_id", "score").unionByName(open_)
    return (
        complete.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(limits, "query")
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
