"""Mixing the sources of a corpus to target weights by weighted fair queueing.

The documents of each source form a queue in a fixed random order. A document's virtual finish time is the
number of its source's words up to its end, divided by the source's target; serving all queues in the order
of these times keeps the mix at its weights throughout. All targets are reached at virtual time 1, where the
words handed out add up to the budget, and there the order is cut.

Running totals are taken in two steps, over buckets of the random order and inside each bucket, so that a
source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.frames import column, without

WORD = r"[^\x20\x09-\x0D]+"
ADDED = ["size", "source_size", "target", "taken", "virtual_finish"]
BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, passes: int) -> DataFrame:
    """Words that each source (``queue``, ``source_size``) gives to a mix of ``budget`` times all words.

    ``weights`` go to the sources in order, repeating. No source gives more than ``passes`` times its words;
    what it can't give is shared by weight among the others. Equivalently there is one level of words per
    weight: the highest that is left for any source after those with less to give per weight are used up.
    """
    in_order = Window.orderBy("queue")
    by_room = Window.orderBy("room", "queue").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    most = F.col("source_size") * float(passes)
    left = F.sum("source_size").over(whole) * budget - F.coalesce(F.sum("most").over(by_room), F.lit(0.0))
    weights_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", left / weights_left)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(whole)))
        .select("queue", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    passes: int = 2,
    seed: int = 17,
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``size`` (words of the text, null: 0),
    ``source_size`` (words of its source), ``target`` (words that the mix takes from the source), ``taken``
    (words that it takes from the document, repeats counted) and ``virtual_finish`` (of the first pass), by
    which to sort them; ``training_order`` does so for all passes.

    A document is used at most ``passes`` times; the one at which its source reaches the target is cut there.
    Sources go by code point, null last as a source of its own. Repeated rows are documents of their own;
    texts without words take no part. Columns of ``docs`` with one of these names are replaced. The order
    depends on ``doc_id`` and ``seed`` alone, so that reruns agree.
    """
    word_count = F.coalesce(F.regexp_count(column(text), F.lit(WORD)), F.lit(0)).cast("long")
    return mix_sized(without(docs, ADDED).withColumn("size", word_count), weights, budget, passes, seed)


def mix_sized(docs: DataFrame, weights: tuple[float, ...], budget: float, passes: int, seed: int) -> DataFrame:
    """``mix_sources`` for documents that have their ``size``."""
    names = docs.columns
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    queued = docs.withColumns(
        {
            "queue": F.coalesce(F.concat(F.lit("a"), F.col("source")), F.lit("b")),  # null after all others
            "place": key,
            "bucket": F.pmod(F.shiftright(key, 20), F.lit(BUCKETS)).cast("int"),
        }
    )
    buckets = queued.groupBy("queue", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("queue").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, passes)
    before = Window.partitionBy("queue").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
        .join(targets, "queue")
        .drop("bucket_size")
    )
    inside = Window.partitionBy("queue", "bucket").orderBy("place", "doc_id", "size")
    end = F.col("bucket_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (
        queued.join(starts, ["queue", "bucket"])
        .withColumn("end", end)
        .withColumn("taken", sum((_served(n) for n in range(passes)), F.lit(0)).cast("long"))
        .withColumn("virtual_finish", F.when(F.col("target") > 0, F.col("end") / F.col("target")))
        .select(*map(column, names), *ADDED[1:])
    )


def _served(turn: int) -> Column:
    """Words of a document that its source's target covers in one pass over the source."""
    start = F.col("end") - F.col("size") + turn * F.col("source_size")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))


def training_order(mixed: DataFrame) -> DataFrame:
    """The mix as it is read in training: a row for each pass over a document of ``mixed``, by virtual finish
    time, with ``pass`` (from 0) and ``taken`` for that pass. Documents of which nothing is taken are left out."""
    size = F.greatest("size", F.lit(1))
    turns = F.sequence(F.lit(0), F.ceil(F.col("taken") / size).cast("int") - 1)
    finish = F.col("virtual_finish") + F.col("pass") * F.col("source_size") / F.col("target")
    return (
        mixed.where("taken > 0")
        .withColumn("pass", F.explode(turns))
        .withColumn("virtual_finish", finish)
        .withColumn("taken", F.least("size", F.col("taken") - F.col("pass") * F.col("size")))
        .orderBy("virtual_finish", "doc_id")
    )
