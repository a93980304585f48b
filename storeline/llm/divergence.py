"""How the sources of each language differ in their use of words.

Every frequent term of a language has a smoothed share of the terms of each source. Two sources are as far apart as
the sum of the differences of all shares; and the terms that set a source off from its language are those whose
share there exceeds the share in the whole language most. All shares are whole billionths, so that results are the
same in any order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.lookups import stored
from storeline.llm.term_counts import count_terms, term_column
from storeline.llm.words import alphabet, slices, split_words

# Terms consist of letters; A-Z are read as a-z.
LETTERS = alphabet(bytes(b for b in range(128) if not (65 <= b < 91 or 97 <= b < 123)), fold_case=True)
COUNTED = "lang string, source string, term string, occurrences long, texts long"
LEAST_TEXTS = 30
SMOOTHING = 5
PARTS = 1_000_000_000
TELLING_TERMS = 50


def occurrences(docs: DataFrame) -> DataFrame:
    """Terms of each slice of texts by language and source, counted. Every source of a slice has a row without a
    term, so that those whose texts have none are known as well."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                labels = pa.table([part.column("lang"), part.column("source")], ["lang", "source"])
                each = labels.group_by(["lang", "source"]).aggregate([])
                number = {pair: i for i, pair in enumerate(zip(*(each.column(c).to_pylist() for c in ("lang", "source"))))}
                group = np.array([number[p] for p in zip(*(c.to_pylist() for c in labels.columns))])
                words = split_words(part.column("text"), LETTERS)
                data = words.data.copy()
                data[(data >= 65) & (data < 91)] += 32
                found = count_terms(data, words.start, words.end, words.owner(), group)
                at = pa.array(np.append(found.group, np.arange(len(number))))
                none = np.zeros(len(number), np.int64)
                terms = pa.concat_arrays([term_column(data, found.start, found.end), pa.nulls(len(number), pa.string())])
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": each.column("lang").combine_chunks().take(at),
                        "source": each.column("source").combine_chunks().take(at),
                        "term": terms,
                        "occurrences": pa.array(np.append(found.occurrences, none)),
                        "texts": pa.array(np.append(found.texts, none)),
                    }
                )

    return docs.mapInArrow(count, COUNTED)


def share(count: Column, total: Column) -> Column:
    """1 + floor(PARTS * count / total), exact for totals up to 9e15: three digits to the base of 1000."""
    digits, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        rest = rest * F.lit(1000)
        digits = digits * F.lit(1000) + F.call_function("div", rest, total)
        rest = rest % total
    return digits + F.lit(1)


def pair_distances(shares: DataFrame) -> DataFrame:
    """Sums of the differences between any two of a language's sources over all rows of ``shares`` (lang, shares: one
    for each source, in a fixed order). A task holds one number for each pair, as the result does."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            code = lang.indices.to_numpy()
            rows = batch.column("shares")
            for i, name in enumerate(lang.dictionary.to_pylist()):
                values = rows.filter(pa.array(code == i)).flatten().to_numpy()
                values = values.reshape(int((code == i).sum()), -1)
                total = sums.setdefault(name, np.zeros((values.shape[1],) * 2, np.int64))
                for a in range(values.shape[1]):
                    total[a] += np.abs(values - values[:, a : a + 1]).sum(axis=0)
        for name, total in sums.items():
            for a, row in enumerate(total):
                n = len(row)
                columns = [pa.array([name] * n), pa.array([a] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(row)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])

    parts = shares.mapInArrow(add, "lang string, a int, b int, value long")
    return parts.where("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_texts: int = LEAST_TEXTS, telling_terms: int = TELLING_TERMS) -> DataFrame:
    """For each language and source of ``docs`` (text, lang, source): its distance to every other source of the
    language (``part`` is 'pair', ``item`` the other source), and up to ``telling_terms`` terms that it uses more
    than the whole language does ('term'), with ``value`` and ``rank`` from 1 by falling value.

    Terms are runs of letters, without case for A-Z; those in fewer than ``least_texts`` texts of a language don't
    count. Null texts, languages and sources are read as empty ones. Sources of a language without any frequent
    term have a distance of 0. Repeated rows count as often as they occur; other columns are ignored.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_source = occurrences(filled).groupBy("lang", "term", "source").agg(
        F.sum("occurrences").alias("n"), F.sum("texts").alias("texts"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "n")).alias("counts"))
    frequent = F.col("term").isNull() | (F.col("texts") >= least_texts)
    terms = stored(terms.where(frequent).select("lang", "term", "counts"), "source-terms")

    kept = terms.where("term is not null")
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    used = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("used"))
    sources = terms.where("term is null").select("lang", F.explode("counts.source").alias("source"))
    known = sources.join(used, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("used", F.lit(0)).alias("used")))).alias("sources"))
    known = known.join(vocabulary, "lang", "left").withColumn(
        "smoothing", SMOOTHING * F.coalesce("vocabulary", F.lit(0))).drop("vocabulary")

    # A language's sources stand in one order; a term's counts are laid out in it, absent ones as 0.
    n = F.col("n")
    own = F.transform("sources", lambda s: share(F.coalesce(n[s["source"]], F.lit(0)) + SMOOTHING, s["used"] + F.col("smoothing")))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda t, c: t + c["n"])
    all_used = F.aggregate("sources", F.lit(0).cast("long"), lambda t, s: t + s["used"])
    # A language has one row of sources but many terms, which copies of that row spread over all tasks.
    copies = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = known.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    kept = kept.withColumn("copy", F.pmod(F.xxhash64("term"), F.lit(copies)).cast("int"))
    shares = kept.withColumn("n", F.map_from_entries("counts")).join(spread, ["lang", "copy"]).select(
        "lang", "term", "n", "sources", own.alias("shares"), share(total + SMOOTHING, all_used + F.col("smoothing")).alias("whole"))

    found = pair_distances(shares.select("lang", "shares"))
    ends = known.select("lang", F.posexplode("sources").alias("a", "s")).select("lang", "a", F.col("s.source").alias("source"))
    pairs = ends.join(ends.select("lang", F.col("a").alias("b"), F.col("source").alias("item")), "lang").where("a <> b")
    pairs = pairs.join(found, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    both = F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("share"))
    used_here = F.filter(both, lambda s: (n[s["source"]] > 0) & (s["share"] > F.col("whole")))
    telling = shares.select("lang", "term", "whole", F.explode(used_here).alias("s")).select(
        "lang", "s.source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("s.share") - F.col("whole")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", place).unionByName(telling.withColumn("rank", place).where(F.col("rank") <= telling_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
