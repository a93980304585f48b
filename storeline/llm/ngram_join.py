"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

An exact prefix-filtering join. N-grams are ordered from rare to frequent over the whole corpus; two sets can
only be similar enough if the rarest part of each, its prefix, holds a common n-gram. Documents whose prefix
has nothing in common with any other are done at once, which is true of most. The others are grouped by
chains of common prefix n-grams. Inside a group, pairs pass a length, a positional and a suffix filter, and
those left are verified once; pairs already known to be connected are skipped. Large groups are split into
pairs of blocks. Equal sets are taken together before all this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.components import connected_components
from storeline.llm.frames import add_text_columns
from storeline.llm.lookups import Arrays, look_up, stored
from storeline.llm.words import FOLDED, Words, run_codes, split_words

BLOCK = 1000
TRY_FIRST = 64
PROFILE = "doc_id long, n_ngrams long, same string, prefix array<long>, ngrams binary"


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text as (code, text), in ascending order. A text of fewer words has one, the
    whole sequence."""
    size, owner = np.diff(words.first), words.owner()
    left = words.first[1:][owner] - np.arange(len(owner))
    code = run_codes(words.code, n)
    full = left[: len(code)] >= n
    codes, texts = [code[full]], [owner[: len(code)][full]]
    for length in range(1, n):
        text = np.flatnonzero(size == length)
        if len(text):
            codes.append(run_codes(words.code, length)[words.first[text]])
            texts.append(text)
    code, text = np.concatenate(codes), np.concatenate(texts)
    order = np.lexsort((text, code))
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return code[new], text[new]


def _runs(code: np.ndarray) -> np.ndarray:
    """Where each new value begins."""
    return np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)


def profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size of each document's n-gram set and, for those with a common n-gram in their prefix, a key equal for
    equal sets, the common part of the prefix, and all n-grams that other documents have too, rarest first."""

    def ask(part: pa.RecordBatch) -> Arrays:
        code, _ = ngram_sets(split_words(part.column("text"), FOLDED), n)
        head = _runs(code)
        return [code[head], np.diff(np.append(head, len(code))).astype(np.uint32)]

    def answer(questions: list[Arrays]) -> list[Arrays]:
        code = np.concatenate([q[0] for q in questions])
        _, where = np.unique(code, return_inverse=True)
        total = np.bincount(where, np.concatenate([q[1] for q in questions])).astype(np.uint32)[where]
        ends = np.cumsum([len(q[0]) for q in questions])
        parts = [total[e - len(q[0]) : e] for e, q in zip(ends, questions)]
        return [[t, q[0][t > 1]] for t, q in zip(parts, questions)]

    def keep(part: pa.RecordBatch) -> Arrays:
        code, text = ngram_sets(split_words(part.column("text"), FOLDED), n)
        count = np.diff(np.append(_runs(code), len(code))).astype(np.uint32)
        whole = np.zeros(part.num_rows, np.uint64)  # tells texts apart that share an id
        np.add.at(whole, text, code)
        return [part.column("doc_id").to_numpy(), text.astype(np.uint32), count, whole.view(np.int64)]

    def conclude(_: int, kept: Arrays, answers: Arrays) -> pa.Table:
        doc_id, text, count, content = kept
        total, code = answers
        if len(total) != len(count):
            raise RuntimeError("the documents changed between two readings")
        frequency = np.repeat(total, count)
        size = np.bincount(text, minlength=len(doc_id))
        text, frequency = text[frequency > 1], frequency[frequency > 1]
        code = np.repeat(code, count[total > 1])
        order = np.lexsort((code, frequency, text))
        code, bounds = code[order], np.searchsorted(text[order], np.arange(len(doc_id) + 1))
        rows = []
        for i, whole in enumerate(size.tolist()):
            common = code[bounds[i] : bounds[i + 1]]
            alone = whole - len(common)
            prefix = common[: max(0, whole - -(-percent * whole // 100) + 1 - alone)]
            same = hashlib.blake2b(common.tobytes(), digest_size=16).hexdigest() if not alone else f"document {doc_id[i]} {content[i]}"
            found = whole and len(prefix)
            rows.append((same, prefix.view(np.int64), common.tobytes()) if found else (None, None, None))
        same, prefix, ngrams = zip(*rows)
        kinds = pa.string(), pa.list_(pa.int64()), pa.binary()
        columns = [pa.array(c, k) for c, k in zip((same, prefix, ngrams), kinds)]
        return pa.table([pa.array(doc_id), pa.array(size, pa.int64()), *columns], ["doc_id", "n_ngrams", "same", "prefix", "ngrams"])

    return look_up(docs, ask, answer, keep, conclude, PROFILE)


class Group:
    """Documents of one group of candidates, in ascending order of size."""

    def __init__(self, table: pa.Table, percent: int):
        table = table.sort_by([("n_ngrams", "ascending"), ("doc_id", "ascending")])
        self.percent = percent
        self.doc_id = table.column("doc_id").to_pylist()
        self.size = table.column("n_ngrams").to_numpy()
        self.block = table.column("block").to_numpy()
        self.across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        ngrams = [np.frombuffer(b, np.uint64) for b in table.column("ngrams").to_pylist()]
        self.ngrams = [np.sort(c) for c in ngrams]
        self.alone = self.size - np.array([len(c) for c in ngrams])
        bits = [np.uint64(1) << (c >> np.uint64(58)) for c in ngrams]
        self.parity = np.array([np.bitwise_xor.reduce(b) if len(b) else 0 for b in bits], np.uint64)
        self.label = np.arange(len(self.doc_id))  # equal for documents known to be connected
        self._index(table.column("prefix").combine_chunks())

    def _index(self, prefix: pa.ListArray) -> None:
        """For each prefix n-gram the documents that have it and its ranks there, in the documents' order."""
        length = prefix.value_lengths().to_numpy()
        self.bounds = np.append(0, np.cumsum(length))
        doc = np.repeat(np.arange(len(length)), length)
        _, ngram = np.unique(prefix.flatten().to_numpy(), return_inverse=True)
        order = np.lexsort((doc, ngram))
        self.doc, self.rank = doc[order], (np.arange(len(doc)) - self.bounds[doc])[order]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.arange(len(order))
        self.before = self.entry - np.searchsorted(ngram[order], ngram)  # earlier documents with the same n-gram

    def links(self) -> list[tuple[int, int]]:
        """Similar pairs that connect all documents which similar pairs connect."""
        return [(self.doc_id[i], self.doc_id[j]) for i in range(len(self.doc_id)) for j in self.similar(i)]

    def candidates(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Earlier documents that are not connected with ``i`` yet and pass all filters, those with most prefix
        n-grams in common first, and how many n-grams each must share with ``i``."""
        own = slice(self.bounds[i], self.bounds[i + 1])
        count = self.before[own]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.entry[own] - count, count)
        other, rank = self.doc[at], np.repeat(np.arange(len(count)), count)
        common = np.bincount(other, minlength=i)
        first = np.zeros(max(i, 1), np.int64)
        first[other[::-1]] = np.arange(len(other))[::-1]  # the rarest n-gram in common
        found = np.flatnonzero((common > 0) & (self.label[:i] != self.label[i]))
        both = self.size[i] + self.size[found]
        least = -(-self.percent * both // (100 + self.percent))
        mine = rank[first[found]] + self.alone[i]
        theirs = self.rank[at[first[found]]] + self.alone[found]
        fits = 100 * self.size[found] >= self.percent * self.size[i]
        fits &= np.minimum(self.size[i] - mine, self.size[found] - theirs) >= least
        apart = np.bitwise_count(self.parity[found] ^ self.parity[i]) + self.alone[found] + self.alone[i]
        fits &= apart <= both - 2 * least
        if self.across:
            fits &= self.block[found] != self.block[i]
        order = np.argsort(-common[found][fits], kind="stable")
        return found[fits][order], least[fits][order]

    def similar(self, i: int) -> Iterator[int]:
        """Earlier documents that are similar to ``i``, one for each component that ``i`` joins."""
        if not i:
            return
        other, least = self.candidates(i)
        step = TRY_FIRST
        while len(other):
            codes = [self.ngrams[j] for j in other[:step]]
            together = np.concatenate(codes)
            at = np.searchsorted(self.ngrams[i], together)
            hit = np.append(self.ngrams[i], np.uint64(0))[at] == together
            hit &= at < len(self.ngrams[i])
            shared = np.add.reduceat(hit, np.cumsum([0, *map(len, codes[:-1])]), dtype=np.int64)
            for j in other[:step][shared >= least[:step]].tolist():
                if self.label[j] != self.label[i]:
                    self.label[self.label == self.label[i]] = self.label[j]
                    yield j
            open_ = self.label[other[step:]] != self.label[i]
            other, least, step = other[step:][open_], least[step:][open_], BLOCK


def link_similar(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """For each document its ``doc_id``, ``n_ngrams`` (distinct runs of ``n`` words, without ASCII case) and
    ``component_id``: the smallest id among all that links lead to, where two documents link if their n-gram
    sets have a Jaccard similarity of ``percent`` or more.

    A text of fewer words counts as one n-gram; null texts and texts without words have none and link with
    nothing. Rows that share an id are one document as far as links go, and each gets its row. Documents
    without an id are counted but neither link nor get a component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(profiles(docs.where("doc_id is not null"), n, percent), "ngram-profiles")
    whole = F.struct("doc_id", "n_ngrams", "prefix", "ngrams")
    sets = found.where("same is not null").groupBy("same").agg(F.min_by(whole, "doc_id").alias("first"))
    sets = stored(sets.select("same", "first.*"), "ngram-sets")
    ngrams = sets.select("doc_id", F.explode("prefix").alias("ngram"))
    lowest = ngrams.groupBy("ngram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    chains = ngrams.join(lowest, "ngram").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    groups = stored(connected_components(chains), "ngram-groups")
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
        .join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "with"), "j": F.greatest("block", "with")})
        .select("root", "i", "j", "block", "doc_id", "n_ngrams", "prefix", "ngrams")
    )

    def verify(table: pa.Table) -> pa.Table:
        links = Group(table, percent).links()
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    links = members.groupBy("root", "i", "j").applyInArrow(verify, "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "first_id")
    linked = (
        found.select("doc_id", "n_ngrams", "same")
        .join(sets.select("same", F.col("doc_id").alias("first_id")), "same", "left")
        .join(roots, "first_id", "left")
        .select("doc_id", "n_ngrams", F.coalesce("root", "first_id", "doc_id").alias("component_id"))
    )
    return linked.unionByName(_without_id(docs, n))


def _without_id(docs: DataFrame, n: int) -> DataFrame:
    def prepare():
        def compute(column: pa.Array) -> list[pa.Array]:
            _, text = ngram_sets(split_words(column, FOLDED), n)
            return [pa.array(np.bincount(text, minlength=len(column)), pa.int64())]

        return compute

    counted = add_text_columns(docs.where("doc_id is null"), "n_ngrams long", prepare)
    return counted.select("doc_id", "n_ngrams", F.lit(None).cast("long").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group that ``link_similar`` finds, the one with the smallest id, and
    one of each group of equal rows' ids and texts. Documents without an id all stay."""
    linked = link_similar(docs, n, percent).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(linked, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))
