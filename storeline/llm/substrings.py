"""Removes passages that repeat an earlier one word for word, in the same document or another.

Every run of 20 words (a window) has an anchor, the ten-word group inside it with the smallest code. Consecutive
windows with the same anchor form a segment, so equal windows lie in segments with equal anchors. Segments
that repeat an earlier one as a whole go at once. Where segments share an anchor but not all of their words,
the first of each kind are gathered by anchor into shards, each shard gets a compressed full-text index, and
backward search finds the first place of each window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.fm_index import FullTextIndex
from storeline.llm.lookups import Arrays, bucket_count, look_up, pack, stored, unpack
from storeline.llm.words import PLAIN, Words, mix, powers, run_codes, split_words, text_bytes

LAST = np.iinfo(np.int64).max  # documents without an id come after all others
FINDINGS = "slice long, row int, doc_id long, start int, anchor long, body binary"
REPEATED, WHOLE_SLICE = -1, -2  # instead of the start of a segment


class Segments(NamedTuple):
    """Segments in reading order: first word and number of windows, anchor, code of all words, and the text."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray


def segments(words: Words, window: int) -> Segments:
    group = window // 2
    code = run_codes(words.code, group)
    n = len(words.code) - window + 1
    if n <= 0:
        return Segments(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64)))
    choices = window - group + 1
    lowest = code[:n].copy()
    for k in range(1, choices):
        np.minimum(lowest, code[k : k + n], out=lowest)
    place = np.zeros(n, np.int64)
    for k in range(choices - 1, -1, -1):
        place[code[k : k + n] == lowest] = k
    place += np.arange(n)
    owner = words.owner()
    whole = owner[:n] == owner[window - 1 :]
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | ~whole[:-1]
    head = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole) + 1
    last = ends + window - 1
    total = np.append(np.uint64(0), np.cumsum(words.code * powers(len(words.code)), dtype=np.uint64))
    content = mix((total[last] - total[head]) * powers(len(words.code) + 1, inverse=True)[head] + (last - head).astype(np.uint64))
    return Segments(head, ends - head, lowest[head], content, owner[head])


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """For each document with segments that repeat earlier ones, its repeated windows (packed starts and numbers); each
    first segment, with its words, whose anchor also stands in segments with other words; and the texts of each slice, so
    that later steps needn't find the same slices again."""

    def local(column: pa.Array, doc_id: np.ndarray):
        words = split_words(column, PLAIN)
        found = segments(words, window)
        start = found.start - words.first[found.text]
        order = np.lexsort((start, doc_id[found.text], found.content, found.anchor))
        anchor, content = found.anchor[order], found.content[order]
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        return words, found, start, order, new

    def ids(part: pa.RecordBatch) -> np.ndarray:
        return part.column("doc_id").fill_null(LAST).to_numpy()

    def ask(part: pa.RecordBatch) -> Arrays:
        doc_id = ids(part)
        _, found, start, order, new = local(part.column("text"), doc_id)
        first = order[new]
        return [found.anchor[first], found.content[first], doc_id[found.text[first]], start[first].astype(np.uint32)]

    def answer(questions: list[Arrays]) -> list[Arrays]:
        """1 for the first segment with its words, 2 more if others have its anchor."""
        anchor, content, doc_id, start = (np.concatenate(a) for a in zip(*questions))
        order = np.lexsort((start, doc_id, content, anchor))
        a, c, d, s = anchor[order], content[order], doc_id[order], start[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
        kind = np.cumsum(new) - 1
        head = np.flatnonzero(new)
        earliest = (d == d[head][kind]) & (s == s[head][kind])
        _, where, kinds = np.unique(a[head], return_inverse=True, return_counts=True)
        flags = np.empty(len(order), np.uint8)
        flags[order] = earliest + 2 * (kinds[where] > 1)[kind]
        ends = np.cumsum([len(q[0]) for q in questions])
        return [[flags[e - len(q[0]) : e]] for e, q in zip(ends, questions)]

    def keep(part: pa.RecordBatch) -> Arrays:
        data, bounds = text_bytes(part.column("text"))
        return [data, np.diff(bounds), ids(part)]

    def conclude(number: int, kept: Arrays, answers: Arrays) -> pa.Table:
        data, size, doc_id = kept
        words, found, start, order, new = local(text_column(data, size), doc_id)
        first = order[new]
        kind = np.cumsum(new) - 1
        flags = answers[0][kind]
        same = (doc_id[found.text[order]] == doc_id[found.text[first]][kind]) & (start[order] == start[first][kind])
        earliest = same & (flags & 1 > 0)
        repeated = np.sort(order[~earliest])
        rows, cut = np.unique(found.text[repeated], return_index=True)
        parts = np.split(repeated, cut[1:]) if len(rows) else []
        bodies = [pack([start[p].astype(np.uint32), found.windows[p].astype(np.uint32)]) for p in parts]
        shared = order[new & earliest & (flags & 2 > 0)]
        ends = (found.start + found.windows + window - 1)[shared].tolist()
        contents = [words.code[a:b].tobytes() for a, b in zip(found.start[shared].tolist(), ends)]
        text = found.text[shared]
        starts = np.concatenate([[WHOLE_SLICE], np.full(len(rows), REPEATED), start[shared]])
        return pa.table(
            {
                "slice": pa.array([number] * len(starts), pa.int64()),
                "row": pa.array(np.concatenate([[0], rows, text]), pa.int32()),
                "doc_id": pa.array(np.concatenate([[0], doc_id[rows], doc_id[text]]), pa.int64()),
                "start": pa.array(starts, pa.int32()),
                "anchor": pa.array(np.append(np.zeros(len(rows) + 1, np.uint64), found.anchor[shared]).view(np.int64)),
                "body": pa.array([pack(kept), *bodies, *contents], pa.binary()),
            }
        )

    return look_up(docs, ask, answer, keep, conclude, FINDINGS)


def text_column(data: np.ndarray, size: np.ndarray) -> pa.Array:
    """Texts from their bytes, end to end, and sizes."""
    bounds = pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int64).tobytes())
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, bounds, pa.py_buffer(data.tobytes())])


def search_shard(table: pa.Table, window: int) -> pa.Table:
    """Windows of the segments in ``table`` that an earlier segment holds too."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = [np.frombuffer(body, np.uint64) for body in table.column("body").to_pylist()]
    size = np.array([len(c) for c in codes])
    alphabet, symbol = np.unique(np.concatenate(codes), return_inverse=True)
    first = np.cumsum(size + 1) - size - 1
    text = np.insert(symbol.astype(np.uint32) + 1, np.cumsum(size), 0)  # 0 ends every segment
    index = FullTextIndex(text, len(alphabet) + 1)
    count = size - window + 1
    segment = np.repeat(np.arange(len(size)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = first[segment] + offset
    earliest = np.concatenate(
        [index.first_places(text[place[a : a + 65536, None] + np.arange(window)]) for a in range(0, len(place), 65536)]
    )
    doc_id, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    other = np.searchsorted(first, earliest, "right") - 1
    own = start[segment] + offset
    found = (doc_id[other] < doc_id[segment]) | (start[other] + earliest - first[other] < own) & (doc_id[other] == doc_id[segment])
    segment, own = segment[found], own[found]
    rows, cut = np.unique(segment, return_index=True)
    bodies = [pack([w.astype(np.uint32), np.ones(len(w), np.uint32)]) for w in np.split(own, cut[1:])] if len(rows) else []
    return pa.table([table.column("slice").take(rows), table.column("row").take(rows), pa.array(bodies, pa.binary())], ["slice", "row", "body"])


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of each document of ``docs`` (doc_id, text), without the
    words of any run of ``window`` words that also starts earlier: in a document with a smaller id, or further
    ahead in the same one. Words are compared as they are; the words left are joined by one space.

    What repeats is judged on the whole texts, not on what is left of them. Null texts have no words and become
    empty. Documents without an id count as the last. Rows that share an id are one document as to what is
    earlier, so that a repeated row is no repetition of itself.
    """
    if not 2 <= window <= FullTextIndex.DEPTH:
        raise ValueError("window must be from 2 to 32 words")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(find_repeats(docs, window), "repeats")
    shards = bucket_count(docs.sparkSession)
    shared = found.where("start >= 0").withColumn("shard", F.pmod("anchor", F.lit(shards)))
    inside = shared.groupBy("shard").applyInArrow(lambda t: search_shard(t, window), "slice long, row int, body binary")
    texts = found.where(F.col("start") == WHOLE_SLICE).select("slice", F.lit(-1).alias("row"), "body")
    repeats = found.where(F.col("start") == REPEATED).select("slice", "row", "body").unionByName(inside)

    def conclude(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")  # the texts come first
        places, bodies = rows.column("row").to_pylist()[1:], rows.column("body").to_pylist()
        data, size, doc_id = unpack(bodies[0])
        words = split_words(text_column(data, size), PLAIN)
        change = np.zeros(len(words.code) + 1, np.int64)
        for row, body in zip(places, bodies[1:]):
            start, windows = (a.astype(np.int64) for a in unpack(body))
            np.add.at(change, words.first[row] + start, 1)
            np.add.at(change, words.first[row] + start + windows + window - 1, -1)
        removed = np.cumsum(change[:-1]) > 0
        raw, n_words = words.data.tobytes(), np.diff(words.first)
        lost = np.append(0, np.cumsum(removed))[words.first]
        left = np.flatnonzero(~removed)
        cut = np.searchsorted(left, words.first)
        start, end = words.start[left].tolist(), words.end[left].tolist()
        texts = [
            b" ".join([raw[a:b] for a, b in zip(start[i:j], end[i:j])]).decode() for i, j in zip(cut[:-1], cut[1:])
        ]
        return pa.table(
            {
                "doc_id": pa.array(doc_id, pa.int64(), mask=doc_id == LAST),
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(np.diff(lost), pa.int64()),
            }
        )

    rows = texts.unionByName(repeats)
    return rows.groupBy("slice").applyInArrow(conclude, "doc_id long, text string, n_words long, n_removed long")
