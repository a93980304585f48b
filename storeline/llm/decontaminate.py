"""Benchmark decontamination: verbatim passages of test items in training documents, by suffix arrays.

Every slice of the training documents gets a suffix array over its words. Each suffix of a test item is
looked up in it by binary search, which finds all places where the item's words stand in a document. Runs of
such places are joined to the longest verbatim matches. Documents are never shuffled; test items travel to
the tasks in blocks of bounded size.

Words are runs of letters and digits (any byte beyond ASCII counts as a letter), compared without ASCII case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import add_text_columns, column
from storeline.llm.words import Words, alphabet, split_words

ALPHANUMERIC = alphabet(
    bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)), fold_case=True
)
MATCH = "item_id string, item_start int, doc_start int, n_words int"
MATCH_TYPE = pa.list_(
    pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("n_words", pa.int32())])
)


class Items(NamedTuple):
    """Windows of test items: ``words[w]`` are a window's word codes, padded; ``item`` is its item's row."""

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    start: np.ndarray
    ids: list[str | None]


def item_windows(ids: list[str | None], texts: pa.Array, window: int) -> Items:
    """Every run of ``window`` words of each text; a shorter text, but for an empty one, is one window."""
    words = split_words(texts, ALPHANUMERIC)
    size = np.diff(words.first)
    count = np.where(size == 0, 0, np.maximum(size - window, 0) + 1)
    item = np.repeat(np.arange(len(size)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    padded = np.append(words.code, np.zeros(window, np.uint64))
    at = words.first[item] + start
    return Items(padded[at[:, None] + np.arange(window)], np.minimum(size[item], window), item, start, ids)


class SuffixArray:
    """Suffixes of a word sequence in the order of their words' 16-bit codes, sorted twelve words deep."""

    STEP = 4

    def __init__(self, code: np.ndarray):
        self.size = len(code)
        short = np.append(code >> np.uint64(48), np.zeros(4 * self.STEP, np.uint64))
        self.packed = self.pack([short[k : len(short) - self.STEP + 1 + k] for k in range(self.STEP)])
        order = np.argsort(self.packed[: self.size])
        key = self.packed[order]
        same = key[1:] == key[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if len(tied):  # equal in their first four words: order by the eight after them
            group, suffix = np.cumsum(np.append(True, ~same))[tied], order[tied]
            deeper = (self.packed[suffix + 2 * self.STEP], self.packed[suffix + self.STEP], group)
            order[tied] = suffix[np.lexsort(deeper)]
        self.order, self.first = order, key

    @staticmethod
    def pack(columns: list[np.ndarray]) -> np.ndarray:
        a, b, c, d = columns
        return a << np.uint64(48) | b << np.uint64(32) | c << np.uint64(16) | d

    def find(self, words: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern (row of ``words``, ``length`` words of it count) the range of ``order`` whose
        suffixes begin with it, as far as 16-bit codes and twelve words tell."""
        short = np.zeros((len(words), 3 * self.STEP), np.uint64)
        short[:, : min(words.shape[1], 12)] = words[:, :12] >> np.uint64(48)
        used = np.arange(3 * self.STEP) < length[:, None]
        low, high = np.where(used, short, 0), np.where(used, short, np.uint64(0xFFFF))
        a = np.searchsorted(self.first, self.pack(list(low[:, : self.STEP].T)), "left")
        b = np.searchsorted(self.first, self.pack(list(high[:, : self.STEP].T)), "right")
        for depth in (self.STEP, 2 * self.STEP):
            live = np.flatnonzero((length > depth) & (a < b))
            if len(live):
                columns = slice(depth, depth + self.STEP)
                bounds = a[live], b[live]
                a[live] = self._bisect(*bounds, self.pack(list(low[live, columns].T)), depth, False)
                b[live] = self._bisect(*bounds, self.pack(list(high[live, columns].T)), depth, True)
        return a, b

    def _bisect(self, low: np.ndarray, high: np.ndarray, key: np.ndarray, depth: int, right: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, self.size - 1)
            value = self.packed[self.order[middle] + depth]
            before = value <= key if right else value < key
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low


def occurrences(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """All (window, word position) pairs where a window of ``items`` stands inside one of the texts."""
    if len(words.code) == 0 or len(items.length) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffixes = SuffixArray(words.code)
    a, b = suffixes.find(items.words, items.length)
    window = np.repeat(np.arange(len(a)), b - a)
    rank = np.arange(len(window)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[window]
    place = suffixes.order[rank]
    text_end = words.first[np.searchsorted(words.first, place, "right")]
    inside = place + items.length[window] <= text_end
    window, place = window[inside], place[inside]
    padded = np.append(words.code, np.zeros(items.words.shape[1], np.uint64))
    equal = np.ones(len(window), bool)
    for k in range(items.words.shape[1]):  # compare whole codes, word by word
        equal &= (padded[place + k] == items.words[window, k]) | (k >= items.length[window])
    return window[equal], place[equal]


def longest_matches(words: Words, items: Items) -> pa.Array:
    """Per text, the maximal verbatim matches with test items, in reading order."""
    window, place = occurrences(words, items)
    item, start = items.item[window], items.start[window]
    text = np.searchsorted(words.first, place, "right") - 1
    order = np.lexsort((place, place - start, item))  # runs along which item and document advance together
    item, start, place, text, length = item[order], start[order], place[order], text[order], items.length[window][order]
    new = np.ones(len(item), bool)
    new[1:] = (
        (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1) | (start[1:] != start[:-1] + 1)
    )
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(item)) - 1 if len(head) else head
    n_words = (place[last] - place[head] + length[last]) if len(head) else head
    final = np.lexsort((item[head], place[head]))
    head, n_words = head[final], n_words[final]
    struct = pa.StructArray.from_arrays(
        [
            pa.array([items.ids[i] for i in item[head].tolist()], pa.string()),
            pa.array(start[head], pa.int32()),
            pa.array(place[head] - words.first[text[head]], pa.int32()),
            pa.array(n_words, pa.int32()),
        ],
        fields=list(MATCH_TYPE.value_type),
    )
    offsets = np.searchsorted(text[head], np.arange(len(words.first)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct, type=MATCH_TYPE)


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """The test items in blocks of about ``block_bytes`` of text, read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def verbatim_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: each longest passage that a document shares with an item of
    ``benchmark`` (item_id, text), of ``window`` words or more, with its place in both, counted in words.

    An item of fewer words matches as a whole; items and documents without words match nothing. Null texts
    have no words, repeated documents each get their matches, and repeated items match once for each row.
    An empty benchmark leaves every document without matches. Benchmarks over ``block_bytes`` of text are
    searched for in several passes over the documents, one block after another.
    """
    if not 1 <= window <= 12:
        raise ValueError("window must be from 1 to 12 words")
    found = None
    for ids, texts in item_blocks(benchmark, block_bytes):
        name = "matches" if found is None else "more_matches"
        found = _search(docs if found is None else found, name, ids, texts, window)
        if name == "more_matches":
            found = found.withColumn("matches", F.concat("matches", "more_matches")).drop("more_matches")
    return found if found is not None else _search(docs, "matches", [], [], window)


def _search(docs: DataFrame, name: str, ids: list, texts: list, window: int) -> DataFrame:
    def prepare():
        items = item_windows(ids, pa.array(texts, pa.string()), window)

        def compute(column: pa.Array) -> list[pa.Array]:
            words = split_words(column, ALPHANUMERIC)
            return [pa.array(np.diff(words.first), pa.int64()), longest_matches(words, items)]

        return compute

    return add_text_columns(docs, f"n_words long, {name} array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>", prepare)


def contamination(matched: DataFrame) -> DataFrame:
    """Adds to the result of ``verbatim_matches``: ``n_hit`` (words inside a match), ``item_ids`` (the matching
    items, sorted as text) and ``contaminated``."""
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m.doc_start, m.doc_start + m.n_words - 1)))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return matched.withColumns(
        {
            "n_hit": F.size(F.array_distinct(places)).cast("long"),
            "item_ids": ids,
            "contaminated": F.size("matches") > 0,
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no passage of ``window`` words (or whole shorter item) with ``benchmark``,
    with the columns of ``docs``."""
    named = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("doc"), "text")
    return verbatim_matches(named, benchmark, window).where(F.size("matches") == 0).select("doc.*")
