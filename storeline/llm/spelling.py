"""Groups spelling variants: frequent words that differ by one letter inserted, deleted or replaced.

A word's letter counts are a point in space. One edit moves it by at most two (a replaced letter) or by one (an
inserted or deleted letter), summed over all letters. So the words near a given one are found by range searches in
k-d trees, one tree for each word length, of which only boxes within reach are opened; the order of the letters
decides at last. The upper levels of the trees are laid out from a sample and cut them into cells, each of which is
searched in a Spark task of its own; words near a border are looked up on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.lookups import stored
from storeline.llm.term_counts import count_terms
from storeline.llm.words import slices, text_bytes

# Letters are A-Z, a-z and U+00C0 to U+00FF: one byte each in Latin-1, 0xC3 and a second byte in UTF-8.
FIRST_ACCENTED, UTF8_LEAD = 0xC0, 0xC3
# Counted separately: a to z. Accented letters share the dimensions after them; sharing never adds distance.
ALPHABET, SHARED = 26, 6
MOST_COUNTED = 127
LEAF_WORDS = 32
CELL_WORDS = 8192
SAMPLE_WORDS = 65_536
LEAST_LETTERS, LEAST_OCCURRENCES = 6, 5
LIKELIER = 5
FOUND = "letters binary, n long, n_near long, near binary, near_n long"


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in Latin-1 (A-Z as a-z) and where each run of letters starts and ends; other signs are left as bytes
    that no run holds."""
    data, bounds = text_bytes(column)
    lead = data == UTF8_LEAD
    second = np.zeros(len(data), bool)
    second[1:] = lead[:-1]
    capital = (data >= 65) & (data < 91)
    inside = capital | (data >= 97) & (data < 123) | second
    latin = np.where(second, data + 0x40, np.where(capital, data + 32, data)).astype(np.uint8)[~lead]
    inside = inside[~lead]
    bounds = bounds - np.searchsorted(np.flatnonzero(lead), bounds)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(latin))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    return latin, np.flatnonzero(begins), np.flatnonzero(ends) + 1


def frequent_words(docs: DataFrame, least_letters: int, least_occurrences: int) -> DataFrame:
    """``letters`` (Latin-1) and number of occurrences ``n`` of all words of the texts that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                latin, start, end = letter_runs(part.column("text"))
                long = end - start >= least_letters
                start, end = start[long], end[long]
                one = np.zeros(len(start), np.int64)  # all texts count together
                found = count_terms(latin, start, end, one, np.zeros(1, np.int64))
                raw = latin.tobytes()
                words = [raw[a:b] for a, b in zip(found.start.tolist(), found.end.tolist())]
                yield pa.RecordBatch.from_pydict({"letters": pa.array(words, pa.binary()), "n": pa.array(found.occurrences)})

    counted = docs.select("text").mapInArrow(count, "letters binary, n long")
    return counted.groupBy("letters").agg(F.sum("n").alias("n")).where(F.col("n") >= least_occurrences)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has each letter."""
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    letter = np.where(data < FIRST_ACCENTED, data - 97, ALPHABET + data % SHARED)
    width = ALPHABET + SHARED
    counts = np.bincount(row * width + letter, minlength=len(words) * width)
    return np.minimum(counts, MOST_COUNTED).reshape(-1, width).astype(np.int8)


def half_way(points: np.ndarray) -> tuple[int, int] | None:
    """The letter whose counts are spread most, and the count up to which about half of the points go to the left."""
    letter = int(np.argmax(points.std(axis=0)))
    values, counts = np.unique(points[:, letter], return_counts=True)
    if len(values) < 2:
        return None
    balance = np.abs(2 * np.cumsum(counts[:-1]) - len(points))
    return letter, int(values[np.argmin(balance)])


class Split(NamedTuple):
    """An inner node of the upper levels: counts of ``letter`` up to ``most`` go left. Leaves are cell numbers."""

    letter: int
    most: int
    left: Split | int
    right: Split | int


def lay_out(points: np.ndarray, words: float, numbers: Iterator[int]) -> Split | int:
    """Cells for about ``words`` words, of which ``points`` is a sample."""
    split = half_way(points) if words > CELL_WORDS and len(points) > 1 else None
    if split is None:
        return next(numbers)
    left = points[:, split[0]] <= split[1]
    sides = [lay_out(points[side], words * side.mean(), numbers) for side in (left, ~left)]
    return Split(*split, *sides)


def cells_within(node: Split | int, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """The cells that lie within ``reach`` of any point, each with the indices of these points."""
    low, high = np.zeros(points.shape[1], np.int16), np.full(points.shape[1], MOST_COUNTED, np.int16)
    todo = [(node, low, high, np.arange(len(points)))]
    while todo:
        node, low, high, rows = todo.pop()
        outside = np.maximum(np.maximum(low - points[rows], points[rows] - high), 0)
        rows = rows[outside.sum(axis=1) <= reach]
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        left, right = high.copy(), low.copy()
        left[node.letter], right[node.letter] = node.most, node.most + 1
        todo += [(node.left, low, left, rows), (node.right, right, high, rows)]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one more letter in ``b``, which is then longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.ones(b.shape, bool)
    ahead[:, 1:] = np.logical_and.accumulate(a == b[:, :-1], axis=1)
    behind = np.ones(b.shape, bool)
    behind[:, :-1] = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1)[:, ::-1]
    return (ahead & behind).any(axis=1)


def range_search(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a point and a query at most ``reach`` apart, leaf by leaf of a k-d tree over the points."""
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        rows, asked = todo.pop()
        box = points[rows]
        low, high = box.min(axis=0), box.max(axis=0)
        own = queries[asked]
        outside = np.maximum(np.maximum(low - own, own - high), 0)
        asked = asked[outside.sum(axis=1, dtype=np.int32) <= reach]
        if not len(asked):
            continue
        split = half_way(box) if len(rows) > LEAF_WORDS else None
        if split:
            left = box[:, split[0]] <= split[1]
            todo += [(rows[left], asked), (rows[~left], asked)]
            continue
        for a in range(0, len(rows), LEAF_WORDS):  # longer only where all points are equal
            part = rows[a : a + LEAF_WORDS]
            distance = np.abs(points[part][:, None] - queries[asked][None]).sum(axis=2, dtype=np.int32)
            point, query = np.nonzero(distance <= reach)
            yield part[point], asked[query]


def search_cell(table: pa.Table) -> pa.Table:
    """For every word that asks in this cell, how many of the cell's words are near it and the most frequent one."""
    letters, n = table.column("letters").to_pylist(), table.column("n").to_numpy()
    inside = table.column("inside").to_numpy().astype(bool)
    size = np.array([len(w) for w in letters])
    length = int(table.column("length")[0].as_py())
    points = letter_counts(letters)
    order = np.empty(len(letters), np.int64)  # code-point order, which Latin-1 keeps
    order[np.argsort(np.array(letters, object), kind="stable")] = np.arange(len(letters))
    members, near, best = np.flatnonzero(inside), np.zeros(len(letters), np.int64), np.full(len(letters), -1)
    own = np.frombuffer(b"".join(letters[i] for i in members), np.uint8).reshape(-1, length)
    for other in (length - 1, length, length + 1):
        asking = np.flatnonzero(~inside & (size == other))
        if not len(asking) or not len(members):
            continue
        theirs = np.frombuffer(b"".join(letters[i] for i in asking), np.uint8).reshape(-1, other)
        for a, b in range_search(points[members], points[asking], 2 if other == length else 1):
            shorter, longer = (theirs[b], own[a]) if other < length else (own[a], theirs[b])
            real = one_edit_apart(shorter, longer)
            a, b = members[a[real]], asking[b[real]]
            np.add.at(near, b, 1)
            ranked = np.lexsort((order[a], -n[a], b))
            a, b = a[ranked], b[ranked]
            first = np.flatnonzero(np.append(True, b[1:] != b[:-1])) if len(b) else b
            a, b = a[first], b[first]
            old = best[b]
            better = (old < 0) | (n[a] > n[old]) | (n[a] == n[old]) & (order[a] < order[old])
            best[b[better]] = a[better]
    asking = np.flatnonzero(~inside)
    chosen = [letters[i] if i >= 0 else None for i in best[asking].tolist()]
    columns = {
        "letters": pa.array([letters[i] for i in asking], pa.binary()),
        "n": pa.array(n[asking]),
        "n_near": pa.array(near[asking]),
        "near": pa.array(chosen, pa.binary()),
        "near_n": pa.array(n[best[asking]], mask=best[asking] < 0),
    }
    return pa.table(columns)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the ``words`` (letters, n; a stored table) the number of words one edit away, and the most frequent
    of these (the first in code-point order among equals)."""
    size = F.length("letters")
    sizes = {r.size: r["count"] for r in words.groupBy(size.alias("size")).count().collect()}
    total = sum(sizes.values())
    # About SAMPLE_WORDS words, or all; only the balance of the cells depends on them.
    share = F.pmod(F.xxhash64("letters"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_WORDS / max(total, 1)))
    sample = words.where(share & F.lit(total > CELL_WORDS)).select("letters")
    by_size: dict[int, list[bytes]] = {}
    for row in sample.collect():
        by_size.setdefault(len(row.letters), []).append(bytes(row.letters))
    numbers = iter(range(1 << 40))
    empty = np.zeros((0, ALPHABET + SHARED), np.int8)
    trees = {s: lay_out(letter_counts(by_size[s]) if s in by_size else empty, n, numbers) for s, n in sizes.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            size, points = np.array([len(w) for w in letters]), letter_counts(letters)
            for own in np.unique(size).tolist():
                rows = np.flatnonzero(size == own)
                for length in (own - 1, own, own + 1):
                    if length not in trees:
                        continue
                    parts = [(0, cell, at) for cell, at in cells_within(trees[length], points[rows], 2 if length == own else 1)]
                    if length == own:
                        parts += [(1, cell, at) for cell, at in cells_within(trees[length], points[rows], 0)]
                    for inside, cell, at in parts:
                        chosen = batch.take(pa.array(rows[at]))
                        k = len(at)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "cell": pa.array([cell] * k, pa.int64()),
                                "length": pa.array([length] * k, pa.int32()),
                                "inside": pa.array([inside] * k, pa.int32()),
                                "letters": chosen.column("letters"),
                                "n": chosen.column("n"),
                            }
                        )

    dealt = words.select("letters", "n").mapInArrow(deal, "cell long, length int, inside int, letters binary, n long")
    found = dealt.groupBy("cell").applyInArrow(search_cell, FOUND)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best")
    return found.groupBy("letters").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)


def group_variants(
    docs: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_occurrences: int = LEAST_OCCURRENCES,
    likelier: int = LIKELIER,
) -> DataFrame:
    """Words of the ``text`` column with their likely spelling: ``word``, its number of occurrences ``n``, the number
    ``n_near`` of words one edit away, and its ``form``: the most frequent of these if it is at least ``likelier``
    times as frequent, with its number ``form_n``. ``root`` is the last form that one gets to from form to form.

    Words are runs of the letters A-Z (read as a-z), a-z and U+00C0 to U+00FF, with ``least_letters`` letters and
    ``least_occurrences`` occurrences or more. Null and empty texts have none; repeated rows count as often as they
    occur. Among equally frequent near words the first in code-point order is taken. A word without a form is its own
    root.
    """
    if likelier < 2:
        raise ValueError("a form must be at least twice as frequent, so that forms can't lead back to a word")
    words = stored(frequent_words(docs, least_letters, least_occurrences), "frequent-words")
    likely = -F.col("best.order") >= likelier * F.col("n")
    found = near_words(words).select(
        "letters", "n", "n_near", F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"))
    found = stored(found, "near-words")
    roots = found.where("form is not null").select("letters", F.col("form").alias("root"))
    while True:  # every round doubles the steps taken; forms are ever more frequent, so the way is short
        further = roots.join(roots.select(F.col("letters").alias("root"), F.col("root").alias("next")), "root")
        if further.isEmpty():
            break
        next_roots = roots.join(further.select("letters", "next"), "letters", "left")
        roots = stored(next_roots.select("letters", F.coalesce("next", "root").alias("root")), "word-roots")
    text = lambda c: F.decode(c, "ISO-8859-1")
    return found.join(roots, "letters", "left").select(
        text("letters").alias("word"), text("form").alias("form"), text(F.coalesce("root", "letters")).alias("root"), "n", "n_near", "form_n")
