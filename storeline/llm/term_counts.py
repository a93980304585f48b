"""Distinct terms of texts and how often each occurs, counted slice by slice in numpy.

Terms go into buckets by their length. Up to 8 bytes fit into one 64-bit word and up to 16 bytes into two; these
buckets are sorted by radix, 16 bits at a time. Longer terms have buckets of their own, one for each doubling of the
length, whose rows are sorted as bytes. Equal terms are then neighbours, and runs of them are counted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = 8  # bytes


class Runs(NamedTuple):
    """Distinct (group, term) pairs: where the term stands in the data, its group, occurrences and texts."""

    start: np.ndarray
    end: np.ndarray
    group: np.ndarray
    occurrences: np.ndarray
    texts: np.ndarray


def padded(data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` bytes: the terms, filled up with zeros, which no term holds."""
    at = start[:, None] + np.arange(width)
    inside = np.arange(width) < size[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def radix_order(words: np.ndarray) -> np.ndarray:
    """The stable ascending order of rows of 64-bit words, 16 bits at a time from the last."""
    order = np.arange(len(words))
    for column in range(words.shape[1] - 1, -1, -1):
        for shift in range(0, 64, 16):
            digit = (words[:, column] >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def bucket_runs(data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of the terms of one bucket, and which of them, so ordered, differ from the one before."""
    rows = padded(data, start, size, width)
    new = np.ones(len(rows), bool)
    if width <= 2 * WORD:
        words = rows.view(">u8").astype(np.uint64)
        order = radix_order(words)
        new[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1)
    else:
        texts = rows.view(f"S{width}").ravel()
        order = np.argsort(texts, kind="stable")
        new[1:] = texts[order[1:]] != texts[order[:-1]]
    return order, new


def count_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, group: np.ndarray) -> Runs:
    """Count the terms ``data[start:end]`` by group. ``text`` names the text of each term, in ascending order, and
    ``group`` the group of each text."""
    # Sorts are stable: within equal terms, groups and then texts stay in order.
    by_group = np.argsort(group[text], kind="stable")
    start, end, text = start[by_group], end[by_group], text[by_group]
    size = end - start
    longest = int(size.max(initial=0))
    widths = [WORD, 2 * WORD]
    while widths[-1] < longest:
        widths.append(2 * widths[-1])
    found = []
    for low, width in zip([0, *widths], widths):
        chosen = np.flatnonzero((size > low) & (size <= width))
        if not len(chosen):
            continue
        order, new = bucket_runs(data, start[chosen], size[chosen], width)
        order = chosen[order]
        owner = text[order]
        kind = group[owner]
        new[1:] |= kind[1:] != kind[:-1]
        head = np.flatnonzero(new)
        other_text = new.copy()
        other_text[1:] |= owner[1:] != owner[:-1]
        first = order[head]
        counts = np.diff(np.append(head, len(order))), np.add.reduceat(other_text.astype(np.int64), head)
        found.append(Runs(start[first], end[first], kind[head], *counts))
    if not found:
        return Runs(*(np.zeros(0, np.int64) for _ in Runs._fields))
    return Runs(*(np.concatenate(column) for column in zip(*found)))


def term_column(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The terms ``data[start:end]`` as text."""
    size = end - start
    bounds = np.append(0, np.cumsum(size))
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)
    body = pa.py_buffer(np.ascontiguousarray(data[at]).tobytes())
    wide = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), body])
    return wide.cast(pa.string())
