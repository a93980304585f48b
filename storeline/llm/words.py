"""Words of whole texts as 64-bit codes, computed over the UTF-8 bytes of an Arrow string column.

A word is a maximal run of bytes that are not separators. Its code is a polynomial hash of its bytes that
does not depend on where the word stands, so equal words have equal codes in every task. Null texts have no
words. Memory follows the number of words, not the length of the longest text: hashing goes piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_powers: dict[str, np.ndarray] = {}


class Alphabet(NamedTuple):
    """Which bytes belong to words, and a random value for each byte (equal for bytes read as one)."""

    inside: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words of all bytes but ``separators``; ``fold_case`` reads A-Z as a-z."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    value = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        value[65:91] = value[97:123]
    return Alphabet(inside, value)


WHITE_SPACE = b"\t\n\x0b\x0c\r "
PLAIN = alphabet(WHITE_SPACE, fold_case=False)
FOLDED = alphabet(WHITE_SPACE, fold_case=True)


class Words(NamedTuple):
    """Words of several texts in reading order: text ``i`` has the words ``first[i]`` to ``first[i + 1]``;
    ``start`` and ``end`` are byte offsets in ``data``."""

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    key = "inverse" if inverse else "base"
    known = _powers.get(key)
    if known is None or len(known) < n:
        known = np.full(max(n, _PIECE + 1), pow(_BASE, -1, 1 << 64) if inverse else _BASE, dtype=np.uint64)
        known[0] = 1
        known = _powers[key] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, letters: Alphabet) -> Words:
    """All words of the texts of ``column``."""
    data, bounds = text_bytes(column)
    n, a = len(data), 0
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while a < n:
        b = min(n, a + _PIECE)
        while b < n and letters.inside[data[b]]:  # end the piece at a separator
            ahead = np.flatnonzero(~letters.inside[data[b : b + 4096]])
            b = b + int(ahead[0]) if len(ahead) else min(n, b + 4096)
        parts.append(_piece(data, a, b, bounds, letters))
        a = b
    code, start, end = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(code, start, end, np.searchsorted(start, bounds), data)


def _piece(data: np.ndarray, a: int, b: int, bounds: np.ndarray, letters: Alphabet):
    part = data[a:b]
    inside = letters.inside[part]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = bounds[np.searchsorted(bounds, a, "right") : np.searchsorted(bounds, b, "left")] - a
    begins[cut] = inside[cut]  # a text's first byte begins a word, the byte before it ends one
    ends[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(letters.value[part] * powers(len(part)), out=total[1:])
    code = mix((total[end] - total[start]) * powers(len(part) + 1, inverse=True)[start])
    return code, start + a, end + a


def run_codes(code: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` consecutive codes (position-independent polynomial hash)."""
    n = len(code) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + code[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have about ``limit`` bytes (a longer text is a slice of its own)."""
    _, bounds = text_bytes(batch.column(column))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + limit, "right")) - 1)
        yield batch.slice(a, b - a)
        a = b
