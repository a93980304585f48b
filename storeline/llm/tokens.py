"""Token counts of a byte-level BPE tokenizer, by merging many words at a time in numpy arrays.

The distinct words of a slice of texts are held as one ragged array of symbols. In each round every word
applies its lowest-ranked pair, all words at once, until no pair of any word is in the merge table; the
symbols left are the tokens. Counts of words already seen are kept per task, in a dictionary of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from storeline.llm.frames import add_text_columns
from storeline.llm.words import Words, alphabet, split_words, text_bytes

# The split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LOOSE_SPACE = re.compile(r" (?:\s|$)")
NO_PAIR = np.iinfo(np.int32).max
KNOWN_WORDS = 1_000_000
BLOCK = 1 << 14  # pre-tokens merged at a time, so that their arrays stay in the processor's cache
SPACED = alphabet(b" ", fold_case=False)


class Merges(NamedTuple):
    """``pair`` (left << 32 | right, sorted), with each pair's ``rank`` and the symbol ``made`` by that rank;
    ``byte`` holds the symbols of the 256 bytes, ``byte_pair`` the ranks of their pairs, ``special`` the strings that are one token wherever they stand."""

    pair: np.ndarray
    rank: np.ndarray
    made: np.ndarray
    byte: np.ndarray
    byte_pair: np.ndarray
    special: list[str]


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 characters stand
    for themselves, the others for the code points from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_merges(path: str) -> Merges:
    """The merge table of a ``tokenizers`` JSON file, which must describe a plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type", "BPE") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if spec.get("normalizer") or model.get("ignore_merges") or not split.get("use_regex", True):
        raise ValueError(f"{path} normalises texts or splits them in another way")
    vocabulary = model["vocab"]
    pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
    pair = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
    order = np.argsort(pair)
    made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
    byte = np.array([vocabulary[c] for c in byte_letters()], np.int64)
    special = [t["content"] for t in spec.get("added_tokens") or []]
    merges = Merges(pair[order], order.astype(np.int32), made, byte, byte, sorted(special, key=len, reverse=True))
    return merges._replace(byte_pair=pair_ranks(byte[:, None], byte[None, :], merges))


def pair_ranks(left: np.ndarray, right: np.ndarray, merges: Merges) -> np.ndarray:
    key = left << 32 | right
    at = np.minimum(np.searchsorted(merges.pair, key), len(merges.pair) - 1)
    return np.where(merges.pair[at] == key, merges.rank[at], NO_PAIR)


def merged_lengths(data: np.ndarray, length: np.ndarray, merges: Merges) -> np.ndarray:
    """How many symbols are left of each byte sequence; ``data`` holds them end to end, ``length`` >= 1 of each."""
    result, name = length.copy(), np.arange(len(length))
    owner = np.repeat(name, length)
    symbol = merges.byte[data]
    rank = np.full(len(symbol), NO_PAIR, np.int32)
    rank[:-1] = merges.byte_pair[data[:-1], data[1:]]
    rank[:-1][owner[1:] != owner[:-1]] = NO_PAIR
    while len(symbol):
        lowest = np.minimum.reduceat(rank, np.cumsum(length) - length)
        live = lowest < NO_PAIR
        if not live.all():  # sequences without a pair are ready
            keep = np.repeat(live, length)
            symbol, rank = symbol[keep], rank[keep]
            name, length, lowest = name[live], length[live], lowest[live]
            if not len(symbol):
                break
        hit = np.flatnonzero(rank == np.repeat(lowest, length))
        apart = np.append(True, np.diff(hit) > 1)  # in a run like "aaaa" every other pair merges
        run_start = np.maximum.accumulate(np.where(apart, np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
        symbol[hit] = merges.made[rank[hit]]
        ends = np.zeros(len(symbol), bool)
        ends[np.cumsum(length) - 1] = True
        ends[hit] |= ends[hit + 1]
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        merged = np.add.reduceat(keep.astype(np.int64), np.cumsum(length) - length)
        changed = np.zeros(len(symbol), bool)
        changed[hit] = True
        symbol, rank, ends, changed, length = symbol[keep], rank[keep], ends[keep], changed[keep], merged
        result[name] = length
        changed[:-1] |= changed[1:]
        rank[changed & ends] = NO_PAIR
        again = np.flatnonzero(changed & ~ends)
        rank[again] = pair_ranks(symbol[again], symbol[again + 1], merges)
    return result


class TokenCounter:
    """Counts tokens of texts; remembers the counts of up to ``KNOWN_WORDS`` words.

    A text can be cut before each space that no white space follows: its parts tokenize independently. Most
    texts have no other spaces, so that their parts are the words between spaces, which are told apart by
    their codes; the rest, and the first word of every text (which has no space before it), go as strings.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[int, int] = {}
        self.special = re.compile("|".join(map(re.escape, merges.special))) if merges.special else None

    def count(self, column: pa.Array) -> np.ndarray:
        texts = pc.fill_null(column, "").to_pylist()
        total = np.zeros(len(texts), np.int64)
        strings, owner, plain = [], [], []
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                total[i] = len(parts) - 1
            if len(parts) > 1 or LOOSE_SPACE.search(text):
                strings += parts
                owner += [i] * len(parts)
                plain.append("")
            else:
                first, space, rest = text.partition(" ")
                strings.append(first)
                owner.append(i)
                plain.append(space + rest)
        np.add.at(total, owner, self._strings(strings))
        return total + self._words(split_words(pa.array(plain, pa.large_string()), SPACED))

    def _strings(self, strings: list[str]) -> np.ndarray:
        found = [PRE_TOKEN.findall(s) for s in strings]
        left = self._merged([token for tokens in found for token in tokens])[0]
        end = np.cumsum([len(tokens) for tokens in found], dtype=np.int64)
        total = np.append(0, np.cumsum(left))
        return total[end] - total[np.append(0, end[:-1])] if len(end) else end

    def _words(self, words: Words) -> np.ndarray:
        """Tokens per text of words that each follow a space."""
        code, place, where = np.unique(words.code, return_index=True, return_inverse=True)
        keys = code.tolist()
        if len(self.known) + len(keys) > KNOWN_WORDS:
            self.known.clear()
        new = np.flatnonzero([k not in self.known for k in keys])
        if len(new):
            start, end = words.start[place[new]].tolist(), words.end[place[new]].tolist()
            data = words.data.tobytes()
            joined = b"".join([data[a - 1 : b] for a, b in zip(start, end)]).decode()
            left, begins = self._merged(PRE_TOKEN.findall(joined))
            self.known.update(zip(code[new].tolist(), np.add.reduceat(left, np.flatnonzero(begins)).tolist()))
        counts = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        total = np.append(0, np.cumsum(counts[where]))
        return total[words.first[1:]] - total[words.first[:-1]]

    def _merged(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each pre-token, and whether it begins with a space."""
        data, bounds = text_bytes(pa.array(tokens, pa.large_string()))
        left = [
            merged_lengths(data[bounds[a] : bounds[min(a + BLOCK, len(tokens))]], np.diff(bounds[a : a + BLOCK + 1]), self.merges)
            for a in range(0, len(tokens), BLOCK)
        ]
        return np.concatenate([np.zeros(0, np.int64), *left]), data[bounds[:-1]] == 32


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, null counting as empty.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library, by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names. Begin and end tokens are not added; a special
    token's string inside a text counts as that one token.
    """
    merges = read_merges(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def prepare():
        counter = TokenCounter(merges)

        def compute(column: pa.Array) -> list[pa.Array]:
            n_bytes = pc.cast(pc.fill_null(pc.binary_length(column), 0), pa.int64())
            return [n_bytes, pa.array(counter.count(column), pa.int64())]

        return compute

    return add_text_columns(docs, "n_bytes long, n_tokens long", prepare)
