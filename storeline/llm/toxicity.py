"""Toxicity scores of whole texts from a bidirectional gated recurrent network over overlapping windows.

Words and the letter groups inside them enter the network as log-odds: how much likelier a toxic text is to
hold them than a clean one. Log-odds come from a bounded sample of labelled texts, dealt to five folds; for
training, a text's features come from the folds that it is not in, so that the network learns how far such
evidence holds for texts not seen. A document's score is that of its most toxic window, and so is what the network
learns from: each text of the sample first gives the window with the strongest evidence, and then, round by round, the one
that the network trained so far finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import add_text_columns
from storeline.llm.recurrent import GatedNetwork, sigmoid
from storeline.llm.words import Words, alphabet, mix, slices, split_words

# Words of letters, digits and apostrophes, without ASCII case.
LETTERS = alphabet(
    bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b == 39)), fold_case=True
)
WINDOW, STRIDE = 32, 16
GROUP = 4  # letters in a group, the gaps around a word included
BLOCK = 4096
LEAST_TEXTS = 3
LEAST_ODDS = 1.2
DOUBT = 10  # texts that speak against any evidence
FOLDS = 5
ROUNDS = 4
STEPS = 300  # of training in each round


class Evidence(NamedTuple):
    """Log-odds of words and letter groups, by their codes in ascending order."""

    code: np.ndarray
    odds: np.ndarray

    def of(self, code: np.ndarray) -> np.ndarray:
        if not len(self.code):
            return np.zeros(len(code), np.float32)
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        return np.where(self.code[at] == code, self.odds[at], 0).astype(np.float32)


def letter_groups(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letter groups of the ``chosen`` words, end to end, and where each word's groups begin."""
    start, end = words.start[chosen], words.end[chosen]
    size = np.maximum(end - start + 3 - GROUP, 1)  # a gap stands before and after the word
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(first, size) + np.repeat(start, size) - 1
    low, high = np.repeat(start, size), np.repeat(end, size)
    code = np.zeros(len(at), np.uint64)
    for k in range(GROUP):
        inside = (at + k >= low) & (at + k < high)
        letter = words.data[np.clip(at + k, 0, len(words.data) - 1)]
        letter = np.where((letter >= 65) & (letter < 91), letter + 32, letter)
        code = code << np.uint64(8) | np.where(inside, letter, 32).astype(np.uint64)
    return mix(code + np.uint64(1 << 40)), first


def word_features(words: Words, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """Features of the distinct words (the last row stands for the end of a text) and each word's row."""
    code, place, row = np.unique(words.code, return_index=True, return_inverse=True)
    features = np.full((len(code) + 1, 3), np.nan, np.float32)
    if len(code):
        groups, first = letter_groups(words, place)
        odds = evidence.of(groups)
        size = np.diff(np.append(first, len(odds)))
        features[:-1, 0] = evidence.of(code)
        features[:-1, 1] = np.maximum.reduceat(odds, first)
        features[:-1, 2] = np.add.reduceat(odds, first) / size
    return features, row


def windows(words: Words, row: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the words of all overlapping windows, ``end`` beyond a text's last word, and each window's text."""
    size = np.diff(words.first)
    count = np.where(size == 0, 0, np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1)
    text = np.repeat(np.arange(len(size)), count)
    start = words.first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < words.first[text + 1][:, None]
    return np.where(inside, np.append(row, end)[np.minimum(at, len(row))], end), text


def labelled_sample(docs: DataFrame, labels: DataFrame, examples: int) -> tuple[DataFrame, float]:
    """``docs`` that have a label, with ``toxic`` and ``fold``: up to ``examples`` / 2 of each label, chosen by
    a hash of doc_id. Also the log of how much rarer toxic texts are among all labelled ones than here."""
    each = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in each.groupBy("toxic").count().collect()}
    order = F.xxhash64(F.lit(3), F.col("doc_id"))
    parts = [each.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(examples // 2) for t in (0, 1)]
    chosen = parts[0].unionByName(parts[1]).withColumn("fold", F.pmod(order, F.lit(FOLDS)).cast("int"))
    kept = [min(sizes.get(t, 0), examples // 2) for t in (0, 1)]
    shift = np.log(sizes[1] / sizes[0] * kept[0] / kept[1]) if all(kept) else 0.0
    # At most ``examples`` rows of three numbers each, so that sending them to all tasks is safe.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), float(shift)


def gather_evidence(sample: DataFrame) -> list[Evidence]:
    """Log-odds from ``sample`` without each of its folds, and from all of it. Counts texts, not occurrences; what fewer than
    three texts hold, and what hardly tells the labels apart, is left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), LETTERS)
                owner = words.owner()
                groups, first = letter_groups(words, np.arange(len(owner)))
                size = np.diff(np.append(first, len(groups)))
                code = np.concatenate([words.code, groups])
                kind = part.column("fold").to_numpy() * 2 + part.column("toxic").to_numpy()
                text = np.concatenate([owner, np.repeat(owner, size)])
                order = np.lexsort((text, code))
                code, text = code[order], text[order]
                new = np.ones(len(code), bool)
                new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
                code, seen = code[new], np.eye(2 * FOLDS, dtype=np.int64)[kind[text[new]]]
                if len(code):
                    head = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
                    total = np.add.reduceat(seen, head)
                    columns = {f"n{k}": total[:, k] for k in range(2 * FOLDS)}
                    yield pa.RecordBatch.from_pydict({"code": code[head].view(np.int64)} | columns)

    names = [f"n{k}" for k in range(2 * FOLDS)]
    counted = (
        sample.mapInArrow(count, "code long, " + ", ".join(f"{n} long" for n in names))
        .groupBy("code")
        .agg(*[F.sum(n).alias(n) for n in names])
        .where(f"{' + '.join(names)} >= {LEAST_TEXTS}")
        .toArrow()
    )
    found = {(r.fold, r.toxic): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    texts = np.array([found.get((k // 2, k % 2), 0) for k in range(2 * FOLDS)], float)
    n = np.array([counted.column(name).to_numpy() for name in names], float).reshape(2 * FOLDS, -1)
    code = counted.column("code").to_numpy().view(np.uint64)
    order = np.argsort(code)
    result = []
    for left_out in range(FOLDS + 1):
        folds = [f for f in range(FOLDS) if f != left_out]
        clean, toxic = (sum(n[2 * f + t] for f in folds) for t in (0, 1))
        all_clean, all_toxic = (sum(texts[2 * f + t] for f in folds) for t in (0, 1))
        odds = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
        odds = (odds * (clean + toxic) / (clean + toxic + DOUBT))[order]
        telling = (np.abs(odds) >= LEAST_ODDS) & ((clean + toxic)[order] >= LEAST_TEXTS)
        result.append(Evidence(code[order][telling], odds[telling].astype(np.float32)))
    return result


def training_windows(sample: DataFrame, evidence: list[Evidence], network: GatedNetwork | None) -> tuple[np.ndarray, np.ndarray]:
    """The most toxic window of each text in ``sample`` by ``network``, or without one the window with the strongest word, as
    features; and the texts' labels."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                fold = part.column("fold").to_numpy()
                for f in np.unique(fold).tolist():  # features of a text come from the other folds
                    rows = part.filter(pa.array(fold == f))
                    words = split_words(rows.column("text"), LETTERS)
                    features, row = word_features(words, evidence[f])
                    at, text = windows(words, row, len(features) - 1)
                    if network is None:
                        found = np.nan_to_num(features[:, :2], nan=-9).max(axis=1)[at].max(axis=1)
                    else:
                        found = window_scores(network, features, at)
                    order = np.lexsort((-found, text))
                    first = order[np.flatnonzero(np.append(True, np.diff(text[order]) > 0))] if len(order) else order
                    yield pa.RecordBatch.from_pydict(
                        {
                            "toxic": pa.array(rows.column("toxic").to_numpy()[text[first]], pa.int32()),
                            "features": pa.array([features[at[w]].tobytes() for w in first], pa.binary()),
                        }
                    )

    rows = sample.mapInArrow(choose, "toxic int, features binary").toArrow()
    packed = b"".join(rows.column("features").to_pylist())
    return np.frombuffer(packed, np.float32).reshape(-1, WINDOW, 3), rows.column("toxic").to_numpy()


def window_scores(network: GatedNetwork, features: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The probability of each window ``at`` to be toxic."""
    gates = network.inputs(features)
    parts = [at[a : a + BLOCK] for a in range(0, len(at), BLOCK)]
    return np.concatenate([network.probabilities(gates, p, p < len(features) - 1) for p in parts] or [np.zeros(0)])


def train(sample: DataFrame, evidence: list[Evidence]) -> GatedNetwork | None:
    """A network that tells the most toxic windows of toxic texts from those of clean ones; none without both labels."""
    network, known = None, []
    for _ in range(ROUNDS):
        known.append(training_windows(sample, evidence, network))
        features, label = (np.concatenate(c) for c in zip(*known))
        if len(set(label.tolist())) < 2:
            return None
        network = network or GatedNetwork(features.shape[2])
        network.fit(features, label, STEPS)
    return network


def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, examples: int = 10_000) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic (0 to 1).

    The network is trained on up to ``examples`` rows of ``learn_from`` (doc_id, text) that ``labels`` (doc_id,
    toxic) marks 0 or 1, half of them of each label. A text's score is the highest of its windows of 32 words,
    which overlap by half. Null and empty texts and texts without words score 0, and so do all texts if not
    both labels occur; a document that is labelled twice counts as toxic if one of the labels says so.
    """
    sample, shift = labelled_sample(learn_from, labels, examples)
    evidence = gather_evidence(sample)
    network = train(sample, evidence)

    def prepare():
        def compute(column: pa.Array) -> list[pa.Array]:
            score = np.zeros(len(column))
            words = split_words(column, LETTERS)
            if network is not None and len(words.code):
                features, row = word_features(words, evidence[FOLDS])
                at, text = windows(words, row, len(features) - 1)
                np.maximum.at(score, text, window_scores(network, features, at))
                odds = np.log(np.clip(score, 1e-9, 1 - 1e-9) / np.clip(1 - score, 1e-9, 1))
                score = np.where(np.diff(words.first) > 0, sigmoid(odds + shift), 0.0)
            return [pa.array(score, pa.float64())]

        return compute

    return add_text_columns(docs, "score double", prepare)
