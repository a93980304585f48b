"""Log probabilities of texts under a word model with Katz backoff.

A word's probability comes from the word before it where training texts have the pair: its count, discounted by
Good-Turing, over the count of the word before. What the discounts set aside goes to all other words, in
proportion to their single-word probabilities, by a weight that makes each distribution add up to exactly 1.
Every word of the training texts has a probability and pairs of its own, however many words there are: counts and
backoff weights are looked up by hash, and only a few sums over the whole corpus are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.lookups import Arrays, look_up, pack, stored, unpack
from storeline.llm.words import FOLDED, Words, run_codes, split_words

END_CODE = np.uint64(0xE0D)  # stands for the end of a text among word codes, and before its first word
DISCOUNTED = 5  # counts up to this are discounted
FACTS = DISCOUNTED + 3
COUNTED = "slice long, n_words long, n_tokens long, levels array<long>, texts binary, words binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words and the end of every text, and how many each text has."""
    code = np.insert(words.code, words.first[1:], END_CODE)
    return code, np.diff(words.first) + 1


class Grams(NamedTuple):
    """Distinct words and pairs of some texts. Token ``i`` is the word ``token[i]``, follows the word ``before[i]``
    and ends the pair ``which[i]``; ``at`` has a token that ends each pair. ``order`` sorts the codes of words and
    then pairs."""

    word: np.ndarray
    token: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    at: np.ndarray
    which: np.ndarray
    order: np.ndarray


def find_grams(word: np.ndarray, token: np.ndarray) -> Grams:
    before = np.append(np.searchsorted(word, END_CODE), token[:-1])
    pair, at, which = np.unique(run_codes(np.append(END_CODE, word[token]), 2), return_index=True, return_inverse=True)
    return Grams(word, token, before, pair, at, which, np.argsort(np.concatenate([word, pair]), kind="stable"))


def totals(questions: list[Arrays]) -> list[Arrays]:
    """For each code in question the sum of its counts over all slices, and whether it is the first about that code."""
    code = np.concatenate([q[0] for q in questions])
    _, first, where = np.unique(code, return_index=True, return_inverse=True)
    total = np.bincount(where, np.concatenate([q[1] for q in questions])).astype(np.int64)[where]
    is_first = np.zeros(len(code), bool)
    is_first[first] = True
    ends = np.cumsum([len(q[0]) for q in questions])
    return [[total[e - len(q[0]) : e], is_first[e - len(q[0]) : e]] for e, q in zip(ends, questions)]


def follower_facts(grams: Grams, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each word as the first of a pair: how many pairs have count 1, 2, ... 6, the sum of all higher counts, and
    the sum of 2 n + 1 for the counts n of the second words. Pairs with count 0 don't matter."""
    mine = pairs > 0
    start, end, n = grams.before[grams.at[mine]], grams.token[grams.at[mine]], pairs[mine]
    facts = np.zeros((len(grams.word), FACTS), np.int64)
    np.add.at(facts, (start, np.minimum(n, DISCOUNTED + 2) - 1), np.where(n < DISCOUNTED + 2, 1, n))
    facts[:, -1] = np.bincount(start, 2 * words[end] + 1, len(facts))
    return facts


def count_grams(docs: DataFrame) -> DataFrame:
    """For each slice its number, how many words no other slice reports, its training tokens, and how many pairs
    that no other slice reports have count 1, 2, ... 6. ``texts`` has what is known of the documents without
    discounts and backoff weights; ``words`` has codes, whether the slice needs their weight, and follower facts."""

    def distinct(part: pa.RecordBatch):
        code, size = with_ends(split_words(part.column("text"), FOLDED))
        word, token = np.unique(code, return_inverse=True)
        return word, token, size, part.column("held_out").to_numpy(zero_copy_only=False)

    def ask(part: pa.RecordBatch) -> Arrays:
        word, token, size, held_out = distinct(part)
        grams, learned = find_grams(word, token), np.repeat(~held_out, size)
        count = np.bincount(token, learned, len(word)), np.bincount(grams.which, learned, len(grams.pair))
        return [np.concatenate([word, grams.pair])[grams.order], np.concatenate(count).astype(np.uint32)[grams.order]]

    def keep(part: pa.RecordBatch) -> Arrays:
        word, token, size, held_out = distinct(part)
        doc_id = part.column("doc_id")
        names = doc_id.fill_null(0).to_numpy(), doc_id.is_valid().to_numpy(zero_copy_only=False)
        return [*names, held_out, size, word, token.astype(np.uint32)]

    def conclude(number: int, kept: Arrays, answers: Arrays) -> pa.Table:
        doc_id, valid, held_out, size, word, token = kept
        grams = find_grams(word, token.astype(np.int64))
        total, first = (np.empty_like(a) for a in answers)
        total[grams.order], first[grams.order] = answers
        words, pairs = np.split(total, [len(word)])
        text = np.repeat(np.arange(len(size)), size)
        each, count = words[grams.token], pairs[grams.which]
        seen, single = count > 0, np.log10(each + 0.5)
        ratio = np.log10(count[seen] / (words[grams.before[seen]] + 1))
        logs = np.bincount(text[seen], ratio, len(size)) + np.bincount(text[~seen], single[~seen], len(size))
        low = seen & (count <= DISCOUNTED)
        levels = np.bincount(text[low] * DISCOUNTED + count[low] - 1, minlength=len(size) * DISCOUNTED)
        needed, backed_off = np.unique(grams.before[~seen], return_inverse=True)
        known = np.bincount(text, each > 0, len(size)).astype(np.int64)
        open_ = np.bincount(text[~seen], minlength=len(size))
        texts = [doc_id, valid, held_out, size, known, np.bincount(text, single, len(size)), logs, levels, open_]
        facts = follower_facts(grams, words, np.where(first[len(word) :], pairs, 0))
        asked = np.zeros(len(word), bool)
        asked[needed] = True
        told = asked | (facts[:, -1] > 0)
        rows = facts[told].view(f"V{8 * FACTS}").ravel()
        return pa.table(
            {
                "slice": pa.array([number], pa.int64()),
                "n_words": pa.array([int((first[: len(word)] & (words > 0)).sum())], pa.int64()),
                "n_tokens": pa.array([int(size[~held_out].sum())], pa.int64()),
                "levels": pa.array([facts[:, : DISCOUNTED + 1].sum(axis=0).tolist()], pa.list_(pa.int64())),
                "texts": pa.array([pack([*texts, backed_off.astype(np.uint32)])], pa.binary()),
                "words": pa.array([pack([word[told], asked[told], rows])], pa.binary()),
            }
        )

    return look_up(docs, ask, totals, keep, conclude, COUNTED)


def good_turing(pairs: np.ndarray) -> np.ndarray:
    """Katz discounts for counts 1 to 5 from the number of pairs with counts 1 to 6. Where these numbers are too
    uneven for the formula, as in small corpora, a count gives up half an occurrence."""
    r = np.arange(1, DISCOUNTED + 1)
    plain = (r - 0.5) / r
    if pairs[0] <= 0:
        return plain
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (DISCOUNTED + 1) * pairs[DISCOUNTED] / pairs[0]
        ratio = ((r + 1) * pairs[1 : DISCOUNTED + 1] / (r * pairs[:DISCOUNTED]) - common) / (1 - common)
    return np.where((ratio > 0) & (ratio < 1), ratio, plain)


def backoff_weights(facts: np.ndarray, discount: np.ndarray, mass: float) -> np.ndarray:
    """For each word, what its pairs leave of the probability, over the single probability of all words that don't
    follow it. One count is set aside for every word, so that something is always left. ``mass`` is the sum of
    n + 0.5 for the counts n of all words, with one more that stands for any new word."""
    counts = np.arange(1, DISCOUNTED + 1)
    kept = facts[:, :-1] @ np.append(counts * discount, [DISCOUNTED + 1, 1])
    left = 1 - kept / (facts[:, :-1] @ np.append(counts, [DISCOUNTED + 1, 1]) + 1)
    return left * 2 * mass / (2 * mass - facts[:, -1])


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` (doc_id, text, held_out), learned from rows that are not held
    out: ``n_tokens`` (words without ASCII case, and the end), ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (of single words with half a count added) and ``score`` (of the model).

    Null and empty texts consist of their end. A repeated row is a text of its own. Without training texts all
    words are equally unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counted = stored(count_grams(docs), "word-pairs")
    sums = [F.sum("n_words"), F.sum("n_tokens"), *(F.sum(F.col("levels")[i]) for i in range(DISCOUNTED + 1))]
    distinct, train_tokens, *levels = (n or 0 for n in counted.agg(*sums).first())
    discount = good_turing(np.array(levels, float))
    base = np.log10(train_tokens + 0.5 * (distinct + 1))
    mass = train_tokens + 0.5 * (max(distinct, 1) + 1)  # texts end even if none was learned from

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for i, number in enumerate(batch.column("slice").to_pylist()):
                yield number, batch.slice(i, 1)

    def ask(part: pa.RecordBatch) -> Arrays:
        return unpack(part.column("words")[0].as_py())

    def answer(questions: list[Arrays]) -> list[Arrays]:
        code, asked, facts = (np.concatenate(arrays) for arrays in zip(*questions))
        _, where = np.unique(code, return_inverse=True)
        facts = facts.view(np.int64).reshape(-1, FACTS)
        total = np.stack([np.bincount(where, column) for column in facts.T], axis=1)
        weight = np.log10(backoff_weights(total, discount, mass))[where]
        ends = np.cumsum([len(q[0]) for q in questions])
        return [[weight[e - len(q[0]) : e][q[1]]] for e, q in zip(ends, questions)]

    def keep(part: pa.RecordBatch) -> Arrays:
        return unpack(part.column("texts")[0].as_py())

    def conclude(number: int, kept: Arrays, answers: Arrays) -> pa.Table:
        doc_id, valid, held_out, size, known, single, logs, levels, open_, backed_off = kept
        text = np.repeat(np.arange(len(size)), open_)
        score = logs + levels.reshape(-1, DISCOUNTED) @ np.log10(discount) - open_ * np.log10(mass)
        return pa.table(
            {
                "doc_id": pa.array(doc_id, pa.int64(), mask=~valid),
                "held_out": held_out,
                "n_tokens": size,
                "n_known": known,
                "base_score": single - size * base,
                "score": score + np.bincount(text, answers[0][backed_off], len(size)),
            }
        )

    scores = look_up(counted, ask, answer, keep, conclude, SCORES, rows)
    train = F.lit(train_tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", train, "base_score", "score")
