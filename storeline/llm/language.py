"""Language identification of texts that may mix languages.

Each language has a distribution over letter trigrams, counted over all labelled texts. A document is taken
as a mixture of languages: expectation-maximisation finds the proportions that make its trigrams likeliest,
and a penalised likelihood decides how many languages the document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import add_text_columns
from storeline.llm.words import slices, text_bytes

BINS = 1 << 15
UNKNOWN = "und"
ROUNDS = 12
SHARES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


def _letters() -> np.ndarray:
    """Bytes as trigrams see them: letters without ASCII case, everything else as a space."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    other = [b for b in range(128) if not chr(b).isalpha()]
    table[other] = 32
    return table


LETTER = _letters()


def trigram_bins(data: np.ndarray) -> np.ndarray:
    """The bin of the trigram at each byte but the last two; runs of spaces fall into one bin of no weight."""
    letter = LETTER[data]
    code = letter[:-2] << 16 | letter[1:-1] << 8 | letter[2:]
    bins = (code * np.uint32(2654435761)) >> np.uint32(32 - 15)
    return bins[(letter[1:-1] != 32) | ((letter[:-2] != 32) & (letter[2:] != 32))]


def trigram_counts(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts of each language over all rows of ``labelled`` (text, lang). What reaches the caller is
    one number per language and bin, whatever the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    text = data[bounds[i] : bounds[i + 1]]
                    if len(text) > 2:
                        totals.setdefault(lang, np.zeros(BINS, np.int64))
                        totals[lang] += np.bincount(trigram_bins(text), minlength=BINS)
        for lang, total in totals.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(bins), pa.string()), "bin": pa.array(bins, pa.int32()), "n": total[bins]}
            )

    rows = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, bin int, n long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bin", "n")).alias("counts"))
    )
    found = {}
    for row in rows.toLocalIterator():
        found[row.lang] = np.zeros(BINS, np.int64)
        bins, n = zip(*row.counts)
        found[row.lang][list(bins)] = n
    return dict(sorted(found.items()))


class Mixture:
    """Languages with their trigram distributions, smoothed by half a count for each bin."""

    def __init__(self, counts: dict[str, np.ndarray], penalty: float):
        self.langs = list(counts)
        table = np.array([c for c in counts.values()], float).reshape(-1, BINS).T + 0.5
        self.likelihood = np.ascontiguousarray(table / table.sum(axis=0))
        self.penalty = penalty

    def shares(self, bins: np.ndarray) -> list[tuple[str, float]]:
        """The document's languages with their proportions, largest first."""
        count = np.bincount(bins, minlength=BINS)
        seen = np.flatnonzero(count)
        weight, like = count[seen].astype(float), self.likelihood[seen]
        single = weight @ np.log(like)
        order = [int(np.argmax(single))]
        best = single[order[0]], np.ones(1)
        if len(self.langs) > 1:
            share, _ = self._fit(weight, like)
            order += [int(i) for i in np.argsort(-share, kind="stable") if i != order[0]]
            for size in range(2, len(order) + 1):
                share, fit = self._fit(weight, np.ascontiguousarray(like[:, order[:size]]))
                if fit - best[0] <= self.penalty * np.log(weight.sum()):
                    break
                best = fit, share
        share = best[1]
        return sorted(zip([self.langs[i] for i in order], share.tolist()), key=lambda x: -x[1])

    @staticmethod
    def _fit(weight: np.ndarray, like: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the languages by expectation-maximisation, and the log likelihood reached."""
        share = np.full(like.shape[1], 1 / like.shape[1])
        for _ in range(ROUNDS):
            share = share * ((weight / (like @ share)) @ like)
            share /= share.sum()
        return share, float(weight @ np.log(like @ share))


def identify_languages(docs: DataFrame, labelled: DataFrame, penalty: float = 3.0) -> DataFrame:
    """``docs`` with ``lang_pred`` (the main language), ``score`` (its share of the text, 0 to 1) and
    ``lang_shares`` (all languages found, largest first), learned from ``labelled`` (text, lang).

    A further language counts if it raises the log likelihood by more than ``penalty`` times the logarithm of
    the number of trigrams. Null and empty texts and texts without a letter get ``und``, score 0 and no
    shares, as does everything when nothing is labelled.
    """
    counts = trigram_counts(labelled)

    def prepare():
        model = Mixture(counts, penalty)

        def compute(column: pa.Array) -> list[pa.Array]:
            data, bounds = text_bytes(column)
            found: list[list[tuple[str, float]]] = []
            for i in range(len(column)):
                bins = trigram_bins(np.concatenate([[32], data[bounds[i] : bounds[i + 1]], [32]]).astype(np.uint8))
                lettered = len(bins) and counts and any(map(str.isalpha, column[i].as_py() or ""))
                found.append(model.shares(bins) if lettered else [])
            return [
                pa.array([f[0][0] if f else UNKNOWN for f in found], pa.string()),
                pa.array([min(1.0, f[0][1]) if f else 0.0 for f in found], pa.float64()),
                pa.array([[{"lang": a, "share": b} for a, b in f] for f in found], SHARES),
            ]

        return compute

    return add_text_columns(
        docs, "lang_pred string, score double, lang_shares array<struct<lang:string,share:double>>", prepare
    )
