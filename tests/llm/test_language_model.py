import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from storeline.llm.language_model import (
    DISCOUNTED,
    END_CODE,
    backoff_weights,
    find_grams,
    follower_facts,
    good_turing,
    score_texts,
)
from tests.llm.texts import FOLD, WORD, odd_texts, prose


def test_base_scores_and_counts(spark):
    rng = random.Random(11)
    texts = odd_texts() + [prose(rng, rng.randrange(300)) for _ in range(80)]
    rows = [(i, t, i % 4 == 1, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score int")
    count = Counter()
    tokens = {i: [*WORD.findall((t or "").translate(FOLD)), None] for i, t, _, _ in rows}
    for i, _, held_out, _ in rows:
        count.update([] if held_out else tokens[i])
    total = sum(count.values())
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    assert len(found) == len(rows)
    for i, own in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in count for t in own), total)
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert row.base_score == pytest.approx(base)
        assert math.isfinite(row.score) and row.score < 0


def test_distributions_add_up_to_one():
    """The follower facts of a small random corpus give exactly normalised probabilities."""
    rng = np.random.default_rng(12)
    size = 400
    texts = [(rng.random(6) ** 3 * size).astype(np.uint64) + np.uint64(10**6) for _ in range(300)]
    word, token = np.unique(np.concatenate([np.append(t, END_CODE) for t in texts]), return_inverse=True)
    grams = find_grams(word, token)
    count, pairs = np.bincount(token), np.bincount(grams.which)
    seen = dict(zip(zip(grams.before[grams.at].tolist(), token[grams.at].tolist()), pairs.tolist()))
    facts = follower_facts(grams, count, pairs)
    discount = good_turing(facts[:, : DISCOUNTED + 1].sum(axis=0))
    mass = count.sum() + 0.5 * (len(word) + 1)
    weight = backoff_weights(facts, discount, mass)
    for before in (0, 1, 3, len(word) - 1):
        total = weight[before] * 0.5 / mass  # any new word
        for after in range(len(word)):
            n = seen.get((before, after), 0)
            kept = discount[n - 1] if 0 < n <= DISCOUNTED else 1
            total += kept * n / (count[before] + 1) if n else weight[before] * (count[after] + 0.5) / mass
        assert total == pytest.approx(1)


def test_every_word_has_its_own_counts_and_pairs(spark):
    """Scores equal those of a model that keeps all counts, also for words that occur once."""
    rng = random.Random(14)
    texts = [f"{prose(rng, rng.randrange(60), 90)} once{i} {prose(rng, 5, 90)}" for i in range(120)]
    texts += [f"w1 once{i} w2 once{i + 1} never{i}" for i in range(0, 40, 4)]
    docs = spark.createDataFrame([(i, t, i >= 110) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    tokens = [[None, *t.split(), None] for t in texts]
    count, pairs, followers = Counter(), Counter(), defaultdict(set)
    for own in tokens[:110]:
        count.update(own[1:])
        pairs.update(zip(own, own[1:]))
    for before, after in pairs:
        followers[before].add(after)
    levels = Counter(pairs.values())
    discount = dict(enumerate(good_turing(np.array([levels[r] for r in range(1, DISCOUNTED + 2)], float)), 1))
    mass = sum(count.values()) + 0.5 * (len(count) + 1)

    def single(word):
        return (count[word] + 0.5) / mass

    def paired(before, after):
        n = pairs[before, after]
        return discount.get(n, 1) * n / (count[before] + 1)

    def probability(before, after):
        if (before, after) in pairs:
            return paired(before, after)
        after_it = followers.get(before, ())
        return single(after) * (1 - sum(paired(before, w) for w in after_it)) / (1 - sum(map(single, after_it)))

    found = {r.doc_id: r.score for r in score_texts(docs).collect()}
    for i, own in enumerate(tokens):
        assert found[i] == pytest.approx(sum(math.log10(probability(*pair)) for pair in zip(own, own[1:])))


def test_context_helps_and_nothing_learned(spark):
    rng = random.Random(13)
    phrase = {f"w{i}": f"w{rng.randrange(400)}" for i in range(400)}

    def chained(n):
        words = ["w1"]
        while len(words) < n:
            words.append(phrase[words[-1]] if rng.random() < 0.8 else f"w{rng.randrange(400)}")
        return " ".join(words)

    docs = spark.createDataFrame([(i, chained(100), i % 5 == 1) for i in range(300)], "doc_id long, text string, held_out boolean")
    held_out = score_texts(docs).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert held_out[0] > 0.6 * held_out[1]
    assert score_texts(docs.withColumn("held_out", docs.doc_id >= 0)).where("score < 0").count() == 300
    assert score_texts(docs.limit(0)).count() == 0
