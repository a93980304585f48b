import random
import re
from collections import Counter

import numpy as np
import pytest

from storeline.llm import spelling
from storeline.llm.spelling import group_variants, letter_counts, range_search
from tests.llm.texts import odd_texts

RUN = re.compile("[A-Za-zÀ-ÿ]+")
FOLD = {65 + i: 97 + i for i in range(26)}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter(w for t in texts for w in RUN.findall((t or "").translate(FOLD)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    result = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        result.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(result)


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 40])
def test_variants_equal_brute_force(spark, monkeypatch, cell_words):
    """Also with trees that are cut into many small cells."""
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdeéßÿ×", k=rng.randrange(5, 11))) for _ in range(150)] + ["z" * 300]
    texts = odd_texts()
    for word in words:
        often = [word] * rng.choice([3, 5, 40, 200, 1500])
        for _ in range(6):
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            variant = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            often += [variant.upper() if rng.random() < 0.1 else variant] * rng.choice([1, 5, 6, 30, 250])
        rng.shuffle(often)
        texts.append(rng.choice([" ", "œ", "1", "\n"]).join(often))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    assert sorted(map(tuple, group_variants(docs).collect()), key=lambda r: r[0]) == brute_force(texts)


def test_range_search_finds_all_pairs():
    rng = np.random.default_rng(14)
    words = [bytes(w) for w in rng.integers(97, 101, (900, 7), dtype=np.uint8)]
    points = letter_counts(words)
    found = {(int(a), int(b)) for x, y in range_search(points[:500], points[500:], 2) for a, b in zip(x, y)}
    distance = np.abs(points[:500, None].astype(int) - points[None, 500:]).sum(axis=2)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(distance <= 2))))


def test_texts_without_frequent_words(spark):
    docs = spark.createDataFrame([(t,) for t in odd_texts()], "text string")
    assert group_variants(docs).count() == 0
    assert group_variants(docs.limit(0)).count() == 0
