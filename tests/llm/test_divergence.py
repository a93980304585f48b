import random
import re
from collections import Counter

from storeline.llm.divergence import source_divergence
from tests.llm.texts import odd_texts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {65 + i: 97 + i for i in range(26)}


def brute_force(rows, least_texts, telling_terms):
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = [TERM.findall(text.translate(FOLD)) for text, _, _ in rows]
    result = []
    for lang in {r[1] for r in rows}:
        own = [i for i, r in enumerate(rows) if r[1] == lang]
        texts = Counter(t for i in own for t in set(terms[i]))
        kept = sorted(t for t, n in texts.items() if n >= least_texts)
        counts = {s: Counter(t for i in own if rows[i][2] == s for t in terms[i]) for s in {rows[i][2] for i in own}}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        by_source = {s: shares(c) for s, c in counts.items()}
        for a, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), b.encode(), b) for b, q in by_source.items() if b != a]
            telling = [(whole[t] - p[t], t.encode(), t) for t in kept if counts[a][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", telling, telling_terms)):
                result += [(lang, a, part, item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(found)[:most])]
    return sorted(result)


def test_distances_equal_brute_force(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcéßü漢", k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 40]))) for _ in range(150)]
    vocabulary += [v.upper() for v in vocabulary[:30]]
    rows = [(t, "en", "odd") for t in odd_texts()] + [("12 34", "xx", "a"), ("", "xx", "b"), (None, None, None)]
    for _ in range(700):
        source = rng.choice(["s1", "s1", "s1", "s2", "é", "", None])
        words = [vocabulary[int(len(vocabulary) * rng.random() ** (1.5 if source == "s1" else 2))] for _ in range(rng.randrange(60))]
        rows.append((rng.choice([" ", "-", ", "]).join(words), rng.choice(["de", "de", "fr", None]), source))
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    found = source_divergence(docs.selectExpr("*", "1 as rank", "2 as `a.b`"), 30, 7).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 30, 7)
    assert source_divergence(docs.limit(0)).count() == 0
