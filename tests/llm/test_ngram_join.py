import random

from storeline.llm import ngram_join
from storeline.llm.ngram_join import keep_one_of_each, link_similar
from tests.llm.texts import FOLD, WORD, edited, odd_texts, prose


def brute_force(rows):
    """Set sizes and components from all pairs of documents."""
    sets, root = {}, {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(FOLD))
        grams = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        sets.setdefault(doc_id, []).append(grams)
        root[doc_id] = doc_id

    def find(x):
        return x if root[x] == x else find(root[x])

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if any(x and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(s), find(d)) for d in ids for s in sets[d])


def make_rows():
    rng = random.Random(5)
    texts = odd_texts() + ["two WORDS", "SAME text here"]
    common = prose(rng, 60)
    for _ in range(12):
        first = prose(rng, rng.randrange(30, 200), 5000)
        texts += [first, first.upper(), *(edited(rng, first, rng.randrange(12)) for _ in range(6))]
        texts.append(f"{prose(rng, 50, 5000)} {common}")
    hot = prose(rng, 150, 5000)
    texts += [edited(rng, hot, rng.randrange(9)) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    rows = make_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows)
    assert sorted(map(tuple, link_similar(docs).collect())) == expected
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert kept == {c for _, _, c in expected}
    monkeypatch.setattr(ngram_join, "BLOCK", 20)  # large groups are split into pairs of blocks
    assert sorted(map(tuple, link_similar(docs).collect())) == expected


def test_missing_and_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, link_similar(docs).collect()), key=str)
    assert found == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None)]
    assert sorted((r.doc_id for r in keep_one_of_each(docs).collect()), key=str) == [1, None]
    assert link_similar(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_keep_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    one, two = " ".join(words[:30]), " ".join(words[30:])
    rows = [(1, one), (1, two), (2, one + " end"), (3, two + " end"), (4, "something else entirely that is alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in link_similar(docs).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}
    assert sorted(r.text for r in keep_one_of_each(docs).collect()) == sorted([one, two, rows[4][1]])
