import random
import re

from storeline.llm.decontaminate import contamination, decontaminate, verbatim_matches
from tests.llm.texts import FOLD, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(texts, items, window):
    words = lambda t: WORD.findall((t or "").translate(FOLD))
    result = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            size = min(window, len(asked))
            windows = {tuple(asked[k : k + size]) for k in range(len(asked) - size + 1)} if size else set()
            for k in range(len(own) - size + 1 if size else 0):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item_id)
        result.append((len(own), len(hit), sorted(found)))
    return result


def test_matches_equal_a_brute_force_search(spark):
    rng = random.Random(3)
    items = [(str(i), prose(rng, rng.randrange(1, 40), 60)) for i in range(30)] + [("x", None), ("y", ""), ("3", "W1, w2!")]
    texts = odd_texts() + [prose(rng, 300, 60) for _ in range(40)]
    for i in range(0, 30, 2):
        texts.append(f"{prose(rng, 20)} {items[i][1].upper().replace(' ', '-')} {prose(rng, 9)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = brute_force(texts, items, 6)
    for block_bytes in (1 << 20, 500):  # in one pass, and in several
        found = contamination(verbatim_matches(docs, benchmark, 6, block_bytes)).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r.item_ids) for r in found] == expected
    clean = {r.doc_id for r in decontaminate(docs, benchmark, 6).collect()}
    assert clean == {i for i, e in enumerate(expected) if not e[1]}
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_longest_match_has_its_place(spark):
    docs = spark.createDataFrame([(1, "x y a b c d e f z")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(9, "q a b c d e f r")], "item_id int, text string")
    (match,) = verbatim_matches(docs, benchmark, 3).first().matches
    assert (match.item_id, match.item_start, match.doc_start, match.n_words) == ("9", 1, 2, 6)
