import random

import numpy as np

from storeline.llm.fm_index import FullTextIndex
from storeline.llm.substrings import remove_repeats
from tests.llm.texts import WORD, edited, odd_texts, prose


def test_index_finds_all_places():
    rng = np.random.default_rng(7)
    text = np.append(rng.integers(1, 4, 700), 0).astype(np.uint32)
    index = FullTextIndex(text, 5)
    patterns = np.array([text[a : a + 6] for a in range(0, 690, 3)])
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        places = [p for p in range(len(text) - 5) if (text[p : p + 6] == pattern).all()]
        assert sorted(index.places[a:b].tolist()) == places
    first = index.first_places(patterns)
    assert all((text[p : p + 6] == q).all() and p <= a for p, q, a in zip(first, patterns, range(0, 690, 3)))
    low, high = index.search(np.full((1, 6), 4))
    assert low[0] == high[0]


def brute_force(rows, window):
    seen, lost = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone |= set(range(k, k + window))
            seen.add(run)
        lost[doc_id] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    return lost


def test_repeats_equal_brute_force(spark):
    rng = random.Random(8)
    passages = [prose(rng, rng.randrange(15, 120), 3000) for _ in range(12)]
    texts = odd_texts() + ["loop " * 90, passages[0], passages[0]]
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else prose(rng, rng.randrange(60), 3000) for _ in range(5)]
        texts.append(edited(rng, "\n".join(parts), rng.randrange(4)))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    docs.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/texts-{rng.random()}")
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(spark.read.parquet(path)).collect()}
    assert found == brute_force(rows, 20)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()), key=str)
    assert found == [(5, 0), (5, 0), (7, 25), (None, 25)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_result_doesn_t_depend_on_file_splits(spark, small_dir):
    """Spark cuts files by the number of cores, which changes as executors come and go."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs.repartition(3).write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/splits-{random.random()}")
    docs = spark.read.parquet(path)
    setting = "spark.sql.files.minPartitionNum"
    results = []
    for before, after in ((1, 1), (1, 40), (40, 2)):
        spark.conf.set(setting, before)
        left = remove_repeats(docs)
        spark.conf.set(setting, after)
        results.append(sorted(left.collect()))
    spark.conf.unset(setting)
    assert results[0] == results[1] == results[2]
