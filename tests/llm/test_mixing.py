import random

import pytest

from storeline.llm.mixing import mix_sources, training_order
from tests.llm.texts import DOCUMENTS, WORD, odd_texts, prose


def shared_out(sizes: list[int], budget: float) -> list[float]:
    """Targets by sharing again and again what sources can't give."""
    weight = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    target, left, open_ = [0.0] * len(sizes), budget, set(range(len(sizes)))
    while left > 1e-9 and open_:
        level = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if target[i] + weight[i] * level >= 2 * sizes[i]}
        for i in open_ if not full else full:
            given = weight[i] * level if not full else 2 * sizes[i] - target[i]
            target[i] += given
            left -= given
        open_ -= full
        if not full:
            break
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, t, "en", None) for i, t in enumerate(odd_texts())]
    for i in range(600):
        rows.append((100 + i, prose(rng, rng.randrange(60)), "en", rng.choice(["a", "a", "a", "B", "é", "z", ""])))
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as TARGET")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    assert {(r.doc_id, r["size"]) for r in mixed} == {(r[0], len(WORD.findall(r[1] or ""))) for r in rows}
    sources = sorted({r[3] for r in rows if r[3] is not None}) + [None]
    sizes = [sum(r["size"] for r in mixed if r.source == s) for s in sources]
    for source, size, target in zip(sources, sizes, shared_out(sizes, 1.5 * sum(sizes))):
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    again = {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.taken) for r in mixed}


def test_training_order_repeats_documents(spark):
    docs = spark.createDataFrame([(i, "a b c d", "en", "s" if i % 2 else "t") for i in range(40)], DOCUMENTS)
    mixed = mix_sources(docs)
    order = training_order(mixed).collect()
    assert sum(r.taken for r in order) == sum(r.taken for r in mixed.collect())
    times = [r.virtual_finish for r in order]
    assert times == sorted(times) and {r["pass"] for r in order} == {0, 1}
    assert mix_sources(docs.limit(0)).count() == 0
