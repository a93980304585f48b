import numpy as np

from storeline.llm import top_scores
from storeline.llm.top_scores import top_inner_products

VECTORS = "vec_id long, embedding array<float>, score int"


def brute_force(rows, k):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64) for i, v, _ in rows}
    result = []
    for query in [i for i in whole if i % 10 == 0]:
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in whole if i != query)[:k]
        result += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(result)


def test_results_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=7).tolist(), 0) for i in range(300)]
    rows += [(1000 + i, rows[3][1], 0) for i in range(50)]  # many ties
    odd = [(2000, None, 0), (2010, [], 0), (2020, [1.0, None], 0), (2030, [float("nan")] * 7, 0), (2040, [float("inf")] * 7, 0), (None, [1.0] * 7, 0)]
    vectors = spark.createDataFrame(rows + rows[:5] + odd, VECTORS)
    queries = vectors.where("vec_id % 10 = 0")
    expected = brute_force(rows, 5)
    assert sorted(map(tuple, top_inner_products(vectors, queries).collect())) == expected
    monkeypatch.setattr(top_scores, "QUERIES", 9)  # queries in several blocks
    assert sorted(map(tuple, top_inner_products(vectors, queries).collect())) == expected


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0], 0), (1, [-2.0], 0), (2, [3.0, 9.0], 0)], VECTORS)
    found = top_inner_products(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 3 * 256 * 256), (1, -2 * 256 * 256)]
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert top_inner_products(vectors.limit(0), vectors).count() == 0
