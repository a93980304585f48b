import random

import numpy as np

from storeline.llm.recurrent import GatedNetwork, sigmoid
from storeline.llm.toxicity import score_toxicity
from tests.llm.texts import odd_texts, prose


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(9)
    network = GatedNetwork(2)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    features = rng.normal(size=(3, 5, 2))
    features[0, 3:] = np.nan
    label = np.array([1, 0, 1])

    def loss():
        flat = features.reshape(-1, 2)
        at = np.arange(15).reshape(3, 5)
        p = network.probabilities(network.inputs(flat), at, ~np.isnan(features[:, :, 0])).astype(float)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    gradients = network.gradients(features, label)
    for name, weight in network.weights.items():
        for place in list(np.ndindex(weight.shape))[::7]:
            old = weight[place]
            weight[place] = old + 1e-2
            up = loss()
            weight[place] = old - 1e-2
            down = loss()
            weight[place] = old
            assert abs((up - down) / 2e-2 - gradients[name][place]) < 2e-3, (name, place)
    assert sigmoid(np.zeros(1))[0] == 0.5


def test_held_out_texts(spark):
    """Mild insults, inserted into random words, mark the toxic texts."""
    rng = random.Random(10)
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randrange(5, 200)).split(" ")
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * max(1, len(words) // 25)):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "moron", "clown"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(1000 + i, t) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(3, None), (5000, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, docs.where("doc_id < 400"), marks).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[400:]]
    assert np.mean(right) > 0.97
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1000] == scores[1001] == 0
    assert score_toxicity(docs.limit(3), docs, marks.limit(0)).agg({"score": "max"}).first()[0] == 0
    assert score_toxicity(docs.limit(0), docs, marks).count() == 0
