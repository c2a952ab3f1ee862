"""Models kept in tables give the results of models that are shipped whole."""

from __future__ import annotations

import numpy as np
import pytest

from sentiflow.operators import cnn
from sentiflow.operators.model import SentimentModel, TrainingSettings, fit


def test_large_models_score_like_small_ones(spark):
    rng = np.random.default_rng(2)
    weights = cnn.initial_dense(3, 4, 5, 1) | {"embedding": rng.normal(0, 1, (50, 3)).astype(np.float32)}
    small = SentimentModel.from_arrays(spark, weights)
    large = SentimentModel(small.weights, broadcast_bytes=100)
    # Half of the rows are padding only.
    ids = [rng.integers(0, 50, 6).tolist() if k % 2 else [0] * 6 for k in range(300)]
    rows = spark.createDataFrame(list(enumerate(ids)), "k int, features array<int>").repartition(3)
    for apply in ("transform", "encode"):
        expected, found = (dict(getattr(m, apply)(rows).collect()) for m in (small, large))
        assert len(found) == 300
        assert all(found[k] == pytest.approx(expected[k], abs=1e-6) for k in expected)
    assert large.transform(rows.limit(0)).count() == 0
    with pytest.raises(Exception, match="no embedding row for id 77"):
        large.transform(spark.createDataFrame([([77, 0],)], "features array<int>")).collect()


def test_partitioned_training_gives_the_same_weights(spark):
    # Made-up sequences: id 2 marks positive rows, id 3 negative ones.
    rng = np.random.default_rng(3)
    rows = [(i, i // 10, [2 + i % 2] * 2 + rng.integers(4, 30, 4).tolist() + [0] * 2, 1.0 - i % 2) for i in range(200)]
    train = spark.createDataFrame(rows, "idx long, batch_id long, features array<int>, label double")
    embedding = rng.normal(0, 0.3, (40, 3)).astype(np.float32)
    sizes = {"epochs": 1, "shards": 3, "filters": 4, "hidden": 3}
    whole = fit(train, embedding, TrainingSettings(**sizes), validation=train)
    parts = fit(train, embedding, TrainingSettings(**sizes, broadcast_bytes=100), validation=train)
    assert parts.history[0]["loss"] == pytest.approx(whole.history[0]["loss"], abs=1e-6)
    found = SentimentModel(parts.model.weights).arrays()
    assert all(np.array_equal(found[name], whole.weights[name]) for name in cnn.TENSORS)
