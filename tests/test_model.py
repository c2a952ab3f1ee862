"""Classifier arithmetic, scoring on Spark, saving and training."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from sentiflow.operators import cnn
from sentiflow.operators.model import SentimentModel, TrainingSettings, evaluate, fit


def fixture_weights():
    """Dimension 2, two filters; the scoring example worked by hand."""
    return {
        "embedding": np.array([[0, 0], [0.5, 0.5], [1, 0], [0, 1], [-1, 1], [0, 0]], np.float32),
        "conv_kernel": np.array([[1, 0], [0, 1], [0, 1], [1, -1]], np.float32),
        "conv_bias": np.array([0, 0.25], np.float32),
        "hidden_kernel": np.eye(2, dtype=np.float32),
        "hidden_bias": np.zeros(2, np.float32),
        "output_kernel": np.array([[1], [-1]], np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def test_scores_match_hand_computation(spark):
    model = SentimentModel.from_arrays(spark, fixture_weights())
    rows = spark.createDataFrame(
        [(1, [2, 3, 0, 0], 1.0), (2, [4, 1, 0, 0], 0.0), (3, [0, 0, 0, 0], 1.0)],
        "k int, features array<int>, label double",
    )
    scored = {r.k: r.probability for r in model.transform(rows).collect()}
    assert scored == pytest.approx({1: 0.679179, 2: 0.320821, 3: 0.437823}, abs=1e-6)
    docs = {r.k: r.doc_vector for r in model.encode(rows.drop("label")).collect()}
    assert docs[1] == pytest.approx([2, 1.25]) and docs[3] == pytest.approx([0, 0.25])
    metrics = evaluate(model.transform(rows), []).first()
    assert metrics.loss == pytest.approx(0.533227, abs=1e-6)
    assert metrics.accuracy == pytest.approx(2 / 3)


def test_unknown_id_fails(spark):
    model = SentimentModel.from_arrays(spark, fixture_weights())
    rows = spark.createDataFrame([([9, 0, 0, 0],)], "features array<int>")
    with pytest.raises(Exception, match="no embedding row"):
        model.transform(rows).collect()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    dense = {k: v + rng.normal(0, 0.1, v.shape) for k, v in cnn.initial_dense(3, 4, 5, 1).items()}
    emb = rng.normal(0, 1, (7, 3))
    ids = rng.integers(0, 7, (4, 6))
    y = np.array([0.0, 1.0, 0.5, 1.0])
    _, demb, grads = cnn.loss_and_gradients(emb, dense, ids, y)

    def numeric(arr):
        out = np.zeros_like(arr)
        for i in np.ndindex(arr.shape):
            old = arr[i]
            arr[i] = old + 1e-6
            hi = cnn.loss_and_gradients(emb, dense, ids, y)[0]
            arr[i] = old - 1e-6
            lo = cnn.loss_and_gradients(emb, dense, ids, y)[0]
            arr[i] = old
            out[i] = (hi - lo) / 2e-6
        return out

    assert np.abs(numeric(emb) - demb).max() < 1e-7
    for name, g in grads.items():
        assert np.abs(numeric(dense[name]) - g).max() < 1e-7


def test_save_load_round_trip(spark, tmp_path):
    model = SentimentModel.from_arrays(spark, fixture_weights())
    path = str(tmp_path / "model")
    model.save(path)
    with pytest.raises(Exception):
        model.save(path)
    loaded = SentimentModel.load(spark, path)
    for name, arr in fixture_weights().items():
        assert np.array_equal(loaded.arrays()[name], arr)


def test_training_lowers_loss_on_separable_data(spark):
    # Made-up sequences: id 2 marks positive rows, id 3 negative ones.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        positive = i % 2 == 0
        seq = [2 if positive else 3] * 4 + rng.integers(4, 10, 4).tolist() + [0] * 12
        rows.append((i, i // 50, seq, 1.0 if positive else 0.0))
    train = spark.createDataFrame(rows, "idx long, batch_id long, features array<int>, label double").repartition(3)
    embedding = rng.normal(0, 0.3, (10, 4)).astype(np.float32)
    settings = TrainingSettings(epochs=3, shards=3, filters=6, hidden=5)
    run = fit(train, embedding, settings, validation=train.select("label", "features"))
    losses = [h["loss"] for h in run.history]
    assert losses[-1] < losses[0]
    again = fit(train, embedding, settings)
    assert all(np.array_equal(again.weights[k], run.weights[k]) for k in run.weights)


def test_pipeline_stages(spark):
    from pyspark.ml import Pipeline

    from sentiflow.operators.model import SentimentClassifier

    # Made-up sequences for the test: id 2 marks positive rows.
    rows = [(i, i // 10, [2 if i % 2 == 0 else 3] * 4 + [0] * 4, 1.0 if i % 2 == 0 else 0.0) for i in range(40)]
    train = spark.createDataFrame(rows, "idx long, batch_id long, features array<int>, label double")
    embedding = np.random.default_rng(5).normal(0, 0.3, (4, 3)).astype(np.float32)
    stage = SentimentClassifier(embedding, TrainingSettings(epochs=1, filters=3, hidden=2))
    fitted = Pipeline(stages=[stage]).fit(train)
    scored = fitted.transform(train.select("idx", "features")).collect()
    assert len(scored) == 40 and all(0.0 <= r.probability <= 1.0 for r in scored)


def test_training_work_does_not_grow_with_padding():
    # Made-up sequences of eight ids, padded to two lengths.
    rng = np.random.default_rng(4)
    dense = cnn.initial_dense(3, 50, 5, 1)
    emb = rng.normal(0, 1, (30, 3))
    texts = rng.integers(1, 30, (20, 8))
    y = np.tile([0.0, 1.0], 10)

    def run(padding):
        ids = np.pad(texts, ((0, 0), (0, padding)))
        tracemalloc.start()
        loss, demb, grads = cnn.loss_and_gradients(emb, dense, ids, y)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak, loss, demb, grads

    short, long = run(4), run(4000)
    assert long[0] < short[0] + 2_000_000
    assert long[1] == pytest.approx(short[1]) and np.allclose(long[2], short[2])
    assert all(np.allclose(long[3][name], short[3][name]) for name in short[3])


def test_scoring_work_does_not_grow_with_padding():
    # Made-up sequences of eight ids, padded to two lengths.
    rng = np.random.default_rng(4)
    weights = cnn.initial_dense(3, 50, 5, 1) | {"embedding": rng.normal(0, 1, (30, 3))}
    texts = rng.integers(1, 30, (20, 8))

    def run(padding):
        ids = np.pad(texts, ((0, 0), (0, padding)))
        tracemalloc.start()
        scores = cnn.probabilities(weights, ids)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak, scores

    short, long = run(4), run(4000)
    assert long[0] < short[0] + 2_000_000
    assert np.allclose(long[1], short[1], atol=1e-12)
