"""Training, saving with the vocabulary, and scoring raw text from saved files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.model import evaluate
from sentiflow.plans import jobs, model_queries, text_classifier, tweet_queries


def test_training_job_leaves_what_a_later_job_needs(spark, sf001, tmp_path):
    out = str(tmp_path / "training")
    model_queries.run_train_evaluate_job(spark, sf001, out)
    with pytest.raises(FileExistsError):
        model_queries.run_train_evaluate_job(spark, sf001, out)
    scored = model_queries.predict_split(spark.newSession(), sf001, out, "eval")
    metrics = spark.read.parquet(f"{out}/metrics").first()
    again = evaluate(scored, []).first()
    assert metrics.n == again.n and metrics.loss == pytest.approx(again.loss) and metrics.accuracy == pytest.approx(again.accuracy)
    labels = Counter(r.label for r in scored.select("label").collect())
    assert metrics.accuracy >= max(labels[0.0], labels[1.0]) / metrics.n
    history = spark.read.parquet(f"{out}/history").orderBy("epoch").collect()
    assert [h.epoch for h in history] == list(range(1, 11)) and history[-1].loss < history[0].loss

    tweets = spark.createDataFrame([("good day",), (None,), ("a " * 200,)], "tweet string")
    loaded = text_classifier.TextClassifier.load(spark, f"{out}/model")
    assert sorted(r.probability is None for r in loaded.score(tweets).collect()) == [False, True, True]


def test_saved_embedding_rows_have_their_words(spark, sf001):
    vocabulary = jobs._vocabulary(spark, sf001)
    words = {r.id: r.token for r in vocabulary.prepared.select("id", "token").collect()}
    rows = text_classifier.save_model_with_vocabulary(spark, sf001).collect()
    weights = model_queries.saved_model(spark, sf001).arrays()["embedding"]
    assert len(rows) == len(weights) and all(r.token == words.get(r.id) for r in rows)
    assert all(r.vector == weights[r.id].tolist() for r in rows)


def test_tweet_scores_add_up(spark, sf001):
    tweets = tweet_queries.tweets(spark, sf001)
    scored = model_queries.score_featurized_tweets(spark, sf001)
    days = text_classifier.daily_sentiment(spark, sf001).collect()
    n, total = scored.agg(F.count("probability"), F.sum("probability")).first()
    assert sum(d.n for d in days) == tweets.count() and sum(d.n_scored for d in days) == n
    assert sum(d.n_scored * (d.mean_probability or 0) for d in days) == pytest.approx(total)


def test_realigned_ids_equal_new_ones(spark, sf001):
    def key(r):
        return r.twitterid, r.ingested_at, None if r.features is None else tuple(r.features)

    realigned = Counter(map(key, tweet_queries.realign_old_features(spark, sf001).collect()))
    fresh = tweet_queries.pad_sequences(spark, sf001)
    fresh = Counter(map(key, fresh.toDF(*["features" if t.startswith("array") else c for c, t in fresh.dtypes]).collect()))
    # The word with old id 0 looks like padding where it ends a tweet.
    assert sum((realigned - fresh).values()) <= 0.01 * sum(fresh.values())


def test_python_cleaning_equals_the_column_expression(spark, sf001):
    def key(r):
        return r.twitterid, r.ingested_at, r.cleaned

    assert Counter(map(key, tweet_queries.cleaned_records(spark, sf001).collect())) == Counter(
        map(key, tweet_queries.clean_text(spark, sf001).collect())
    )
