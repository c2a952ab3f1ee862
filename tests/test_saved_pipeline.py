"""A pipeline from text to probability, saved and loaded as one."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from sentiflow.operators.model import SentimentClassifierModel, SentimentModel
from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans.featurize import TweetFeaturizer
from sentiflow.sources.catalog import read_raw_tweets, read_table


def test_loaded_pipeline_scores_the_same(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    tweets = read_raw_tweets(spark, base).where("tweet is not null").select("twitterid", "tweet")
    featurizer = TweetFeaturizer(VectorVocabulary(read_table(spark, base, "vector_lines")), truncate=True)
    scorer = SentimentClassifierModel(SentimentModel(read_table(spark, base, "model_weights")))
    pipeline, path = PipelineModel([featurizer, scorer]), str(tmp_path / "pipeline")
    pipeline.save(path)
    loaded = PipelineModel.load(path)
    assert loaded.stages[0].getOrDefault("truncate") and [s.uid for s in loaded.stages] == [s.uid for s in pipeline.stages]

    def scores(model):
        return sorted((r.twitterid, r.tweet, r.probability) for r in model.transform(tweets).collect())

    expected = scores(pipeline)
    assert expected and scores(loaded) == expected
    with pytest.raises(Exception, match="exist"):
        pipeline.save(path)
