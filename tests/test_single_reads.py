"""Slow work is done once per row and shared out over tasks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.model import TrainingSettings
from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans import model_queries
from sentiflow.plans.featurize import featurize
from sentiflow.streaming import incremental


@pytest.fixture
def vocabulary(spark):
    # Made-up words and vectors.
    lines = [(i + 1, " ".join([f"word{i}"] + [str(i / 10)] * 25)) for i in range(5)]
    return VectorVocabulary(spark.createDataFrame(lines, "line_no bigint, line string"))


@pytest.mark.parametrize("validate, passes", [(False, 1), (True, 2)])
def test_training_parses_each_split_once(spark, tmp_path, monkeypatch, vocabulary, validate, passes):
    line = json.dumps({"features": [2, 3] + [0] * 138, "sentiment": 4})
    rows = [(f"features/{split}/a.json", i, line) for split in ("train", "dev") for i in range(1, 13)]
    spark.createDataFrame(rows, "path string, line_no bigint, line string").write.parquet(str(tmp_path / "feature_lines.parquet"))
    parsed = spark.sparkContext.accumulator(0)
    valid_lines = model_queries.valid_lines

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    def counted_lines(*args):
        records = valid_lines(*args)
        return records.mapInArrow(counted, records.schema)

    monkeypatch.setattr(model_queries, "valid_lines", counted_lines)
    settings = TrainingSettings(epochs=1, shards=2, filters=3, hidden=2)
    run = model_queries.train(spark, str(tmp_path), vocabulary, validate=validate, settings=settings)
    assert len(run.history) == 1
    # The training split takes one pass over the records, the dev split another.
    assert parsed.value == passes * len(rows)


def test_rows_of_one_arriving_file_are_shared_out(spark, tmp_path, monkeypatch, vocabulary):
    # Made-up tweets, all in one file.
    tweets = spark.range(200).selectExpr(
        "id AS twitterid", "4L AS sentiment", "'' AS date", "'' AS querytype", "'' AS userid",
        "concat('word1 word', id) AS tweet", "'train' AS split", "timestamp'2020-01-01' AS ingested_at",
    )
    tweets.coalesce(1).write.parquet(str(tmp_path / "source"))
    tasks = []

    def watched(rows, *args):
        tasks.append(rows.select(F.spark_partition_id()).distinct().count())
        return featurize(rows, *args)

    monkeypatch.setattr(incremental, "featurize", watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = str(tmp_path / "out")
        incremental.featurize_arrivals(spark, str(tmp_path / "source"), vocabulary, out, str(tmp_path / "progress")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 1 and tasks[0] > 1
    assert incremental.read_incremental_features(spark, out).select("twitterid").distinct().count() == 200
