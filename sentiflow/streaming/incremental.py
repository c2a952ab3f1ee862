"""Incremental featurizing and scoring with Structured Streaming.

Both jobs read new files of a table folder as a stream, with a checkpoint
that records which files earlier runs have processed, and run until all
available input is done (``availableNow``), then stop.  A restart with the
same checkpoint resumes where the last run stopped; a run with no new files
adds nothing.

Featurizing regroups token ids per row, an aggregation a streaming append
query would reject, so each micro-batch is processed as a batch DataFrame in
``foreachBatch``.  Every micro-batch writes to its own folder, named by its
batch id, in overwrite mode: a micro-batch replayed after a failure replaces
its own earlier output instead of appending a second copy.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators.model import SentimentModel
from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans.featurize import featurize
from sentiflow.sources.feature_files import feature_lines, invalid_lines, valid_records

TWEET_SCHEMA = (
    "twitterid bigint, sentiment bigint, date string, querytype string, userid string, "
    "tweet string, split string, ingested_at timestamp"
)
FEATURE_LINE_SCHEMA = "path string, line_no bigint, line string"
INCREMENTAL_FEATURES_SCHEMA = "twitterid bigint, ingested_at timestamp, sentiment bigint, features array<int>"
# Microseconds survive the round trip through JSON text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _start(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _batch_folder(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """The folder of a batch, apart from those of runs with another checkpoint.

    Batch numbers start again with every new checkpoint; the query id stored in
    it does not repeat.
    """
    query = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"run={query}/batch={batch_id}"


def featurize_arrivals(
    spark: SparkSession,
    source: str,
    vocabulary: VectorVocabulary,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Featurize tweet files arriving under ``source``; returns the running query.

    Output: JSON-lines feature files under ``output/run=<id>/batch=<n>/split=<name>/``
    holding twitterid, ingested_at, sentiment and features.  Call
    ``awaitTermination()`` on the result to wait for the run to finish.
    """
    reader = spark.readStream.schema(TWEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file is read by few tasks, whatever its size; the text work takes longer.
        rows = batch.select("twitterid", "ingested_at", "sentiment", "tweet", "split").hint("rebalance")
        feats = featurize(rows, vocabulary)
        (
            feats.select("twitterid", "ingested_at", "sentiment", "features", "split")
            .write.mode("overwrite")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .partitionBy("split")
            .json(f"{output.rstrip('/')}/{_batch_folder(spark, checkpoint, batch_id)}")
        )

    return _start(stream, handle, checkpoint, "featurize_arrivals")


def read_incremental_features(spark: SparkSession, output: str) -> DataFrame:
    """All rows written by :func:`featurize_arrivals` so far."""
    return (
        spark.read.schema(INCREMENTAL_FEATURES_SCHEMA)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(output)
        .select("twitterid", "ingested_at", "sentiment", "features", "split")
    )


def score_arrivals(
    spark: SparkSession,
    source: str,
    model: SentimentModel,
    scores: str,
    quarantine: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score feature-line files arriving under ``source``.

    Valid lines are scored with ``model`` and appended to the Parquet table
    ``scores`` (path, line_no, probability); invalid lines go to
    ``quarantine`` with their reason.  The model is shipped to executors once
    per run.
    """
    reader = spark.readStream.schema(FEATURE_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    model.arrays()

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(spark, checkpoint, batch_id)
        classified = feature_lines(batch).persist()
        records = valid_records(classified).select("path", "line_no", "features")
        model.transform(records).write.mode("overwrite").parquet(f"{scores.rstrip('/')}/{folder}")
        invalid_lines(classified).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/{folder}")
        classified.unpersist()

    return _start(stream, handle, checkpoint, "score_arrivals")


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    """All scores appended by :func:`score_arrivals` so far."""
    return spark.read.schema("path string, line_no bigint, probability double").parquet(scores)


__all__ = [
    "featurize_arrivals",
    "read_incremental_features",
    "score_arrivals",
    "read_scores",
]
