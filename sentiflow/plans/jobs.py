"""Batch jobs that read a catalog folder and write files.

Each ``run_*`` function writes to an explicit path.  The matching query
function writes to a fresh folder under the session's shared scratch root and
reads the result back, so that what it returns is what a later job would read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans.featurize import featurize
from sentiflow.session import new_scratch_path
from sentiflow.sources import sinks
from sentiflow.sources.catalog import drop_fields, read_raw_tweets, read_table
from sentiflow.sources.labelled_csv import parse_csv_lines, parse_labelled_csv
from sentiflow.sources.word_vectors import parse_vector_lines
from sentiflow.sources.text_lines import read_numbered_lines


def _vocabulary(spark: SparkSession, base: str) -> VectorVocabulary:
    return VectorVocabulary(read_table(spark, base, "vector_lines"))


# --- featurize the tweet table ------------------------------------------------


def featurize_table(spark: SparkSession, base: str) -> DataFrame:
    """Label, split and 140 aligned ids per row of the tweet table (not written)."""
    tweets = drop_fields(read_raw_tweets(spark, base), ["twitterid", "date", "querytype", "userid"])
    return featurize(tweets, _vocabulary(spark, base)).select("sentiment", "features", "split")


def run_featurize_table_job(spark: SparkSession, base: str, output: str | Mapping[str, str], *, mode: str = "errorifexists") -> None:
    """Featurize the tweet table and write JSON-lines feature files per split."""
    sinks.write_features(featurize_table(spark, base), output, mode=mode)


def featurize_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the tweet-table job into a fresh folder and read the files back."""
    out = new_scratch_path(spark, "table-features")
    run_featurize_table_job(spark, base, out)
    return sinks.read_written_features(spark, out)


# --- featurize labelled CSV files ---------------------------------------------


def featurize_csv(spark: SparkSession, base: str) -> DataFrame:
    """Label, split and 140 aligned ids per record of the labelled CSV files."""
    records = parse_labelled_csv(read_table(spark, base, "csv_files")).select("split", "sentiment", "tweet")
    return featurize(records, _vocabulary(spark, base)).select("split", "sentiment", "features")


def run_featurize_splits_job(spark: SparkSession, base: str, output: str | Mapping[str, str], *, mode: str = "errorifexists") -> None:
    """Featurize the labelled CSV files and write JSON-lines files per split."""
    sinks.write_features(featurize_csv(spark, base), output, mode=mode)


def featurize_splits_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the CSV job into a fresh folder and read the files back."""
    out = new_scratch_path(spark, "csv-features")
    run_featurize_splits_job(spark, base, out)
    return sinks.read_written_features(spark, out).select("split", "sentiment", "features")


def run_featurize_large_csv_job(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Featurize labelled CSV files stored as lines and publish feature files per split.

    Returns the records that were written, with file and position.  They are stored
    once under the session's scratch root, from which the feature files are written.
    """
    records = parse_csv_lines(read_table(spark, base, "csv_lines"))
    split = F.regexp_extract("path", r"(?:^|/)labelled_lines/([^/]+)/", 1).alias("split")
    features = featurize(records.select("path", "record_no", split, "sentiment", "tweet"), _vocabulary(spark, base))
    kept = new_scratch_path(spark, "csv-records")
    features.write.parquet(kept)
    stored = spark.read.schema(features.schema).parquet(kept)
    sinks.write_features(stored, output)
    return stored


def featurize_large_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Features of every record of the labelled CSV files, published to a fresh folder."""
    return run_featurize_large_csv_job(spark, base, new_scratch_path(spark, "csv-line-features"))


# --- vector files ---------------------------------------------------------------


def run_prepare_vectors_job(spark: SparkSession, base: str, output: str, *, mode: str = "errorifexists") -> DataFrame:
    """Write the aligned vector file and return its rows ``(id, token, vector)``."""
    prepared = _vocabulary(spark, base).prepared
    sinks.write_word_vectors(prepared, output, mode=mode)
    return prepared.select("id", "token", "vector")


def prepare_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Prepare the vector file in a fresh folder and read it back."""
    out = new_scratch_path(spark, "prepared-vectors")
    run_prepare_vectors_job(spark, base, out)
    lines = read_numbered_lines(spark, out).select(F.col("line_index").alias("id"), "line")
    parsed = parse_vector_lines(lines)
    return parsed.select(F.col("id").cast("int").alias("id"), "token", "vector")


def run_vocabulary_file_job(spark: SparkSession, base: str, output: str, *, mode: str = "errorifexists") -> DataFrame:
    """Write the word list of the vector file; return its ``(id, token)`` rows."""
    words = _vocabulary(spark, base).word_list()
    sinks.write_vocabulary(words, output, mode=mode)
    return words


def vocabulary_file_job(spark: SparkSession, base: str) -> DataFrame:
    """The word list of the vector file, written to a fresh folder."""
    out = new_scratch_path(spark, "word-list")
    return run_vocabulary_file_job(spark, base, out)


def read_vocabulary_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the word list, then read it back as ``(id, token)``."""
    out = new_scratch_path(spark, "word-list")
    run_vocabulary_file_job(spark, base, out)
    return sinks.read_vocabulary(spark, out)
