"""Jobs over the labelled CSV files of a catalog folder (table ``csv_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources.catalog import read_table
from sentiflow.sources.labelled_csv import parse_labelled_csv


def labelled_records(spark: SparkSession, base: str) -> DataFrame:
    return parse_labelled_csv(read_table(spark, base, "csv_files"))


def read_labelled_csv(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment and tweet of every CSV record, with file, position and split."""
    return labelled_records(spark, base).select("path", "record_no", "split", "sentiment", "tweet")


def csv_label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Records per split and sentiment, empty labels counted as null."""
    return labelled_records(spark, base).groupBy("split", "sentiment").agg(F.count(F.lit(1)).alias("n"))
