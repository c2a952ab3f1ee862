"""Prepare a text corpus for language-model training, stage by stage.

Toxic documents, near copies and benchmark leaks are removed, the sources are
mixed to their target weights, and the result is written as token files.  Each
stage takes the session, the documents that the stage before it kept, and the
folder of the side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.benchmark_leaks import find_benchmark_leaks
from sentiflow.llm.components import stored
from sentiflow.llm.near_duplicates import group_near_duplicates
from sentiflow.llm.source_mix import mix_sources
from sentiflow.llm.token_files import token_file_index
from sentiflow.llm.toxicity import held_out, score_toxicity, train_toxicity


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``row`` with a ``key`` from id and text, so that texts that share an id are told apart."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier scores below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train_toxicity(docs.where(~held_out(F.col("doc_id"))), labels)
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    keyed = _keyed(docs)
    groups = group_near_duplicates(keyed, id_col="key", shingle=3, max_bits=2)
    members = groups.select("key", "component_id").distinct().join(keyed.select("key", "row.doc_id").distinct(), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark item is found."""
    keyed = _keyed(docs)
    leaks = find_benchmark_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    return keyed.join(stored(leaks.select("key").distinct(), "leaks"), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files; a row per document with its place in them."""
    return token_file_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
