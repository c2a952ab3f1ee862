"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are trusted; everything else is a mixture in which a known
share (the class prior) is toxic too.  A linear classifier minimises the
non-negative positive-unlabelled risk: the loss of calling unlabelled text toxic
is corrected by what the toxic share would add to it, and the corrected part may
not fall below zero, which keeps the classifier from memorising the examples.

Texts are described by which words and word beginnings occur in them, so
inflected forms count as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.words import LOWER, PLAIN_BYTES, Block, RangeHasher, blocks, releasing
from sentiflow.session import ship_package

# Documents that training uses at most.
MOST_POSITIVE = 6_000
MOST_UNLABELLED = 12_000
FEATURE_BITS = 20
SELECTED = 1_024
BEGINNINGS = (4, 5, 6)  # bytes

# Packed feature numbers, their packed weights, and the bias.
Classifier = tuple[bytes, bytes, float]

_HASHER = RangeHasher(31)


def _occurrences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every word and word beginning, with repeats."""
    row = np.repeat(np.arange(len(block)), np.diff(block.first))
    values = _HASHER.bytes[LOWER[block.data]]
    shift = np.uint64(64 - FEATURE_BITS)
    rows, features = [row], [_HASHER.ranges(values, block.starts, block.ends) >> shift]
    for size in BEGINNINGS:
        longer = block.ends - block.starts > size
        begin = block.starts[longer]
        rows.append(row[longer])
        features.append((_HASHER.ranges(values, begin, begin + size) ^ np.uint64(size << 50)) >> shift)
    return np.concatenate(rows), np.concatenate(features).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows << FEATURE_BITS) | features)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], word_bytes=PLAIN_BYTES):
            rows, features = _distinct(*_occurrences(block))
            ends = np.searchsorted(rows, np.arange(len(block) + 1))
            part = batch.slice(block.row, len(block))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([part["positive"], part["unlabelled"], lists], names=["positive", "unlabelled", "features"])


def fit_classifier(
    rows: np.ndarray, features: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float,
    *, steps: int = 1000, rate: float = 0.1, decay: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Non-negative positive-unlabelled learning of a linear classifier.

    ``rows`` and ``features`` list what occurs in which document.  Returns the
    chosen features, their weights and the bias.
    """
    size = 1 << FEATURE_BITS
    n_positive, n_unlabelled = max(1, positive.sum()), max(1, unlabelled.sum())
    in_positive = np.bincount(features[positive[rows]], minlength=size) / n_positive
    in_unlabelled = np.bincount(features[unlabelled[rows]], minlength=size) / n_unlabelled
    noise = np.sqrt((in_positive + 1 / n_positive) / n_positive + (in_unlabelled + 1 / n_unlabelled) / n_unlabelled)
    chosen = np.sort(np.argsort(-(in_positive - in_unlabelled) / noise, kind="stable")[:SELECTED])
    used = np.full(size, -1)
    used[chosen] = np.arange(len(chosen))
    column = used[features]
    row, column = rows[column >= 0], column[column >= 0]
    weights, bias = np.zeros(len(chosen)), -1.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[column], len(positive)) + bias
        toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        # With the sigmoid loss, calling a document toxic costs `toxic` where it is not.
        slope = toxic * (1 - toxic)
        excess = toxic[unlabelled].mean() - prior * toxic[positive].mean()
        correction = unlabelled * slope / n_unlabelled - prior * positive * slope / n_positive
        if excess >= 0:
            change = correction - prior * positive * slope / n_positive
        else:
            change = -correction
        gradient = np.append(np.bincount(column, change[row], len(chosen)) + decay * weights, change.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return chosen, weights, bias


def _train(prior: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        lists = group["features"].chunk(0)
        rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        chosen, weights, bias = fit_classifier(
            rows, lists.flatten().to_numpy().astype(np.int64),
            group["positive"].to_numpy().astype(bool), group["unlabelled"].to_numpy().astype(bool), prior,
        )
        return pa.table({"features": [chosen.astype("<i4").tobytes()], "weights": [weights.astype("<f8").tobytes()], "bias": [float(bias)]})

    return run


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, weights, bias = model
        table = np.zeros(1 << FEATURE_BITS)
        table[np.frombuffer(chosen, "<i4")] = np.frombuffer(weights, "<f8")
        for batch in batches:
            scores = []
            for block in blocks(batch["text"], word_bytes=PLAIN_BYTES):
                rows, features = _occurrences(block)
                weighed = table[features] != 0
                rows, features = _distinct(rows[weighed], features[weighed])
                z = np.bincount(rows, table[features], len(block)) + bias
                scores.append(1 / (1 + np.exp(-np.clip(z, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["row", "score"])

    return run


def _uniform(key: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", prior: float | None = None
) -> Classifier | None:
    """Train the classifier in one task on a bounded sample.

    ``labels`` holds ids and labels; rows with label 1 are the toxic examples,
    and ``prior`` defaults to their share of all labelled ids.  At most
    ``MOST_POSITIVE`` examples and about ``MOST_UNLABELLED`` other texts, chosen
    by a hash of the id, are used.  Without toxic examples there is no classifier.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0))).first()
    if not n_toxic:
        return None
    prior = min(0.9, n_toxic / n_known) if prior is None else prior
    examples = known.where(F.col("toxic") == 1).where(_uniform(F.col("_id"), 1) < MOST_POSITIVE / n_toxic).limit(MOST_POSITIVE)
    share = MOST_UNLABELLED / max(1, docs.count())
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    chosen = rows.join(F.broadcast(examples), "_id", "left").select(
        F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int").alias("positive"),
        (_uniform(F.col("_id"), 2) < share).cast("int").alias("unlabelled"),
        "text",
    ).where("positive + unlabelled > 0")
    described = chosen.mapInArrow(releasing(_describe), "positive int, unlabelled int, features array<int>")
    fitted = described.withColumn("part", F.lit(0)).groupBy("part").applyInArrow(_train(prior), "features binary, weights binary, bias double").first()
    return (bytes(fitted.features), bytes(fitted.weights), fitted.bias) if fitted else None


def score_toxicity(docs: DataFrame, model: Classifier | None, *, text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, and ``score`` from 0 to 1 from its text alone.

    A null text counts as empty.  Without a classifier every score is 0.
    """
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].cast("string").alias("text"))
    if not model:
        return packed.select("row", F.lit(0.0).alias("score"))
    ship_package(docs.sparkSession)
    return packed.mapInArrow(releasing(_score(model)), packed.select("row").schema.add("score", "double"))


def held_out(id_col: Column) -> Column:
    """A fixed fifth of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of the held-out fifth are not used."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train_toxicity(docs.where(~held_out(F.col("doc_id"))), labels)
    return score_toxicity(docs, model).select(
        F.col("row.doc_id").alias("doc_id"), held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
