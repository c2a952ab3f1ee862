"""Scoring and training with embeddings too large to ship to every task.

The embedding stays in a table.  A block of records to score, or a shard of
training examples, gets only the rows whose ids occur in it, by a join on the
id; the other tensors are small and are shipped whole.  Tables that a later step
reads again are checkpointed, so losing an executor costs one step at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators import cnn
from sentiflow.operators.model import (
    CHANGES_SCHEMA,
    Parameters,
    SentimentModel,
    TrainingSettings,
    frame_to_weights,
    lists,
    mean_changes,
    outputs,
    shard_changes,
    weights_to_frame,
    whole_batches,
)
from sentiflow.session import scratch_root, ship_package

# Records scored together are 2 to this power; they share the rows fetched for them.
_BLOCK_BITS = 12


def _used_rows(records: DataFrame, group: str, ids_col: str) -> DataFrame:
    """The embedding rows that each group of records uses, once each."""
    return records.select(group, F.explode(F.array_distinct(ids_col)).alias("row")).distinct()


def _local_ids(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions of ``ids`` in the sorted ``rows``."""
    places = np.searchsorted(rows, ids)
    found = places < len(rows)
    found[found] = rows[places[found]] == ids[found]
    if not found.all():
        raise ValueError(f"no embedding row for id {int(ids[~found][0])}")
    return places


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(-1, width)


def apply_large_model(records: DataFrame, ids_col: str, weights: DataFrame, output: str, schema: str) -> DataFrame:
    """Replace ``ids_col`` with the model's ``output``; ``schema`` is that of the result."""
    spark = records.sparkSession
    ship_package(spark)
    scratch_root(spark)
    shipped = spark.sparkContext.broadcast(frame_to_weights(weights, cnn.DENSE_TENSORS))
    # Blocks are runs of rows, so equal records never pile up in one of them.
    blocks = records.withColumn("_block", F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)).checkpoint()
    embedding = weights.where("tensor = 'embedding'").select("row", "vals").dropDuplicates(["row"])
    fetched = _used_rows(blocks, "_block", ids_col).join(embedding, "row").select(F.col("_block").alias("_user"), "row", "vals")
    keep = [c for c in records.columns if c != ids_col]

    def score(block: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row").combine_chunks()
        dense = shipped.value
        features = block[ids_col].combine_chunks()
        width = dense["conv_kernel"].shape[0] // 2
        vectors = _matrix(rows["vals"].combine_chunks(), width)
        local = _local_ids(rows["row"].to_numpy(), features.flatten().to_numpy(zero_copy_only=False))
        sequences = pa.ListArray.from_arrays(_offsets(features), pa.array(local))
        return pa.table([block[c] for c in keep] + [outputs({**dense, "embedding": vectors}, sequences, output)], names=[*keep, output])

    return blocks.groupBy("_block").cogroup(fetched.groupBy("_user")).applyInArrow(score, schema)


def _offsets(features: pa.Array) -> pa.Array:
    lengths = features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def _shard_trainer(shipped, adam: cnn.AdamSettings):
    """Train on a shard: first come the embedding rows it uses, then its examples in order."""

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense, vocabulary, t = shipped.value
        width = 3 * dense.w.shape[1]
        rows, states = [np.zeros(0, np.int32)], [np.zeros((0, width), np.float32)]
        for table in tables:
            n = table.num_rows - table.column("row").null_count
            rows.append(table.column("row").slice(0, n).to_numpy())
            states.append(_matrix(table.column("state").slice(0, n), width))
            if n == table.num_rows:
                continue
            own = np.concatenate(rows)
            start = dense.with_embedding(np.concatenate(states))
            names = np.concatenate([own, vocabulary + np.arange(len(dense.w))])
            parts = whole_batches(chain([table.slice(n)], tables))
            local = ([(_local_ids(own, ids), labels) for ids, labels in part] for part in parts)
            yield from shard_changes(start, t, local, adam, names)

    return run


class TableParameters:
    """Parameters whose embedding rows, with both Adam moments, are a table ``(row, state)``.

    Every average shuffles the examples again, next to the rows they use.
    """

    def __init__(self, embedding: np.ndarray | DataFrame, dense: dict[str, np.ndarray], examples: DataFrame, settings: TrainingSettings) -> None:
        self.spark, self.settings = examples.sparkSession, settings
        scratch_root(self.spark)
        if not isinstance(embedding, DataFrame):
            ids = pa.array(np.arange(len(embedding), dtype=np.int32))
            embedding = self.spark.createDataFrame(pa.table({"id": ids, "vector": lists(embedding.astype(np.float32))}))
        self.width = dense["conv_kernel"].shape[0] // 2
        moments = F.array_repeat(F.lit(0).cast("float"), 2 * self.width)
        state = F.concat(F.col("vector").cast("array<float>"), moments)
        self.states = embedding.dropDuplicates(["id"]).select(F.col("id").cast("int").alias("row"), state.alias("state")).checkpoint()
        self.vocabulary = self.states.agg(F.max("row")).first()[0] + 1
        self.dense = Parameters(np.zeros((0, self.width), np.float32), dense)
        self.used = _used_rows(examples, "shard", "features").checkpoint()

    def average(self, examples: DataFrame, t: int, adam: cnn.AdamSettings) -> None:
        """Train all shards on ``examples`` and add the mean of their changes."""
        shards = self.settings.shards
        shard = F.pmod(F.xxhash64("batch_id"), F.lit(shards)).cast("int")
        rows = self.used.join(self.states, "row").unionByName(examples.withColumn("shard", shard), allowMissingColumns=True)
        ready = rows.repartitionById(shards, "shard").sortWithinPartitions(F.col("row").isNull(), "row", "_order", "batch_id", "idx")
        shipped = self.spark.sparkContext.broadcast((self.dense, self.vocabulary, t))
        means = mean_changes(ready.mapInArrow(_shard_trainer(shipped, adam), CHANGES_SCHEMA)).checkpoint()
        self.dense.add_table(means.where(F.col("row") >= self.vocabulary).toArrow(), self.vocabulary)
        total = F.zip_with("state", "change", lambda x, y: x + y)
        squares = F.transform(F.slice(total, 2 * self.width + 1, self.width), lambda x: F.greatest(x, F.lit(0).cast("float")))
        moved = F.concat(F.slice(total, 1, 2 * self.width), squares)
        changed = self.states.join(means.where(F.col("row") < self.vocabulary), "row", "left")
        self.states = changed.select("row", F.coalesce(moved, "state").alias("state")).checkpoint()

    def model(self) -> SentimentModel:
        embedding = self.states.select(F.lit("embedding").alias("tensor"), "row", F.slice("state", 1, self.width).alias("vals"))
        table = embedding.unionByName(weights_to_frame(self.spark, self.dense.dense(self.dense.w)))
        return SentimentModel(table, broadcast_bytes=self.settings.broadcast_bytes)
