"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are kept in id order and cut into blocks.  A block stores its vectors
and, for every component, its largest and smallest value; the sum over a query's
components of the better of the two products bounds every score in the block.
A query visits blocks from the highest bound down and stops when the next bound
is below its k-th best score.

Blocks lie in shard files in the shared folder.  A task searches one shard for
one group of queries and returns at most k rows for each, so only results are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm import files
from sentiflow.llm.components import stored
from sentiflow.session import new_scratch_path, ship_package

BLOCK_ROWS = 256
SHARD_ROWS = 1 << 15
QUERY_ROWS = 1 << 12
# Sums of products below this are exact in double precision.
_EXACT = 1 << 53


def _store(folder: str, most_rows: int):
    """Vectors to files of at most ``most_rows``; a row with the path of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while len(batch):
                part, batch = batch.slice(0, most_rows - n), batch.slice(most_rows - n)
                held.append(part)
                n += len(part)
                if n == most_rows:
                    yield pa.RecordBatch.from_pydict({"path": [files.write_table(folder, pa.Table.from_batches(held))]})
                    held, n = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"path": [files.write_table(folder, pa.Table.from_batches(held))]})

    return run


def _load(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a file; shorter vectors are filled with zeros."""
    table = files.read_table(path).combine_chunks()
    lists = table["vector"].chunk(0)
    sizes = pc.list_value_length(lists).to_numpy()
    values = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    values[np.arange(values.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return table["id"].to_numpy(), values


def search_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, block_rows: int = BLOCK_ROWS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of a shard for each query: query numbers, ids, scores.

    ``ids`` ascend; equal scores go to the smaller id, and a query never finds
    its own id.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if largest < _EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    cuts = np.arange(0, len(ids), block_rows)
    tops, lows = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bounds = np.maximum(queries, 0) @ tops.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    floor = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
    best = np.full((len(queries), k), floor, kind)
    active, found = np.arange(len(queries)), []
    for step in range(len(cuts)):
        block = order[active, step]
        going = bounds[active, block] >= best[active, 0]
        active, block = active[going], block[going]
        for b in np.unique(block).tolist():
            own = active[block == b]
            inside = slice(b * block_rows, (b + 1) * block_rows)
            scores = queries[own] @ vectors[inside].T
            scores[query_ids[own][:, None] == ids[inside]] = floor
            good = scores.max(axis=1) >= best[own, 0]
            own, scores = own[good], scores[good]
            first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, first, axis=1)
            keep = (values >= best[own, :1]) & (values > floor)
            found.append((np.repeat(own, keep.sum(axis=1)), ids[inside][first[keep]], values[keep]))
            best[own] = np.sort(np.concatenate([best[own], values], axis=1), axis=1)[:, -k:]
    number, near, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    rank = np.lexsort((near, -score, number))
    number, near, score = number[rank], near[rank], score[rank]
    place = np.arange(len(number)) - np.searchsorted(number, number)
    return number[place < k], near[place < k], score[place < k].astype(np.int64)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            query_ids, queries = _load(row["queries"])
            number, near, score = search_shard(query_ids, queries, *_load(row["path"]), k)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[number]), pa.array(near), pa.array(score)], names=["query_id", "id", "score"])

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, per query.

    Both tables have a long ``id`` and ``vector``, an array of longs.  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id, rows with the query's own id are left out, and a query with
    fewer candidates gets fewer rows.  Rows with a null id, a null vector or a
    null component take no part.  Vectors of unequal length are compared as if
    filled up with zeros.  Ids are taken as unique.
    """
    spark: SparkSession = vectors.sparkSession
    ship_package(spark)
    folder = new_scratch_path(spark, "vectors")

    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>")).where(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )

    asked = usable(queries)
    packed = asked.repartition(max(1, -(-asked.count() // QUERY_ROWS)))
    groups = stored(packed.mapInArrow(_store(f"{folder}/queries", QUERY_ROWS), "path string"), "queries")
    group_paths = [r["path"] for r in groups.collect()]
    ordered = usable(vectors).repartitionByRange("id").sortWithinPartitions("id")
    parts = stored(ordered.mapInArrow(_store(f"{folder}/shards", SHARD_ROWS), "path string"), "shards")
    if not group_paths:
        parts = parts.limit(0)
    tasks = parts.select("path", F.explode(F.array(*[F.lit(p) for p in group_paths or [""]])).alias("queries"))
    found = tasks.repartition(max(1, min(tasks.count(), 100_000))).mapInArrow(_search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best matches for every hundredth embedding, in steps of 1/1024."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    found = top_inner_products(vectors, vectors.where("id % 100 = 0"), 10)
    return found.withColumnRenamed("id", "vec_id")
