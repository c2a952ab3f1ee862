"""Training batches: positions, fixed batches, epochs and a seeded shuffle.

Rows of a split are ordered by file path and line number.  A row's position
``idx`` is gapless within its split, and batch ``floor(idx / size)`` never
changes between epochs; only the order in which batches are visited does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import BATCH_SIZE, NUM_EPOCHS, SHUFFLE_SEED
from sentiflow.operators.numbering import DEFAULT_BLOCK_ROWS, number_rows


def number_records(records: DataFrame, *, total_col: str | None = None) -> DataFrame:
    """Add ``idx``: the 0-based position of a record in its split.

    Records are ordered by ``path`` then ``line_no``; numbering blocks are runs
    of ``line_no`` within a file, so no split or file is numbered in one task.
    """
    return number_rows(
        records,
        ["path", "line_no"],
        group_by=["split"],
        blocks={"_file": F.col("path"), "_lines": F.floor(F.col("line_no") / DEFAULT_BLOCK_ROWS)},
        index_col="idx",
        total_col=total_col,
    )


def assign_batches(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``idx``, ``batch_id`` and ``batch_size`` (rows in that batch)."""
    numbered = number_records(records, total_col="_split_rows")
    batch_id = F.floor(F.col("idx") / batch_size)
    size = F.least(F.lit(batch_size), F.col("_split_rows") - batch_id * batch_size)
    return numbered.withColumns(
        {"batch_id": batch_id.cast("bigint"), "batch_size": size.cast("bigint")}
    ).drop("_split_rows")


def _check_epochs(epochs: int) -> None:
    if epochs < 1:
        raise ValueError(f"the epoch count must be at least 1, got {epochs}")


def repeat_epochs(df: DataFrame, epochs: int = NUM_EPOCHS) -> DataFrame:
    """One copy of every row per epoch, numbered 1..epochs in ``epoch``."""
    _check_epochs(epochs)
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))


def batch_order_key(seed: int, epoch: str | Column = "epoch", batch_id: str | Column = "batch_id") -> Column:
    """Hash that orders batches within an epoch; a function of seed, epoch, batch."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    batch_id = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.xxhash64(F.lit(seed), epoch.cast("int"), batch_id.cast("bigint"))


def shuffle_batches(
    spark: SparkSession,
    num_batches: int,
    *,
    epochs: int = NUM_EPOCHS,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """``(epoch int, batch_id bigint, step bigint)``: each epoch's batch order.

    ``step`` is a permutation of ``0..num_batches-1`` per epoch, ranked by a
    hash of (seed, epoch, batch_id), so reruns and other partitionings give the
    same order.  Ranking is done in hash-range blocks, not in one task.
    """
    _check_epochs(epochs)
    batches = spark.range(num_batches).select(F.col("id").alias("batch_id"))
    per_epoch = repeat_epochs(batches, epochs).withColumn("epoch", F.col("epoch").cast("int"))
    keyed = per_epoch.withColumn("_order", batch_order_key(seed))
    ranked = number_rows(
        keyed,
        ["_order", "batch_id"],
        group_by=["epoch"],
        blocks={"_range": F.shiftright(F.col("_order"), 52)},
        index_col="step",
    )
    return ranked.select("epoch", "batch_id", "step")


def dataset_stats(classified: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per split: valid rows, batches, invalid non-blank lines and blank lines."""
    valid = F.col("reason").isNull()
    stats = classified.groupBy("split").agg(
        F.count(F.when(valid, 1)).alias("n_rows"),
        F.count(F.when(~valid & ~F.col("blank"), 1)).alias("n_invalid"),
        F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
    )
    return stats.select(
        "split",
        "n_rows",
        F.ceil(F.col("n_rows") / batch_size).cast("bigint").alias("n_batches"),
        "n_invalid",
        "n_blank",
    )
