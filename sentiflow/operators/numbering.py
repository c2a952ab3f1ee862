"""Gapless row numbering without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a
single task.  Here the rows are cut into *blocks*: coarse keys that order the
same way as the full sort key (for example a file and a range of its line
numbers).  Each block is numbered by its own window, in parallel, and a small
table of block sizes turns those local numbers into global ones.

Cost: one shuffle of the rows by block.  Block sizes are taken from the
numbered rows of that same shuffle, which Spark reuses for both branches, so
the input is read once; the block-size table has one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.config import BROADCAST_BYTES

# Rows per block when blocks are cut from an integer key.
DEFAULT_BLOCK_ROWS = 1 << 18


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df``, written as JSON text, take at most ``max_bytes``."""
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Persist ``df`` and mark it for broadcast only when it is small.

    Its size is taken from the persisted data, so the table is computed once.
    """
    df = df.persist()
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    *,
    group_by: Sequence[str] = (),
    blocks: dict[str, Column] | None = None,
    index_col: str = "idx",
    total_col: str | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row within its group.

    ``order_by`` must order rows uniquely within a group.  ``blocks`` maps
    helper column names to expressions that never decrease along that order
    (for example ``floor(line_no / 2**18)``); rows with equal block values are
    numbered together.  When omitted, blocks are cut from the last ``order_by``
    column, which must then be integral.  A null group or block key is an error.  ``total_col``, if given, receives the
    group's row count.
    """
    order_cols = _cols(order_by)
    if blocks is None:
        last = order_by[-1]
        last_col = F.col(last) if isinstance(last, str) else last
        blocks = {"_block": F.floor(last_col / F.lit(DEFAULT_BLOCK_ROWS))}
    block_names = list(blocks)
    group_cols = list(group_by)
    # A row with a null key would not meet its block's offset in the join below.
    no_key = F.raise_error(F.lit("cannot number rows with a null key"))
    keyed = df.withColumns({c: F.coalesce(F.col(c), no_key) for c in group_cols}).withColumns(
        {name: F.coalesce(value, no_key) for name, value in blocks.items()}
    )

    # Number rows inside each block, then take the block sizes from those
    # numbers: both come from the same shuffle of the rows by block, so the
    # input is read (and any parsing in it done) once.
    within = Window.partitionBy(*group_cols, *block_names).orderBy(*order_cols)
    numbered = keyed.withColumn("_in_block", F.row_number().over(within))
    sizes = numbered.groupBy(*group_cols, *block_names).agg(F.max("_in_block").alias("_block_rows"))
    before = Window.partitionBy(*group_cols).orderBy(*block_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn(
        "_block_offset", F.coalesce(F.sum("_block_rows").over(before), F.lit(0))
    )
    if total_col:
        offsets = offsets.withColumn(
            total_col, F.sum("_block_rows").over(Window.partitionBy(*group_cols))
        )
    # The row side is already partitioned and sorted by the block keys; the
    # offsets side has one row per block and adaptive execution broadcasts it
    # when it is small.
    out = numbered.join(offsets.drop("_block_rows"), on=[*group_cols, *block_names], how="inner")
    out = out.withColumn(index_col, (F.col("_block_offset") + F.col("_in_block") - 1).cast("bigint"))
    return out.drop("_in_block", "_block_offset", *block_names)
