"""Counting words (or ids) over many rows, and exact top-k per group.

Counts aggregate partially on the map side, so a hot word adds one row per
partition to the shuffle however often it occurs.  Top-k is exact and runs in
two rounds: first within salted sub-groups, then over the few survivors, so no
task sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def occurrence_counts(
    df: DataFrame,
    items_col: str,
    group_by: Sequence[str],
    *,
    item_col: str = "word",
) -> DataFrame:
    """``(group..., item, n, n_rows)`` for the arrays in ``items_col``.

    ``n`` counts occurrences; ``n_rows`` counts rows holding the item at least
    once.  Each array is sorted once, and an element is a row's first
    occurrence of its value when it differs from the element before it, so both
    counts come from one pass with one shuffle.
    """
    # The sorted array is its own column, referenced twice below, so it is
    # computed once per row rather than once per element inside the lambda.
    df = df.withColumn("_sorted", F.array_sort(F.col(items_col)))
    sorted_items = F.col("_sorted")
    flagged = F.transform(
        sorted_items,
        lambda x, i: F.struct(
            x.alias("item"),
            F.coalesce(x != F.get(sorted_items, i - 1), F.lit(True)).alias("first"),
        ),
    )
    exploded = df.select(*group_by, F.explode(flagged).alias("_o"))
    return exploded.groupBy(*group_by, F.col("_o.item").alias(item_col)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_o.first"), 1)).alias("n_rows"),
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    *,
    rank_col: str = "rank",
    salt_of: Column | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``, ranked from 1.

    ``order_by`` must order rows uniquely within a group.  Rows are first cut
    into ``salt_buckets`` sub-groups by ``salt_of`` (a hash of the row by
    default) and each keeps its own top ``k``; the exact top ``k`` of the group
    is among those survivors.
    """
    group_cols = list(group_by)
    salt = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_by)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_local").withColumn(rank_col, F.col(rank_col).cast("int"))


def global_top_k(df: DataFrame, order_by: Sequence[Column], k: int, *, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, ranked from 1.

    Each partition keeps its own first ``k`` before the merge, so only
    ``k`` rows per partition reach the final ranking.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
