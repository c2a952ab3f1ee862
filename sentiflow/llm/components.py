"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.session import new_scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (long ``a``, ``b``) its component's smallest node.

    Returns ``node`` and ``component`` for every node except those that are the
    smallest of their component.  Every step joins on nodes and aggregates, so a
    hub with many neighbours is never gathered; the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while True:
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("parent")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("parent"))
        )
        unsettled = ends.groupBy("node").agg(
            F.min("parent").alias("low"), F.max("parent").alias("high"), F.max(F.col("parent").isNull()).alias("is_parent")
        ).where("low <> high or (is_parent and low is not null)")
        if unsettled.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = stored(_small_star(_large_star(edges)), "edges")
