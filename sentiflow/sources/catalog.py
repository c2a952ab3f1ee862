"""Tables of a catalog folder and the declared schema of the tweet table.

A catalog folder holds one Parquet table per name (``<folder>/<name>.parquet``),
standing in for a metastore database.  Scans go through ``spark.read.parquet``
so that column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import spread

# (source field, source type, target field, target type) for each tweet field;
# the featurize job reads the table through exactly this mapping.
TWEET_MAPPING: list[tuple[str, str, str, str]] = [
    ("sentiment", "long", "sentiment", "long"),
    ("twitterid", "long", "twitterid", "long"),
    ("date", "string", "date", "string"),
    ("querytype", "string", "querytype", "string"),
    ("userid", "string", "userid", "string"),
    ("tweet", "string", "tweet", "string"),
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` of the catalog folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_catalog_tweets(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The six declared tweet fields of a table that the session's catalog knows by name.

    A database or table that does not exist is an error that names it.
    """
    name = ".".join(f"`{part.replace('`', '``')}`" for part in (database, table))
    return apply_mapping(spark.read.table(name), TWEET_MAPPING)


def apply_mapping(
    df: DataFrame,
    mappings: Iterable[tuple[str, str, str, str]],
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select, rename and cast fields by (source, type, target, type) tuples.

    A value that cannot be cast becomes null rather than failing the job.  A
    source field that is absent gives a null column of the target type.
    Columns named in ``keep`` are passed through unchanged after the mapped
    ones.
    """
    present = set(df.columns)
    cols = []
    for src, _src_type, dst, dst_type in mappings:
        value = F.col(src).try_cast(dst_type) if src in present else F.lit(None).cast(dst_type)
        cols.append(value.alias(dst))
    return df.select(*cols, *[F.col(k) for k in keep])


def drop_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named fields."""
    return df.drop(*names)


def read_raw_tweets(spark: SparkSession, base: str, extra: Iterable[str] = ("split",)) -> DataFrame:
    """The tweet table with its six declared fields cast, plus ``extra`` columns."""
    return apply_mapping(spread(read_table(spark, base, "raw_tweets")), TWEET_MAPPING, keep=extra)
