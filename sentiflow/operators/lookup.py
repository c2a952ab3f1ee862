"""Order-preserving token-to-id lookup and id-to-vector embedding.

Both are equi-joins against a vocabulary-sized table.  The table is broadcast
after its size is checked, so the text side never shuffles for the join
and hot tokens cannot skew it.  Regrouping the ids of a row aggregates on a
per-row key; because all tokens of a row sit in the same input partition, the
partial (map-side) aggregation already yields one row per input row and the
shuffle carries only the finished id arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.config import SEQUENCE_LENGTH
from sentiflow.operators.numbering import bounded_broadcast
from sentiflow.operators.vocabulary import Lookup

_ROW_KEY = "_row_key"


def encode_tokens(df: DataFrame, tokens_col: str, lookup: Lookup, out_col: str = "ids") -> DataFrame:
    """Replace the token array ``tokens_col`` by an array of ids, keeping order.

    Matching is exact.  Tokens missing from the lookup get ``lookup.unknown_id``;
    an empty array gives ``[]`` and a null array gives null.  All other columns
    are carried through unchanged; select only the ones you need beforehand.
    """
    others = [c for c in df.columns if c != tokens_col]
    keyed = df.withColumn(_ROW_KEY, F.monotonically_increasing_id())
    exploded = keyed.select("*", F.posexplode_outer(tokens_col).alias("_pos", "_tok"))
    # The other columns ride on the first token only, so that a long text is not
    # copied once per token.
    rest = F.struct(*[F.col(c) for c in others], F.col(tokens_col).isNull().alias("_null_tokens"))
    slim = exploded.select(_ROW_KEY, F.when(F.coalesce("_pos", F.lit(0)) == 0, rest).alias("_rest"), "_pos", "_tok")
    table = lookup.table.select(F.col("token").alias("_tok"), F.col("id").alias("_id"))
    if lookup.small:
        table = F.broadcast(table)
    joined = slim.join(table, on="_tok", how="left")
    pair = F.when(
        F.col("_pos").isNotNull(),
        F.struct(F.col("_pos").alias("pos"), F.coalesce(F.col("_id"), lookup.unknown_id).cast("int").alias("id")),
    )
    grouped = joined.groupBy(_ROW_KEY).agg(F.first("_rest", ignorenulls=True).alias("_rest"), F.collect_list(pair).alias("_pairs"))
    ids = F.when(~F.col("_rest._null_tokens"), F.transform(F.array_sort("_pairs"), lambda p: p["id"]))
    return grouped.select(*[F.col("_rest")[c].alias(c) for c in others], ids.alias(out_col))


def pad_sequence(ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Append zeros up to ``length``; longer sequences are kept whole."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    missing = F.greatest(F.lit(0), F.lit(length) - F.size(ids))
    return F.concat(ids, F.array_repeat(F.lit(0), missing))


def truncate_sequence(ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Exactly ``length`` ids: the first ``length`` ids, right-padded with zeros."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return pad_sequence(F.slice(ids, 1, length), length)


def embed_sequences(
    df: DataFrame,
    ids_col: str,
    embedding: DataFrame,
    key_cols: list[str],
) -> DataFrame:
    """One row per key and position: ``pos``, ``id`` and the id's ``vector``.

    ``embedding`` has columns ``id int, vector``.  Padding is not masked.  An id
    without an embedding row fails the job.
    """
    exploded = df.select(*key_cols, F.posexplode(ids_col).alias("pos", "id"))
    table = bounded_broadcast(embedding.select("id", "vector"))
    joined = exploded.join(table, on="id", how="left")
    vector = F.when(F.col("vector").isNotNull(), F.col("vector")).otherwise(
        F.raise_error(F.concat(F.lit("no embedding row for id "), F.col("id").cast("string")))
    )
    return joined.select(*key_cols, F.col("pos").cast("int").alias("pos"), F.col("id").cast("int").alias("id"), vector.alias("vector"))
