"""Vocabularies and embedding tables derived from one set of vector lines.

A word's id must index the row of its vector, so both come from the same
numbered lines.  Three id layouts are supported:

``aligned`` (the default)
    id 0 is ``<pad>`` with a zero vector, id 1 is ``<unknown>`` with the vector
    of the first ``<unk>`` line (zeros if there is none), and every other line
    follows in line order from id 2.  Unknown words get 1, padding is 0.
``line_order``
    a word's id is its 0-based line number; unknown words get the line number
    of the first ``<unk>`` line.  Padding (0) collides with the first word.
``unknown_first``
    the first ``<unknown>`` and the first ``<unk>`` lines are removed, then
    ``<unknown>`` is put at 0 and ``<pad>`` at 1.  Unknown words get 0, the same
    as padding.

In every layout a token that occurs on several lines uses its smallest id.
The line table is small next to the text it encodes (about a million lines for
the largest public vector sets) and its size does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import (
    PAD_ID,
    PAD_TOKEN,
    UNK_TOKEN,
    UNKNOWN_ID,
    UNKNOWN_TOKEN,
    VECTOR_DIM,
)
from sentiflow.operators.numbering import fits_broadcast, number_rows
from sentiflow.sources.word_vectors import parse_vector_lines

LAYOUTS = ("aligned", "line_order", "unknown_first")


@dataclass(frozen=True)
class Lookup:
    """A token-to-id table and the id that tokens missing from it receive.

    ``small`` records whether the table's checked size allows it to be
    broadcast to every executor.
    """

    table: DataFrame  # columns: token string, id int
    unknown_id: Column
    small: bool = True


def _zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


class SavedLookup:
    """The words and ids of one layout, read from the folder that ``save_lookup`` wrote."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table = spark.read.parquet(f"{path}/words")
        unknown = spark.read.parquet(f"{path}/unknown").first()["id"]
        self._lookup = Lookup(table, F.lit(unknown), fits_broadcast(table))

    def lookup(self, layout: str) -> Lookup:
        """The saved lookup, whatever its layout is called."""
        return self._lookup


def save_lookup(lookup: Lookup, path: str) -> None:
    """Write a lookup's words and the id of unknown ones."""
    lookup.table.select("token", "id").write.parquet(f"{path}/words")
    lookup.table.sparkSession.range(1).select(lookup.unknown_id.cast("int").alias("id")).write.parquet(f"{path}/unknown")


class VectorVocabulary:
    """Vector lines ``(line_no, line)`` numbered once and viewed in each layout."""

    def __init__(self, lines: DataFrame, dim: int = VECTOR_DIM):
        self.dim = dim
        parsed = parse_vector_lines(lines.select("line_no", "line"), dim=dim, keep_text=True)
        # rank: gapless 0-based position in line order.
        self.lines = number_rows(parsed, ["line_no"], index_col="rank").persist()

    def unpersist(self) -> None:
        """Release the cached line table and lookups once no plan needs them."""
        for lookup in self.__dict__.get("_lookups", {}).values():
            lookup.table.unpersist()
        self.lines.unpersist()

    @cached_property
    def markers(self) -> dict[str, int | None]:
        """Rank and line number of the first ``<unk>`` and first ``<unknown>`` line."""
        row = self.lines.agg(
            F.min(F.when(F.col("token") == UNK_TOKEN, F.col("rank"))).alias("unk_rank"),
            F.min(F.when(F.col("token") == UNK_TOKEN, F.col("line_no"))).alias("unk_line"),
            F.min(F.when(F.col("token") == UNKNOWN_TOKEN, F.col("rank"))).alias("unknown_rank"),
            F.count(F.lit(1)).alias("n_lines"),
        ).first()
        return row.asDict()

    # --- aligned --------------------------------------------------------------

    @cached_property
    def prepared(self) -> DataFrame:
        """Aligned rows ``(id int, token, vector array<float>, vector_text)``."""
        unk_rank = self.markers["unk_rank"]
        rank = F.col("rank")
        if unk_rank is None:
            others = self.lines
            new_id = rank + 2
            unknown = self.lines.sparkSession.range(1).select(
                F.lit(UNKNOWN_ID).alias("id"),
                F.lit(UNKNOWN_TOKEN).alias("token"),
                _zeros(self.dim).alias("vector"),
                F.array_join(F.array_repeat(F.lit("0"), self.dim), " ").alias("vector_text"),
            )
        else:
            others = self.lines.where(rank != F.lit(unk_rank))
            new_id = F.when(rank < F.lit(unk_rank), rank + 2).otherwise(rank + 1)
            unknown = self.lines.where(rank == F.lit(unk_rank)).select(
                F.lit(UNKNOWN_ID).alias("id"),
                F.lit(UNKNOWN_TOKEN).alias("token"),
                "vector",
                "vector_text",
            )
        pad = self.lines.sparkSession.range(1).select(
            F.lit(PAD_ID).alias("id"),
            F.lit(PAD_TOKEN).alias("token"),
            _zeros(self.dim).alias("vector"),
            F.array_join(F.array_repeat(F.lit("0"), self.dim), " ").alias("vector_text"),
        )
        body = others.select(new_id.cast("int").alias("id"), "token", "vector", "vector_text")
        return pad.unionByName(unknown.withColumn("id", F.col("id").cast("int"))).unionByName(body)

    def aligned_lookup(self) -> Lookup:
        """Token -> smallest aligned id among real lines; unknown words get 1."""
        table = (
            self.prepared.where(F.col("id") >= 2)
            .groupBy("token")
            .agg(F.min("id").alias("id"))
        )
        return Lookup(table, F.lit(UNKNOWN_ID))

    # --- line order -----------------------------------------------------------

    def line_order_lookup(self) -> Lookup:
        """Token -> 0-based line number of its first line; misses get ``<unk>``'s."""
        table = self.lines.groupBy("token").agg((F.min("line_no") - 1).cast("int").alias("id"))
        unk_line = self.markers["unk_line"]
        if unk_line is None:
            unknown = F.raise_error(F.lit("vector file has no <unk> line for unknown words")).cast("int")
        else:
            unknown = F.lit(int(unk_line) - 1)
        return Lookup(table, unknown)

    def aligned_from_line_order(self, ids: str) -> Column:
        """Sequences of line-order ids as aligned ids.

        Zeros at the end are padding and stay; an id without a vector line fails
        the job.
        """
        unk_line, n_lines = self.markers["unk_line"], self.markers["n_lines"]
        unk = n_lines if unk_line is None else unk_line - 1

        def aligned(i: Column) -> Column:
            missing = F.raise_error(F.concat(F.lit("no vector line for id "), i.cast("string"))).cast("int")
            known = F.when(i == unk, F.lit(UNKNOWN_ID)).when(i < unk, i + 2).otherwise(i + 1)
            return F.when((i >= 0) & (i < n_lines), known).otherwise(missing)

        places = F.transform(ids, lambda i, at: F.when(i != 0, at + 1))
        used = F.coalesce(F.array_max(places), F.lit(0))
        padding = F.array_repeat(F.lit(PAD_ID), F.size(ids) - used)
        return F.concat(F.transform(F.slice(ids, F.lit(1), used), aligned), padding)

    def word_list(self) -> DataFrame:
        """``(id bigint, token)``: one row per line, id = line_no - 1."""
        return self.lines.select((F.col("line_no") - 1).cast("bigint").alias("id"), "token")

    # --- unknown first ----------------------------------------------------------

    @cached_property
    def unknown_first(self) -> DataFrame:
        """``(id bigint, token)`` of the unknown-first list, reserved rows included."""
        removed = [r for r in (self.markers["unknown_rank"], self.markers["unk_rank"]) if r is not None]
        rank = F.col("rank")
        keep = self.lines
        shift = F.lit(0)
        for r in removed:
            keep = keep.where(rank != F.lit(r))
            shift = shift + F.when(rank > F.lit(r), 1).otherwise(0)
        body = keep.select((rank + 2 - shift).cast("bigint").alias("id"), "token")
        spark = self.lines.sparkSession
        reserved = spark.createDataFrame([(0, UNKNOWN_TOKEN), (1, PAD_TOKEN)], "id bigint, token string")
        return reserved.unionByName(body)

    def unknown_first_lookup(self) -> Lookup:
        """Token -> first position in the unknown-first list; misses get 0."""
        table = self.unknown_first.groupBy("token").agg(F.min("id").cast("int").alias("id"))
        return Lookup(table, F.lit(0))

    def lookup(self, layout: str = "aligned") -> Lookup:
        """The lookup of ``layout``, persisted and size-checked once per vocabulary."""
        cache = self.__dict__.setdefault("_lookups", {})
        if layout not in cache:
            if layout == "aligned":
                found = self.aligned_lookup()
            elif layout == "line_order":
                found = self.line_order_lookup()
            elif layout == "unknown_first":
                found = self.unknown_first_lookup()
            else:
                raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
            table = found.table.persist()
            cache[layout] = Lookup(table, found.unknown_id, fits_broadcast(table))
        return cache[layout]

    # --- embedding table --------------------------------------------------------

    def embedding_table(self, size: int) -> DataFrame:
        """``(id int, vector)`` for ids 0..size-1; ids without a line get zeros.

        Fails when the prepared rows need more than ``size`` ids.
        """
        needed = self.prepared.agg(F.max("id")).first()[0] + 1
        if needed > size:
            raise ValueError(f"prepared vectors need {needed} rows but the table holds {size}")
        spark = self.lines.sparkSession
        ids = spark.range(size).select(F.col("id").cast("int").alias("id"))
        vectors = self.prepared.select("id", "vector")
        return ids.join(vectors, "id", "left").select(
            "id", F.coalesce(F.col("vector"), _zeros(self.dim)).alias("vector")
        )
