"""Remove line chunks that many documents share, with column expressions only.

Lines are hashed, and a hash over each line and the one before it decides where
a chunk ends.  Boundaries therefore depend on nearby lines only: text inserted
above does not shift them, and a shared passage falls into the same chunks in
every document.  A chunk has at least two lines, unless the text has only one.
Chunks of several lines that occur more than once are grouped by their full text;
the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One line in this many may end a chunk; it does if the line before it may not.
CHUNK_LINES = 4
LEAST_LINES = 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is then computed once and not per element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def line_chunks(text: Column, chunk_lines: int = CHUNK_LINES) -> Column:
    """The chunks of a text in order: structs of ``n_lines`` and ``text``."""

    def ends(hashes: Column) -> Column:
        last = F.size(hashes)

        def may_close(i: Column) -> Column:
            return F.pmod(F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1)), F.lit(chunk_lines)) == 0

        def closes(i: Column) -> Column:
            # The first and the last line are no chunks of their own.
            return (i == last) | ((i > 1) & (i < last - 1) & may_close(i) & ((i == 2) | ~may_close(i - 1)))

        return F.filter(F.sequence(F.lit(1), last), closes)

    def cut(lines: Column, at: Column) -> Column:
        def chunk(end: Column, k: Column) -> Column:
            begin = F.coalesce(F.get(at, k - 1), F.lit(0))
            return F.struct((end - begin).alias("n_lines"), F.array_join(F.slice(lines, begin + 1, end - begin), "\n").alias("text"))

        return F.transform(at, chunk)

    def all_ends(lines: Column) -> Column:
        return _let(F.transform(lines, lambda line: F.xxhash64(line)), ends)

    return _let(F.split(text, "\n"), lambda lines: _let(all_ends(lines), lambda at: cut(lines, at)))


def _line_sum(chunks: str) -> Column:
    return F.aggregate(F.coalesce(F.col(chunks), F.array()), F.lit(0), lambda n, c: n + c["n_lines"])


def remove_repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", chunk_lines: int = CHUNK_LINES, least_lines: int = LEAST_LINES
) -> DataFrame:
    """Remove chunks of at least ``least_lines`` lines that occurred before.

    "Before" means in a smaller id, or further up in the same text.  Returns the
    id, ``n_lines``, ``n_removed`` and the remaining ``text``, one row per input
    row.  Chunks of white space stay.  A null text stays null, with no lines; a
    null id comes first; rows equal in id and text are treated alike.  Other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("key", F.xxhash64("text"))
    chunks = rows.select("id", "key", F.posexplode(line_chunks(F.col("text"), chunk_lines)).alias("at", "chunk")).select(
        "id", "key", "at", "chunk.*"
    ).where((F.col("n_lines") >= least_lines) & F.col("text").rlike(r"\S"))
    hashed = chunks.withColumn("hash", F.xxhash64("text"))
    place = F.struct("id", "key", "at")
    often = hashed.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high").select("hash")
    shared = hashed.join(often, "hash", "left_semi")
    # Grouping by the text itself compares it byte by byte.
    firsts = shared.groupBy("hash", "text").agg(F.min(place).alias("first"))
    later = shared.join(firsts, ["hash", "text"]).where(place != F.col("first"))
    gone = later.groupBy(F.col("id").alias("gone_id"), F.col("key").alias("gone_key")).agg(F.collect_set("at").alias("gone"))
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key"))
    marked = rows.join(gone, same, "left").select("id", "text", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    split = marked.select("id", "gone", line_chunks(F.col("text"), chunk_lines).alias("chunks"))
    kept = F.filter("chunks", lambda c, i: ~F.array_contains("gone", i))
    return split.select("id", "chunks", kept.alias("kept")).select(
        F.col("id").alias(id_col), _line_sum("chunks").alias("n_lines"), (_line_sum("chunks") - _line_sum("kept")).alias("n_removed"),
        F.array_join(F.col("kept.text"), "\n").alias("text"),
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the multi-line chunks that an earlier one has."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
