"""Mix sources to target weights by repeating and thinning their documents.

Sizes are summed per source, which gives each source a repetition rate: its
target divided by its size.  A document is emitted floor(rate) times, and once
more with a probability of the rate's fraction, decided by a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.components import stored
from sentiflow.llm.words import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
# A source is never repeated more often than this.
MOST_REPEATS = 3
# Hash seeds tried per source; the one whose sample comes closest to the target
# is used, so that a few very long documents do not decide the share.
DRAWS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Targets for sources: ``source`` and ``source_size`` in, ``target`` added.

    Weights go round the sources in code point order, null last, and share the
    sum of all sizes.  A target above ``most_repeats`` times the source's size is
    cut to that, and the rest is shared among the others by weight, again until
    none is above.  The sources stand in one window: a row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(values, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # With sources ordered by most / weight, assume that all before one are cut:
    # the share per unit of weight that then remains is largest where that is true.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shared = weighed.withColumn("level", rest / F.sum("weight").over(after))
    return shared.withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything))).select(
        "source", "source_size", "target"
    )


def _sampled(id_col: str, seed: Column) -> Column:
    """A number from 0 to below 1 that depends on the id and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), seed), 11) / F.lit(float(1 << 53))


def repetition_plan(
    sized: DataFrame, *, id_col: str, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """Per source: size, target, ``whole`` copies, ``fraction`` and the hash seed.

    ``sized`` has the id, ``source`` and ``size``.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    plan = source_targets(totals, weights, most_repeats).withColumn("rate", rate)
    plan = stored(
        plan.withColumns({"whole": F.floor("rate"), "fraction": F.col("rate") - F.floor("rate")}).drop("rate"), "targets"
    )
    tries = [
        F.sum(F.when(_sampled(id_col, F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(DRAWS)
    ]
    drawn = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).groupBy(plan["source"]).agg(*tries)
    wanted = F.col("fraction") * F.col("source_size")
    seed = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - wanted).alias("miss"), F.lit(k).alias("seed")) for k in range(DRAWS)]))["seed"]
    return stored(
        plan.alias("p").join(drawn.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source"))).select("p.*", seed.alias("seed")), "plan"
    )


def _with_copies(sized: DataFrame, plan: DataFrame, id_col: str) -> DataFrame:
    extra = (_sampled(id_col, F.col("_plan.seed")) < F.col("_plan.fraction")).cast("int")
    return sized.join(plan.select(F.struct("*").alias("_plan")), F.col("_source").eqNullSafe(F.col("_plan.source"))).withColumn(
        "_copies", (F.col("_plan.whole") + extra).cast("int")
    )


def _sources(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return stored(
        docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes"
    )


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Emit the documents of each source as often as its target weight asks for.

    Returns the rows of ``docs`` with their own columns, copies as equal rows.
    Sizes are words; a null text has none, and a source without words is left
    out.  Null is a source of its own.  Rows that share an id share their fate.
    The same input gives the same mix.  A source with very few documents comes
    as near to its target as whole documents allow.
    """
    plan = repetition_plan(_sources(docs, id_col, source_col, text_col), id_col="_id", weights=weights, most_repeats=most_repeats)
    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs[id_col].alias("_id"), docs[source_col].alias("_source"))
    repeated = _with_copies(named, plan, "_id").where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select("_row.*")


def mixed_source_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document contributes to a mix with weights 5, 2, 1."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = _sources(docs, "doc_id", "source", "text")
    plan = repetition_plan(sizes, id_col="_id")
    return _with_copies(sizes.withColumnRenamed("source", "_source"), plan, "_id").select(
        F.col("_id").alias("doc_id"),
        "size",
        F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"),
        (F.col("_copies") * F.col("size")).alias("taken"),
    )
