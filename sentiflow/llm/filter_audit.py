"""How text filters interact: what each removes, in any order, alone or with others.

With n filters there are 2**n sets of filters that one could apply.  A document
becomes a word of as many bits: bit s is set if the document survives the filters
of set s.  Counting the set bits at each position over all words gives the
survivors of every set of filters in one pass.  The words are added up by
carry-save adders, three words into two at a time, so the bits are unpacked only
for a few words at the end.  Every figure of every filter order is then a
difference between two of these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.components import stored
from sentiflow.llm.words import WORD_PATTERN
from sentiflow.session import ship_package

MOST_FILTERS = 5
LEAST_WORDS = 200
# Parts whose counts a task holds before it passes them on.
_HELD_PARTS = 4096


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    totals, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            one, two, three = words[: 3 * third].reshape(3, third)
            partial = one ^ two
            carries.append((one & two) | (partial & three))
            words = np.concatenate([partial ^ three, words[3 * third :]])
        bits = np.unpackbits(words.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
        totals += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate([*carries, words[:0]]), 2 * weight
    return totals


def _survivors(n_filters: int, n_labels: int):
    """Per part and filter set, the documents that survive: all, and those of each label."""
    sets = range(1 << n_filters)
    word_of = np.array([sum(1 << s for s in sets if not s & failing) for failing in sets], np.uint32)

    def rows(held: dict[str, np.ndarray]) -> pa.RecordBatch:
        counts = np.stack(list(held.values()))[:, :, : len(sets)]
        columns = [pa.array(np.repeat(np.array(list(held), object), len(sets)), pa.string()), pa.array(np.tile(sets, len(held)), pa.int32())]
        lists = pa.array(list(counts.transpose(0, 2, 1).reshape(-1, n_labels + 1)), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([*columns, lists], names=["part", "applied", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            words = word_of[batch["failing"].to_numpy()]
            labels = batch["labels"].to_numpy()
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            for part, own in zip(parts.dictionary.to_pylist(), np.split(order, np.searchsorted(codes[order], np.arange(1, len(parts.dictionary)))), strict=True):
                total = held.setdefault(part, np.zeros((n_labels + 1, 32), np.int64))
                total[0] += positional_counts(words[own])
                for k in range(n_labels):
                    total[k + 1] += positional_counts(words[own[labels[own] >> k & 1 == 1]])
            if len(held) > _HELD_PARTS:
                yield rows(held)
                held = {}
        if held:
            yield rows(held)

    return run


def _bits(conditions: list[Column]) -> Column:
    """One bit per condition, from the lowest; null counts as false."""
    total = F.lit(0)
    for k, condition in enumerate(conditions):
        total = total + F.when(condition, F.lit(1 << k)).otherwise(F.lit(0))
    return total


def audit_filters(rows: DataFrame, failures: dict[str, Column], *, part: Column, labels: dict[str, Column]) -> DataFrame:
    """What each filter removes, in every order in which the filters can be applied.

    ``failures`` has up to five conditions, by the filter's name; a document is
    removed by the first filter whose condition holds for it.  ``labels`` are
    conditions on documents whose losses are counted apart.  Null conditions are
    false and a null ``part`` is the empty string.  Returns for every part,
    ``filter_order`` (the names in order) and ``step``: ``kept``, ``removed``,
    ``redundant`` (documents that fail this step's filter but were removed before),
    ``unique_fails`` (documents that fail this filter only), ``<label>_lost`` for
    each label, and ``shapley``: what the filter removes, summed over all orders.
    Without rows there are no parts, and so no result rows.
    """
    if not 1 <= len(failures) <= MOST_FILTERS:
        raise ValueError(f"name 1 to {MOST_FILTERS} filters")
    ship_package(rows.sparkSession)
    coded = rows.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        _bits(list(failures.values())).alias("failing"), _bits(list(labels.values())).alias("labels"),
    )
    parts = coded.mapInArrow(_survivors(len(failures), len(labels)), "part string, applied int, n array<long>")
    sums = [F.sum(F.get("n", F.lit(k))).alias(name) for k, name in enumerate(["n", *labels])]
    survivors = parts.groupBy("part", "applied").agg(*sums)
    # One list of 2**n entries per part, in the order of the filter sets.
    by_set = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("applied", "n", *labels))).alias("left"))

    names, whole = list(failures), (1 << len(failures)) - 1
    orders = F.array(*[
        F.struct(F.lit("".join(names[i] for i in order)).alias("name"), F.array(*[F.lit(1 << i) for i in order]).alias("filters"))
        for order in permutations(range(len(names)))
    ])
    steps = by_set.select("part", "left", F.explode(orders).alias("order")).select(
        "part", "left", "order", F.posexplode("order.filters").alias("at", "filter")
    )
    before = F.aggregate(F.slice("order.filters", F.lit(1), F.col("at")), F.lit(0), lambda a, b: a.bitwiseOR(b))

    def left(applied: Column, what: str = "n") -> Column:
        return F.get("left", applied)[what]

    after = F.col("before").bitwiseOR(F.col("filter"))
    counted = steps.withColumn("before", before).select(
        "part", F.col("order.name").alias("filter_order"), (F.col("at") + 1).alias("step"), "filter",
        left(after).alias("kept"),
        (left(F.col("before")) - left(after)).alias("removed"),
        (left(F.lit(0)) - left(F.col("filter")) - left(F.col("before")) + left(after)).alias("redundant"),
        (left(F.lit(whole).bitwiseXOR(F.col("filter"))) - left(F.lit(whole))).alias("unique_fails"),
        *[(left(F.col("before"), name) - left(after, name)).alias(f"{name}_lost") for name in labels],
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def _is_repeat(rows: DataFrame) -> DataFrame:
    """``rows`` with ``repeat``: a smaller ``id`` has the same ``digest``.

    A null id is larger than any other.  Rows are joined on digest and id together,
    so the many copies of one text spread over all tasks.
    """
    firsts = rows.groupBy(F.col("digest").alias("first_digest")).agg(F.min("id").alias("first_id"))
    same = (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id"))
    return rows.join(firsts, same, "left").withColumn("repeat", F.col("first_digest").isNull())


def audit_quality_filters(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """Audit five common filters over all texts, by part and order.

    The filters remove texts (A) with fewer than 200 words, (B) with fewer than
    half of their words distinct, (C) with more than 2 in 100 characters from A to
    Z, (D) with one of the characters ``#$%&*|``, and (E) equal to the text of a
    smaller id.  A null text is empty.  ``labels`` marks ids as ``quality`` and
    ``toxic``; of several rows for one id, any 1 counts.  Other columns are not
    read.  See ``audit_filters`` for the result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(part_col).cast("string").alias("part"), text.alias("text"))
    split = texts.withColumn("words", F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})")))
    n_words = F.size("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    compact = stored(split.select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (n_words < LEAST_WORDS).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("B"),
        (100 * capitals.cast("long") > 2 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    ), "filter-results")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = _is_repeat(compact).join(marks, "id", "left")
    failures = {name: F.col(name) for name in "ABCD"} | {"E": F.col("repeat")}
    return audit_filters(marked, failures, part=F.col("part"), labels={"good": F.col("good"), "toxic": F.col("toxic")})


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in all 120 orders."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_quality_filters(docs, labels)
