"""How the vocabulary of each source differs from that of the others.

Most terms are rare, and most are missing from most sources, so a source's counts
hold few different values.  The vocabulary of a language is therefore reordered to
bring equal counts together, and each source's counts are stored as runs.  Two
sources are compared by cutting their runs at each other's boundaries: within such
a piece both counts are constant, and one value times its length is the sum over
all of its terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.components import stored
from sentiflow.session import ship_package

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Terms that a task counts before it passes them on, and table cells (terms times
# sources) of one piece of a vocabulary; with many sources it has a cell per pair.
_HELD_TERMS = 400_000
_CELLS = 100_000
# Terms are runs of ASCII letters and of all bytes beyond ASCII; capitals are lowered.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source.

    Each group also has a row for the empty term, so that none is lost.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            terms = [b"", *n]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
            ], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            terms = text.as_py().translate(_TERM_BYTES).split()
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(n)
            n.update(terms)
            docs.update(set(terms))
            size += len(n)
            if size > _HELD_TERMS:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * terms))``, three digits at a time to stay within 64 bits."""
    rest, parts, out = counts + 2, total + 2 * terms, np.zeros(len(counts), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, parts)
        out = out * 1000 + digits
    return out + 1


def _compare(vectors: pa.Table, groups: pa.Table) -> pa.Table:
    """Sums over one piece of a language's vocabulary, for all pairs of its sources."""
    sources = groups["source"].to_pylist()
    counts = np.zeros((len(sources), len(vectors)), np.int64)
    lengths = vectors["length"].to_numpy()
    if len(vectors):
        lists = vectors["counts"].combine_chunks()
        entries = lists.flatten()
        row = np.repeat(np.arange(len(vectors)), lists.value_lengths().to_numpy())
        column = pc.index_in(entries.field("source"), groups["source"].combine_chunks()).to_numpy()
        counts[column, row] = entries.field("n").to_numpy()
        order = np.lexsort(counts)
        counts, lengths = counts[:, order], lengths[order]
    ends = np.cumsum(lengths)
    runs = []
    for own, total, terms in zip(counts, groups["total"].to_pylist(), groups["terms"].to_pylist(), strict=True):
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        runs.append((starts, shares(own[starts], total, terms)))
    found: list[tuple[str, str, int]] = []
    for i, (starts, share) in enumerate(runs):
        for j, (others, other) in enumerate(runs[:i]):
            cuts = np.union1d(starts, others)
            p, q = share[np.searchsorted(starts, cuts, "right") - 1], other[np.searchsorted(others, cuts, "right") - 1]
            sizes = np.diff(np.concatenate([ends[cuts] - lengths[cuts], ends[-1:]]))
            value = int(((p - q) ** 2 // (p + q) * sizes).sum())
            found += [(sources[i], sources[j], value), (sources[j], sources[i], value)]
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    kinds = (pa.string(), pa.string(), pa.int64())
    lang = pa.array([groups["lang"][0].as_py()] * len(found), pa.string())
    return pa.Table.from_arrays([lang, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["lang", "source", "item", "value"])


def compare_sources(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart.

    Terms in fewer than ``least_documents`` documents of the language are left out.
    A term's share in a group is a whole number of billionths, with two occurrences
    added to each term.  Shares p and q differ by ``(p - q)**2 / (p + q)``, rounded
    down.  Rows of ``part`` "pair" have another source as ``item`` and the sum over
    all terms as ``value``; rows of part "term" have the ``top`` terms that are more
    frequent in the source than in the language.  ``rank`` counts from 1 by falling
    value, ties by item.  Null text, language and source are empty strings, and
    a source without terms is compared like any other.
    """
    ship_package(docs.sparkSession)
    columns = {"text": text_col, "lang": lang_col, "source": source_col}
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = stored(
        counts.where("term <> ''").groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts")
        ).where(F.col("docs") >= least_documents), "vocabulary",
    )
    in_source = kept.select("lang", "term", "all", F.inline("counts"))
    in_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    groups = stored(
        counts.where("term = ''").select("lang", "source")
        .join(in_source.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(in_lang, "lang", "left").na.fill(0), "sources",
    )

    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    need = F.col("sources") * F.col("terms") / F.greatest(F.lit(_CELLS), F.col("sources") * F.col("sources"))
    pieces = 1 + int(sizes.agg(F.max(need)).first()[0] or 0)
    piece = F.pmod(F.xxhash64("counts"), F.lit(pieces)).cast("int").alias("piece")
    vectors = kept.groupBy("lang", "counts").agg(F.count("*").alias("length")).select("lang", piece, "counts", "length")
    everywhere = groups.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    compared = vectors.groupBy("lang", "piece").cogroup(everywhere.groupBy("lang", "piece")).applyInArrow(
        _compare, "lang string, source string, item string, value long"
    )
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def share(count: str, total: str) -> F.Column:
        return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0)) div cast({total} + 2 * terms as decimal(20, 0))")

    both = in_source.join(groups, ["lang", "source"]).withColumn("p", share("n", "total")).withColumn("q", share("all", "lang_total"))
    terms = both.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        df.withColumn("rank", place).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", pairs), ("term", terms))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of each language, and their typical terms."""
    return compare_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
