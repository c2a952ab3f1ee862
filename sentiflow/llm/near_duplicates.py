"""Near-duplicate documents: SimHash fingerprints linked by covering bit masks.

Bit i of a fingerprint gets a nonzero code of ``max_bits + 1`` bits.  For every
nonzero mask value v there is one table; its key keeps the fingerprint bits whose
code has odd overlap with v.  Whatever ``max_bits`` positions differ, some v has
even overlap with all their codes, so the two fingerprints agree on that table's
key: no pair within the radius is missed.

Fingerprints that share a key are not compared pair by pair.  Each one lists its
variants with one free bit flipped; two fingerprints are at most two bits apart
exactly if they have a variant in common.  A group of n near copies thus costs
n times the number of free bits, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components, stored
from sentiflow.llm.words import releasing
from sentiflow.session import ship_package

HASH_SEED = 42
BITS = 64
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of the hash bits over all shingles of the lower-cased words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = [joined[a:b] for a, b in zip(starts[k : k + _SHINGLES_AT_ONCE].tolist(), ends[k : k + _SHINGLES_AT_ONCE].tolist(), strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(HASH_SEED)), "<u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            prints = pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], prints], names=["id", "print"])

    return run


def covering_masks(max_bits: int) -> list[int]:
    """Key masks such that any ``max_bits`` positions are outside one of them."""
    codes = (1 << (max_bits + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if (((i % codes) + 1) & v).bit_count() % 2) for v in range(1, codes + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect distinct fingerprints within ``max_bits``.

    Only a spanning part of the links is returned: each shared variant links its
    fingerprints to the smallest of them.
    """
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"), F.lit(_signed(~m & (2**64 - 1))).alias("free"))
        for t, m in enumerate(covering_masks(max_bits))
    ]))
    keyed = prints.select("print", tables.alias("x")).select("print", "x.*")
    shared = keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    free = keyed.join(shared, ["t", "key"], "left_semi").groupBy("print").agg(F.bit_or("free").alias("free"))
    one_bit = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)])
    flips = F.filter(one_bit, lambda bit: bit.bitwiseAND(F.col("free")) != 0)
    variants = free.select("print", F.explode(F.concat(F.array(F.lit(0).cast("long")), flips)).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant")
    )
    # At a radius of one bit, the shared variant must be one of the fingerprints.
    hub = F.min("print") if max_bits == 2 else F.min(F.when(F.col("print") == F.col("variant"), F.col("print")))
    hubs = variants.groupBy("variant").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1 and hub is not null")
    return variants.join(hubs, "variant").where("print <> hub").select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct()


def group_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Give every document its fingerprint and the smallest id it is linked to.

    Documents link if their fingerprints differ in at most ``max_bits`` (0 to 2)
    bits, and links chain.  Returns the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, one row per input row.  A text without words,
    null included, has fingerprint zero; a null id takes part but never names a
    group unless all ids of the group are null.  Other columns are not read.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(rows.mapInArrow(releasing(_fingerprints(shingle)), "id long, print long"), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    if max_bits:
        linked = connected_components(fingerprint_links(firsts.select("print"), max_bits))
        labelled = firsts.join(linked, firsts["print"] == linked["node"], "left").select(
            "print", "first", F.coalesce("component", "print").alias("component")
        )
        smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
        firsts = labelled.join(smallest, "component").select("print", F.col("component_id").alias("first"))
    return prints.join(firsts, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, two bits."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=3, max_bits=2)
