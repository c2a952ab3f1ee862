"""Find and remove byte strings that already stand in an earlier document.

This is suffix sorting by a difference cover, with comparisons no longer than they
need to be.  Positions whose place in the text belongs to the cover are samples.
Of any two equal strings of ``length`` bytes, some sample lies at the same offset in
both, together with the ``length - period + 1`` bytes that follow it.

1. Each sample is named by these bytes, three letters of a third each.  Sorting the
   names tells which samples occur again.
2. The names themselves form strings, and a triple of successive names stands for a
   longer piece of text.  Sorting the triples settles the inside of long repeats: if
   an earlier document has the piece, it has all strings inside it.
3. What remains are strings around a repeated sample that no piece has settled.
   They are sorted in turn, and each is compared with its equal neighbours.

Names are ordered by their hash, which brings equal names together like any other
order.  They are sorted in buckets, each of which holds a range of hashes.  Texts
are stored once as chunk files; only packed hashes are shuffled.  A chunk sends a
string once, with the smallest id that has it, so that a string in every document
makes one entry per chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import files
from sentiflow.llm.words import RangeHasher
from sentiflow.session import new_scratch_path, ship_package

# Perfect difference sets: each nonzero difference modulo the period occurs once.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
CHUNK_BYTES = 4 << 20
# Samples that meet in one bucket on average.
BUCKET_SAMPLES = 2_000_000
LEAST_BUCKETS = 64
# Bits of a sample's name besides its bucket.  Names only choose what is compared
# in full, so a few equal ones by chance do no harm.
_NAME_BITS = 28

_PACKET = "step int, bucket int, chunk binary, n long, payload binary, extra binary"
_LAST = np.iinfo(np.int64).max
_HASHER = RangeHasher(31)


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period whose names leave no gap between successive samples."""
    periods = [p for p in COVERS if 2 * p <= length + 1]
    if not periods:
        raise ValueError("repeats need a length of at least 13 bytes")
    return max(periods), COVERS[max(periods)]


def _packets(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    names = [f.split()[0] for f in _PACKET.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _cuts(bucket: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    at = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist() if len(bucket) else []
    return list(zip(at[:-1], at[1:], strict=True))


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


class _Chunk:
    """The bytes of one chunk file, and what other chunks answered about its strings."""

    def __init__(self, folder: str, name: bytes, length: int, buckets: int, answers: pa.Table | None = None) -> None:
        table = files.read_table(f"{folder}/{name.hex()}.arrow").combine_chunks()
        self.name, self.length, self.buckets, self.answers = name, length, buckets, answers
        self.period, self.cover = cover_for(length)
        self.width = length - self.period + 1
        self.ids = table["id"]
        self.texts = table["text"].combine_chunks()
        self.sizes = pc.binary_length(self.texts).to_numpy()
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.data = np.frombuffer(self.texts.buffers()[2] or b"", np.uint8)[: self.first[-1]]
        self.total = _HASHER.running_sum(_HASHER.bytes[self.data])
        # Ids by size, and for every byte the number of its document's id among them.
        self.sorted_ids, rank = np.unique(self.ids.combine_chunks().fill_null(_LAST).to_numpy(), return_inverse=True)
        self.owner = np.repeat(rank.astype(np.uint32), self.sizes)
        self.left = (np.repeat(self.first[1:], self.sizes) - np.arange(len(self.data))).astype(np.int32)

    def _sorted(self, at: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions by name, where each distinct name starts among them, and these names."""
        order = np.argsort(names)
        ranked = names[order]
        heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(at) else np.zeros(0, np.int64)
        return at[order], heads, ranked[heads]

    def _answers(self, step: int, bucket: np.ndarray) -> np.ndarray:
        """The answers of a step for distinct names, which are sorted by bucket."""
        found = np.zeros(len(bucket), bool)
        for row in self.answers.filter(pc.equal(self.answers["step"], step)).to_pylist():
            if row["n"]:
                a = np.searchsorted(bucket, row["bucket"])
                found[a : a + row["n"]] = _bits(row["payload"], row["n"])
        return found

    # Step 1: samples and their names.

    def _names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sampled = np.zeros(self.period, bool)
        sampled[list(self.cover)] = True
        place = np.concatenate([np.resize(sampled, n) for n in self.sizes.tolist()] or [sampled[:0]])
        at = np.flatnonzero(place & (self.left >= self.width))
        hashed = _HASHER.between(self.total, at, at + self.width)
        bucket = (hashed >> np.uint64(32)) % np.uint64(self.buckets)
        return self._sorted(at, bucket << np.uint64(_NAME_BITS) | hashed & np.uint64((1 << _NAME_BITS) - 1))

    def send_names(self) -> pa.RecordBatch:
        at, heads, names = self._names()
        again = np.diff(np.append(heads, len(at))) > 1
        bucket = (names >> np.uint64(_NAME_BITS)).astype(np.int64)
        low = (names & np.uint64((1 << _NAME_BITS) - 1)).astype("<u4")
        rows = []
        for a, b in _cuts(bucket):
            # Differences, byte by byte of each, compress well.
            steps = np.diff(low[a:b], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T
            rows.append((1, int(bucket[a]), self.name, b - a, steps.tobytes(), np.packbits(again[a:b]).tobytes()))
        # A chunk without samples still has to be answered.
        return _packets(rows or [(1, self.name[0] % self.buckets, self.name, 0, b"", b"")])

    @cached_property
    def _repeated(self) -> np.ndarray:
        """For every position, if a sample stands there whose name occurs again."""
        at, heads, names = self._names()
        again = self._answers(1, (names >> np.uint64(_NAME_BITS)).astype(np.int64))
        found = np.zeros(len(self.data), bool)
        found[at] = np.repeat(again, np.diff(np.append(heads, len(at))))
        return found

    # Steps 2 and 3: whole strings with the smallest id that has them.

    def _strings(self, step: int) -> tuple[np.ndarray, ...]:
        """The strings to compare in a step: ``_sorted`` by hash, with bucket and first owner of each."""
        if step == 2:
            width = self.width + 2 * self.period
            at = np.flatnonzero(self._repeated & (self.left >= width))
            at = at[self._repeated[at + self.period] & self._repeated[at + 2 * self.period]]
        else:
            width = self.length
            ends = np.flatnonzero(self._repeated)
            near = self._spread(np.maximum(ends - self.period + 1, 0), ends + 1)
            at = np.flatnonzero(near & (self.left >= width) & ~self._settled)
        at, heads, hashed = self._sorted(at, _HASHER.between(self.total, at, at + width))
        bucket = ((hashed >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)
        least = np.minimum.reduceat(self.owner[at], heads) if len(at) else np.zeros(0, np.uint32)
        return at, heads, hashed, bucket, least

    def send_strings(self, step: int) -> pa.RecordBatch:
        _, _, hashed, bucket, least = self._strings(step)
        rows = []
        for a, b in _cuts(bucket):
            owners, which = np.unique(least[a:b], return_inverse=True)
            which = which.astype("<u2" if len(owners) <= 1 << 16 else "<u4")
            extra = np.int64(len(owners)).tobytes() + self.sorted_ids[owners].tobytes() + which.tobytes()
            rows.append((step, int(bucket[a]), self.name, b - a, hashed[a:b].tobytes(), extra))
        return _packets(rows)

    def _earlier(self, step: int) -> np.ndarray:
        """Positions of the strings of a step that a smaller id has too."""
        at, heads, _, bucket, least = self._strings(step)
        counts = np.diff(np.append(heads, len(at)))
        return at[np.repeat(self._answers(step, bucket), counts) | (self.owner[at] > np.repeat(least, counts))]

    def _spread(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which positions lie in one of the ranges."""
        size = len(self.data) + 1
        edges = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(edges[:-1]) > 0

    @cached_property
    def _settled(self) -> np.ndarray:
        """Starts of strings inside of a longer piece that a smaller id has too."""
        at = self._earlier(2)
        return self._spread(at, at + self.width + 2 * self.period - self.length + 1)

    def remove(self) -> pa.Table:
        """The texts without all bytes of strings that a smaller id has too."""
        starts = np.concatenate([np.flatnonzero(self._settled), self._earlier(3)])
        gone = self._spread(starts, starts + self.length)
        removed = np.concatenate([[0], np.cumsum(gone)])
        begin = np.diff(gone.astype(np.int8), prepend=0) == 1
        heads = self.first[:-1][self.sizes > 0]
        begin[heads] = gone[heads]
        begins = np.flatnonzero(begin)
        row = np.searchsorted(self.first, begins, "right") - 1
        # A run of removed bytes ends with its text at the latest.
        stops = np.flatnonzero(np.concatenate([~gone, [True]]))
        ends = np.minimum(stops[np.searchsorted(stops, begins)], self.first[row + 1])
        spans = pa.StructArray.from_arrays([pa.array(begins - self.first[row]), pa.array(ends - self.first[row])], names=["start", "end"])
        kept = self.first - removed[self.first]
        rest = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.sizes), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(self.data[~gone].tobytes())])
        return pa.table({
            "id": self.ids, "n_bytes": pa.array(self.sizes, pa.int64()), "n_removed": pa.array(self.sizes - np.diff(kept), pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(self.sizes) + 1)), pa.int32()), spans),
            "kept": rest.cast(pa.binary()),
        })


def _match_names(group: pa.Table) -> pa.Table:
    """Tell each chunk which of its names occur elsewhere or more than once."""
    rows = [r for r in group.to_pylist() if r["n"]]
    values = [np.cumsum(np.ascontiguousarray(np.frombuffer(r["payload"], np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32) for r in rows]
    ranked = np.sort(np.concatenate([np.zeros(0, np.uint32), *values]))
    shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    out = [(1, group["bucket"][0].as_py(), r["chunk"], 0, b"", b"") for r in group.to_pylist() if not r["n"]]
    for row, own in zip(rows, values, strict=True):
        place = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
        again = _bits(row["extra"], row["n"]) | (shared[place] == own if len(shared) else False)
        out.append((1, row["bucket"], row["chunk"], row["n"], np.packbits(again).tobytes(), b""))
    return pa.Table.from_batches([_packets(out)])


def _owners(packed: pa.Buffer, n: int) -> np.ndarray:
    """The smallest ids of the strings of a packet, from its list of ids and numbers in it."""
    ids = np.frombuffer(packed, "<i8", int(np.frombuffer(packed, "<i8", 1)[0]), 8)
    return ids[np.frombuffer(packed, "<u2" if len(ids) <= 1 << 16 else "<u4", n, 8 + ids.nbytes)]


def _match_strings(group: pa.Table) -> pa.Table:
    """Tell each chunk which of its strings another one has with a smaller id."""
    sizes = group["n"].to_numpy()
    hashes = np.concatenate([np.frombuffer(p.as_buffer(), np.uint64) for p in group["payload"]])
    owners = np.concatenate([_owners(p.as_buffer(), n) for p, n in zip(group["extra"], sizes, strict=True)])
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    least = np.minimum.reduceat(owners[order], np.flatnonzero(new))
    earlier = np.empty(len(hashes), bool)
    earlier[order] = owners[order] > least[np.cumsum(new) - 1]
    return pa.Table.from_batches([_packets([
        (step, bucket, chunk, n, np.packbits(earlier[end - n : end]).tobytes(), b"")
        for step, bucket, chunk, end, n in zip(*(group[c].to_pylist() for c in ("step", "bucket", "chunk")), np.cumsum(sizes), sizes.tolist(), strict=True)
    ])])


def _store(folder: str, max_bytes: int):
    """Texts into chunk files; a row with name and size for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def flush() -> pa.RecordBatch:
            schema = pa.schema([("id", pa.int64()), ("text", pa.large_binary())])
            path = files.write_table(folder, pa.Table.from_batches(held).cast(schema).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([uuid.UUID(path[-38:-6]).bytes]), pa.array([size])], names=["chunk", "bytes"])

        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            begin = done = 0
            while begin < len(batch):
                stop = max(begin + 1, int(np.searchsorted(ends, done + max_bytes - size, "right")))
                held.append(batch.slice(begin, stop - begin))
                size += int(ends[stop - 1]) - done
                begin, done = stop, int(ends[stop - 1])
                if size >= max_bytes or begin < len(batch):
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return run


def remove_repeated_strings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that an earlier document also has.

    Texts count as UTF-8 bytes, and strings never reach from one into the next.
    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``removed``
    (maximal ranges of removed bytes) and ``kept``, the remaining bytes.  A null
    text is empty.  A null id is later than all others; rows that share an id are
    one document, and none of them is earlier than another.  Columns besides id and
    text are not read.
    """
    cover_for(length)
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    folder = new_scratch_path(spark, "strings")
    texts = f"{folder}/texts"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    rows.mapInArrow(_store(texts, CHUNK_BYTES), "chunk binary, bytes long").write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    total, n = chunks.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    buckets = max(LEAST_BUCKETS, total // (4 * BUCKET_SAMPLES))

    def by_chunk(work: Callable[[_Chunk], pa.RecordBatch | pa.Table]):
        def run(answers: pa.Table) -> pa.Table:
            out = work(_Chunk(texts, answers["chunk"][0].as_py(), length, buckets, answers))
            return out if isinstance(out, pa.Table) else pa.Table.from_batches([out])

        return run

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (c for b in batches for c in b["chunk"].to_pylist()):
            yield _Chunk(texts, name, length, buckets).send_names()

    def answered(packets: DataFrame, match: Callable[[pa.Table], pa.Table], step: int) -> DataFrame:
        packets.groupBy("bucket").applyInArrow(match, _PACKET).write.parquet(f"{folder}/answers-{step}")
        return spark.read.schema(_PACKET).parquet(f"{folder}/answers-{step}")

    answers = answered(chunks.select("chunk").repartition(max(1, min(n, 100_000))).mapInArrow(names, _PACKET), _match_names, 1)
    for step in (2, 3):
        strings = answers.groupBy("chunk").applyInArrow(by_chunk(lambda chunk, step=step: chunk.send_strings(step)), _PACKET)
        answers = answers.unionByName(answered(strings, _match_strings, step))
    kept = answers.groupBy("chunk").applyInArrow(
        by_chunk(_Chunk.remove), "id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return kept.withColumnRenamed("id", id_col)


def string_removal_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated strings of 50 bytes are gone."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"), length=50).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
