"""Find and remove passages that already stand in an earlier document.

A passage is a run of at least ``window`` words.  Every such run contains a
whole block of ``(window + 1) // 2`` words at a multiple of that length, so:

1. Each document's non-overlapping blocks form the index, and every rolling
   window of the block's length probes it.
2. Hits are extended to the left and right as long as the text repeats; what is
   shorter than ``window`` words is dropped.
3. The windows of the remaining runs are compared exactly (by 64-bit hashes
   within a hash bucket): the document with the smallest id keeps them.

Texts are first stored as chunk files in the shared folder.  What is shuffled
afterwards are packed hashes, not texts: about three bytes for each probe and
ten for each word of a repeated run.  No pair of documents is ever formed, so a
passage in a million documents costs a million entries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import files
from sentiflow.llm.words import blocks, mix, window_hashes
from sentiflow.session import new_scratch_path, ship_package

# Text bytes of a chunk file, and hashes that meet in one group at most.
CHUNK_BYTES = 8 << 20
BUCKET_WORDS = 4_000_000
LEAST_BUCKETS = 128

# Stands for a null id while documents are compared.
_LAST_ID = (1 << 63) - 1

_PACKET = "bucket int, chunk string, items long, payload binary, extra binary"


def _pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 32-bit values as differences, byte by byte of each, which compress well."""
    steps = np.diff(values, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_sorted(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(payload, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


class _Chunk:
    """The words of one chunk file, with the row and word number of each."""

    def __init__(self, path: str) -> None:
        table = files.read_table(path).combine_chunks()
        self.ids = table["id"].to_numpy()
        self.texts = table["text"]
        hashes, counts = [], []
        for column in self.texts.chunks:
            for block in blocks(column):
                hashes.append(block.word_hashes())
                counts.append(np.diff(block.first))
        self.words = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.counts = np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.row = np.repeat(np.arange(len(self.ids)), self.counts)
        self.place = np.arange(len(self.words)) - self.first[self.row]

    def starts(self, width: int) -> np.ndarray:
        return np.flatnonzero(self.place + width <= self.counts[self.row])


def _probes(chunk: _Chunk, block: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Rolling windows by bucket and hash: starts, order, group starts, keys."""
    at = chunk.starts(block)
    hashes = window_hashes(chunk.words, at, block)
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint64)
    keys = (bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(at) else np.zeros(0, np.int64)
    return at, order, new, ranked[new]


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields]
    )


def _store(folder: str, max_bytes: int):
    """Texts into chunk files; a row with path and size for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).cast(pa.schema([("id", pa.int64()), ("text", pa.large_string())]))
            return _batch("chunk string, bytes long", [(files.write_table(folder, table), size)])

        for batch in batches:
            lengths = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
            begin = done = 0
            while begin < len(batch):
                stop = max(begin + 1, int(np.searchsorted(lengths, done + max_bytes - size, "right")))
                held.append(batch.slice(begin, stop - begin))
                size += int(lengths[stop - 1]) - done
                begin, done = stop, int(lengths[stop - 1])
                if size >= max_bytes or begin < len(batch):
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return run


def _send_probes(block: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["chunk"].to_pylist()):
            chunk = _Chunk(path)
            at, order, new, keys = _probes(chunk, block, buckets)
            if not len(at):  # texts too short to repeat: the chunk still needs an answer
                yield _batch(_PACKET, [(zlib.crc32(path.encode()) % buckets, path, 0, b"", b"")])
                continue
            indexed = np.maximum.reduceat((chunk.place[at] % block == 0)[order], new)
            rows = chunk.row[at][order]
            shared = np.maximum.reduceat(rows, new) != np.minimum.reduceat(rows, new)
            flags = indexed.astype(np.uint8) | (shared.astype(np.uint8) << 1)
            bucket = keys >> np.uint64(32)
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
            low = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            yield _batch(_PACKET, [
                (int(bucket[a]), path, int(b - a), _pack_sorted(low[a:b]), np.packbits([flags[a:b] & 1, flags[a:b] >> 1], axis=1).tobytes())
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)
            ])

    return run


def _match_probes(group: pa.Table) -> pa.Table:
    """Which hashes of a bucket repeat, and which of them hit an indexed block."""
    sizes = group["items"].to_numpy()
    ends = np.cumsum(sizes)
    values = np.concatenate([np.zeros(0, np.uint32), *(_unpack_sorted(p.as_buffer()) for p in group["payload"])])
    indexed, shared = np.zeros(len(values), bool), np.zeros(len(values), bool)
    for packed, end, n in zip(group["extra"], ends, sizes, strict=True):
        if n:
            both = np.frombuffer(packed.as_buffer(), np.uint8).reshape(2, -1)
            indexed[end - n : end], shared[end - n : end] = np.unpackbits(both, axis=1, count=n).astype(bool)
    repeats = hits = np.zeros(len(values), bool)
    if len(values):
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        heads = np.flatnonzero(new)
        many = (np.diff(np.append(heads, len(values))) > 1) | np.logical_or.reduceat(shared[order], heads)
        anchor = many & np.logical_or.reduceat(indexed[order], heads)
        which = np.cumsum(new) - 1
        repeats, hits = np.empty(len(values), bool), np.empty(len(values), bool)
        repeats[order], hits[order] = many[which], anchor[which]
    return pa.Table.from_batches([_batch(_PACKET, [
        (b, c, n, np.packbits(repeats[e - n : e]).tobytes(), np.packbits(hits[e - n : e]).tobytes())
        for b, c, e, n in zip(group["bucket"].to_pylist(), group["chunk"].to_pylist(), ends, sizes.tolist(), strict=True)
    ])])


def _repeated_runs(chunk: _Chunk, answers: pa.Table, window: int, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows in maximal runs around the hits."""
    at, order, new, keys = _probes(chunk, block, buckets)
    repeats = np.zeros(len(chunk.words) + 1, np.int64)
    hits = np.zeros(len(chunk.words) + 1, np.int64)
    if len(at):
        bucket = (keys >> np.uint64(32)).astype(np.int64)
        found = np.zeros((2, len(keys)), bool)
        for b, n, payload, extra in zip(*(answers[c].to_pylist() for c in ("bucket", "items", "payload", "extra")), strict=True):
            if n:
                a = np.searchsorted(bucket, b)
                found[0, a : a + n], found[1, a : a + n] = _bits(payload, n), _bits(extra, n)
        which = np.zeros(len(at), np.int64)
        which[new[1:]] = 1
        which = np.cumsum(which)
        repeats[at[order]], hits[at[order]] = found[0][which], found[1][which]
    repeats, hits = np.concatenate([[0], np.cumsum(repeats)]), np.concatenate([[0], np.cumsum(hits)])
    starts = chunk.starts(window)
    span = window - block + 1
    inside = (repeats[starts + span] - repeats[starts] == span) & (hits[starts + span] > hits[starts])
    starts = starts[inside]
    return starts, window_hashes(chunk.words, starts, window, family=1)


def _send_runs(window: int, block: int, buckets: int):
    def run(group: pa.Table) -> pa.Table:
        path = group["chunk"][0].as_py()
        chunk = _Chunk(path)
        starts, hashes = _repeated_runs(chunk, group, window, block, buckets)
        rows = []
        bucket = (mix(hashes) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(starts) else np.zeros(0, int)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = order[a:b]
            owners, sizes = np.unique(chunk.row[starts[own]], return_counts=True)
            rows.append((int(bucket[own[0]]), path, len(own), hashes[own].tobytes(), np.stack([chunk.ids[owners], sizes]).astype("<i8").tobytes()))
        return pa.Table.from_batches([_batch(_PACKET, rows)])

    return run


def _match_runs(group: pa.Table) -> pa.Table:
    """Mark every window that also starts in a document with a smaller id."""
    sizes = group["items"].to_numpy()
    hashes = np.concatenate([np.frombuffer(p.as_buffer(), np.uint64) for p in group["payload"]])
    owners = np.concatenate([np.repeat(*np.frombuffer(p.as_buffer(), "<i8").reshape(2, -1)) for p in group["extra"]])
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    least = np.minimum.reduceat(owners[order], np.flatnonzero(new))
    later = np.empty(len(hashes), bool)
    later[order] = owners[order] > least[np.cumsum(new) - 1]
    return pa.Table.from_batches([_batch(_PACKET, [
        (-1 - b, c, n, np.packbits(later[e - n : e]).tobytes(), b"")
        for b, c, e, n in zip(group["bucket"].to_pylist(), group["chunk"].to_pylist(), np.cumsum(sizes), sizes.tolist(), strict=True)
    ])])


def _remove(window: int, block: int, buckets: int):
    def run(group: pa.Table) -> pa.Table:
        chunk = _Chunk(group["chunk"][0].as_py())
        first = pc.greater_equal(group["bucket"], 0)
        starts, hashes = _repeated_runs(chunk, group.filter(first), window, block, buckets)
        bucket = (mix(hashes) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        later = np.zeros(len(starts), bool)
        marks = group.filter(pc.invert(first))
        for b, n, payload in zip(*(marks[c].to_pylist() for c in ("bucket", "items", "payload")), strict=True):
            a = np.searchsorted(bucket[order], -1 - b)
            later[order[a : a + n]] = _bits(payload, n)
        cover = np.zeros(len(chunk.words) + 1, np.int64)
        np.add.at(cover, starts[later], 1)
        np.add.at(cover, starts[later] + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        kept, spans = [], []
        for row, text in enumerate(t for c in chunk.texts.chunks for t in c):
            data = (text.as_py() or "").encode()
            words, out = data.split(), gone[chunk.first[row] : chunk.first[row + 1]]
            edges = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            if len(edges):
                words = [w for w, drop in zip(words, out.tolist(), strict=True) if not drop]
            kept.append(b" ".join(words).decode())
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
        place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({
            "id": pa.array(chunk.ids, pa.int64()),
            "n_words": pa.array(chunk.counts, pa.int64()),
            "n_removed": pa.array(removed[chunk.first[1:]] - removed[chunk.first[:-1]], pa.int64()),
            "kept_text": pa.array(kept, pa.string()),
            "removed": pa.array(spans, pa.list_(place)),
        })

    return run


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 13
) -> DataFrame:
    """Remove every word covered by a window that an earlier document also has.

    Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``kept_text`` (the kept words joined by one space) and ``removed`` (word
    ranges).  Only windows of other documents count; rows that share an id are
    one document in that respect.  A null text is empty.  A null id is
    later than all others, and rows with one count as one document.  Columns besides id and text are not read, so their names may
    clash with anything.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    block = (window + 1) // 2
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )
    folder = new_scratch_path(spark, "passages")
    rows.mapInArrow(_store(f"{folder}/texts", CHUNK_BYTES), "chunk string, bytes long").write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    total, n = chunks.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    buckets = max(LEAST_BUCKETS, -(-total // (6 * BUCKET_WORDS)))
    spread = chunks.select("chunk").repartition(max(1, min(n, 100_000)))
    probes = spread.mapInArrow(_send_probes(block, buckets), _PACKET)
    probes.groupBy("bucket").applyInArrow(_match_probes, _PACKET).write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    runs = hits.groupBy("chunk").applyInArrow(_send_runs(window, block, buckets), _PACKET)
    marks = runs.groupBy("bucket").applyInArrow(_match_runs, _PACKET)
    out = hits.unionByName(marks).groupBy("chunk").applyInArrow(
        _remove(window, block, buckets),
        "id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, end: long>>",
    )
    return out.withColumn("id", F.nullif("id", F.lit(_LAST_ID))).withColumnRenamed("id", id_col)


def passage_removal_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 13 words are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
