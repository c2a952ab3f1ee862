"""Find benchmark items, also reworded ones, in a corpus.

1. Passages of eight words are rows of a TF-IDF matrix, with words hashed to
   columns.  A randomised singular value decomposition, summed up over all
   partitions, gives the latent directions of the corpus.
2. Every run of passages as long as an item is compared with it by the cosine of
   their latent coordinates.
3. What comes close is checked word by word: the longest common subsequence
   must cover most of the item, or a good part of it and the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.words import LOWER, PLAIN_BYTES, Block, RangeHasher, blocks, mix, releasing
from sentiflow.session import ship_package

PASSAGE_WORDS = 8
COLUMNS = 1 << 15
RANK = 48
SKETCH_ROWS = 95
# Power of the inverse frequency; above 1, common words count for less.
SHARPNESS = 4
LEAST_COSINE = 0.25
# A run of passages is compared word by word only if its word signature has this
# share of the item's bits.
LEAST_BITS = 0.5
# Shares of an item's words that a common subsequence must cover.
VERBATIM, REWORDED = 0.8, 0.6
# Share of the answer's words that must be there if an item is reworded; without
# an answer column, the last fifth of the item stands for it.
ANSWER = 0.8
# Items are held by every task; a larger benchmark has to be searched in parts.
MOST_ITEMS = 100_000

_PIECES = 64
_HASHER = RangeHasher(41)


def _hashes(block: Block) -> np.ndarray:
    return _HASHER.ranges(_HASHER.bytes[LOWER[block.data]], block.starts, block.ends)


def _columns(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(49)).astype(np.int64)


def _passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage, and the first passage of every row."""
    counts = -(-np.diff(block.first) // PASSAGE_WORDS)
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(block)), counts)
    return block.first[row] + (np.arange(first[-1]) - first[row]) * PASSAGE_WORDS, first


def _pieces(table: np.ndarray) -> pa.RecordBatch:
    parts = np.split(table.astype("<f4"), _PIECES)
    return pa.RecordBatch.from_pydict({"piece": pa.array(range(_PIECES), pa.int32()), "total": pa.array([p.tobytes() for p in parts], pa.binary())})


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signed sums of passages: the word counts times a random sparse matrix.

    A passage's words decide which sum it joins and with which sign.  A last row
    has the plain counts.
    """
    total = np.zeros((SKETCH_ROWS + 1) * COLUMNS)
    for batch in batches:
        # Every block adds to the whole table, so fewer and larger ones are cheaper.
        for block in blocks(batch["text"], 1 << 21, PLAIN_BYTES):
            hashes = _hashes(block)
            starts, _ = _passages(block)
            if not len(starts):
                continue
            drawn = mix(np.add.reduceat(hashes, starts))
            sizes = np.diff(np.append(starts, len(hashes)))
            columns = _columns(hashes)
            places = np.repeat((drawn % np.uint64(SKETCH_ROWS)).astype(np.int64) * COLUMNS, sizes) + columns
            signs = np.repeat((drawn >> np.uint64(63)).astype(np.float64) * 2 - 1, sizes)
            total += np.bincount(places, signs, len(total))
            total[-COLUMNS:] += np.bincount(columns, minlength=COLUMNS)
    yield _pieces(total)


def _vectors(columns: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``table`` over the words of each passage."""
    sizes = np.diff(np.append(starts, len(columns)))
    total = table[columns[starts]]
    for k in range(1, PASSAGE_WORDS):
        longer = np.flatnonzero(sizes > k)
        if len(longer) == len(starts):
            total += table[columns[starts + k]]
        else:
            total[longer] += table[columns[starts[longer] + k]]
    return total


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per passage 256 bits, of which each word sets one."""
    bits = np.uint64(1) << (hashes & np.uint64(63))
    lane = (hashes >> np.uint64(6)) & np.uint64(3)
    return np.stack([np.bitwise_or.reduceat(bits * (lane == k), starts) for k in range(4)], axis=1)


def _add(group: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x.as_buffer(), "<f4") for x in group["total"]], axis=0, dtype=np.float64)
    return pa.table({"piece": group["piece"][:1], "total": pa.array([total.astype("<f4").tobytes()], pa.binary())})


def _summed(parts: DataFrame) -> np.ndarray:
    """Add up the tasks' tables, whose size is fixed, and fetch the sum."""
    rows = parts.groupBy("piece").applyInArrow(_add, "piece int, total binary").collect()
    return np.concatenate([np.frombuffer(r.total, "<f4") for r in sorted(rows, key=lambda r: r.piece)])


def latent_directions(texts: DataFrame) -> np.ndarray:
    """Per column, its TF-IDF weight times its latent coordinates."""
    sketch = _summed(texts.mapInArrow(releasing(_sketch), "piece int, total binary")).reshape(-1, COLUMNS).astype(np.float64)
    counts = sketch[-1]
    weights = np.log((counts.sum() + COLUMNS) / (counts + 1)) ** SHARPNESS
    _, singular, directions = np.linalg.svd(sketch[:-1] * weights, full_matrices=False)
    directions = directions[:RANK] / np.maximum(singular[:RANK, None], max(singular[0], 1e-12) * 1e-6)
    return (weights * directions).T.astype(np.float32)


def common_subsequence(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, with a bit per word of ``one``."""
    places: dict[int, int] = {}
    for k, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << k
    whole = (1 << len(one)) - 1
    free = whole
    for word in other:
        used = free & places.get(word, 0)
        free = ((free + used) | (free - used)) & whole
    return len(one) - free.bit_count()


def _span(words: int) -> int:
    """Passages that cover an item wherever it starts, in steps of a fifth."""
    need, span = -(-(words + PASSAGE_WORDS - 1) // PASSAGE_WORDS), 2
    while span < need:
        span = max(span + 1, span * 6 // 5)
    return span


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _search(shared, least_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, items = shared.value
        spans: dict[int, list[int]] = {}
        for k, (_, words, _) in enumerate(items):
            spans.setdefault(_span(len(words)), []).append(k)
        if not items:
            return
        targets = {s: _unit(np.stack([table[_columns(np.array(items[k][1], np.uint64))].sum(axis=0) for k in own])) for s, own in spans.items()}
        signed = np.stack([_signatures(np.array(w, np.uint64), np.zeros(1, np.int64))[0] for _, w, _ in items])
        n_bits = np.bitwise_count(signed).sum(axis=1)
        for batch in batches:
            found = []
            for block in blocks(batch["text"], word_bytes=PLAIN_BYTES):
                hashes = _hashes(block)
                starts, first = _passages(block)
                if not len(starts):
                    continue
                sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(_vectors(_columns(hashes), starts, table), axis=0, dtype=np.float64)])
                row = np.repeat(np.arange(len(block)), np.diff(first))
                signatures = _signatures(hashes, starts)
                for span, target in targets.items():
                    ends = np.minimum(np.arange(len(starts)) + span, first[row + 1])
                    near = _unit((sums[ends] - sums[:-1]).astype(np.float32)) @ target.T
                    places, close = np.nonzero(near >= least_cosine)
                    number = np.array(spans[span])[close]
                    run = signatures.copy()
                    for k in range(1, span):
                        run[:-k] |= signatures[k:]
                    common = np.bitwise_count(run[places] & signed[number]).sum(axis=1)
                    alike = common >= LEAST_BITS * n_bits[number]
                    for p, t, n in zip(places[alike].tolist(), close[alike].tolist(), number[alike].tolist(), strict=True):
                        item, words, answer = items[n]
                        begin, end = int(starts[p]), int(min(starts[p] + span * PASSAGE_WORDS, block.first[row[p] + 1]))
                        text = hashes[begin:end].tolist()
                        cover = common_subsequence(words, text) / len(words)
                        told = common_subsequence(answer, text) / len(answer)
                        if cover >= VERBATIM or (cover >= REWORDED and told >= ANSWER):
                            at = begin - int(block.first[row[p]])
                            found.append((int(row[p]) + block.row, item, at, end - begin, float(near[p, t]), cover, told))
            columns = list(zip(*found, strict=True)) or [[]] * 7
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(columns[0], pa.int64())), *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True))],
                names=["id", "item", "start", "n_words", "cosine", "cover", "answer"],
            )

    return run


def _plain_words(texts: list[str | None]) -> list[list[int]]:
    out: list[list[int]] = []
    for block in blocks(pa.array(texts, pa.string()), word_bytes=PLAIN_BYTES):
        hashes = _hashes(block).tolist()
        out += [hashes[a:b] for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
    return out


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", answer_col: str | None = None, least_cosine: float = LEAST_COSINE,
) -> DataFrame:
    """Benchmark items found in documents, one row per document id and item.

    Returns the id, ``item`` and, for the best passage, ``start`` (in words
    without punctuation), ``n_words``, ``cosine``, ``cover`` and ``answer`` (the
    shares of the item and of its answer that are there in order).  Items
    without words find nothing; null texts hold nothing.  Rows that share an id
    are reported together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string"), F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")).limit(MOST_ITEMS + 1).collect()
    if len(rows) > MOST_ITEMS:
        raise ValueError(f"search at most {MOST_ITEMS} benchmark items at a time")
    words, answers = _plain_words([r[1] for r in rows]), _plain_words([r[2] for r in rows])
    items = [(r[0], w, a or w[-max(3, len(w) // 5) :]) for r, w, a in zip(rows, words, answers, strict=True) if w]
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    schema = "id long, item long, start long, n_words long, cosine double, cover double, answer double"
    table = latent_directions(texts) if items else np.zeros((COLUMNS, 1), np.float32)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = named.mapInArrow(releasing(_search(spark.sparkContext.broadcast((table, items)), least_cosine)), schema)
    best = F.max_by(F.struct("start", "n_words", "cosine", "cover", "answer"), F.struct("cover", "cosine", -F.col("start")))
    return found.groupBy("id", "item").agg(best.alias("best")).select(F.col("id").alias(id_col), "item", "best.*")


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and its place."""
    return find_benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
