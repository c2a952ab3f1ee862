"""Token ids as Arrow files of equal-length sequences.

A token file is an uncompressed Arrow IPC file.  Its record batches hold the
columns ``ids`` and ``mask``, both fixed-size lists, so sequence i of a
memory-mapped file is found by arithmetic and read without copying.  Documents
follow one another without gaps; only the end of a file is padded, with mask
false.  A second file beside it lists the documents with their place.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm import files
from sentiflow.llm.components import stored
from sentiflow.llm.words import releasing
from sentiflow.session import new_scratch_path, ship_package

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 0
# Texts are encoded in blocks of about this many bytes; a longer text is its own.
_BLOCK_BYTES = 4 << 20
# What a Python worker keeps of earlier blocks: text pieces, 150 bytes each or so.
_CACHED_PIECES = 400_000

_MANIFEST = "tokens string, documents string, first_id long, n_tokens long"
# Byte-level models name a byte by the character of its number if that is
# printable, and the others by the characters from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_NAMES[32])

_CODES = np.arange(256)
_VISIBLE = (_CODES > 32) & (_CODES < 127)
_LETTER, _DIGIT = (np.array([b < 128 and test(chr(b)) for b in range(256)]) for test in (str.isalpha, str.isdigit))
_MARK = _VISIBLE & ~_LETTER & ~_DIGIT
# First bytes of characters that are never white space.
_OPENS_VISIBLE = _VISIBLE | (_CODES > 0xC2) & ~np.isin(_CODES, [0xE1, 0xE2, 0xE3])
_encoders: dict[int, "TextEncoder"] = {}


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut texts such that each piece can be encoded on its own.

    A byte-level model first splits a text into runs of letters, of digits, of
    other marks and of white space, where one space may lead a run and an
    apostrophe may take letters with it.  Cuts are made only where a run must
    begin, whatever stands around: at a space before a visible character, at white
    space after one, after a lone line feed, and where ASCII letters, digits and
    marks meet, except after an apostrophe.
    """
    here, before = data[1:], data[:-1]
    cut = np.zeros(len(data) + 1, bool)
    letter, digit, mark, opens = (table[data] for table in (_LETTER, _DIGIT, _MARK, _OPENS_VISIBLE))
    cut[1:-2] = (here[:-1] == 32) & opens[2:]
    # The last character is visible: ASCII, or two bytes from a range without white space.
    closed = _VISIBLE[before]
    closed[1:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    after_word = closed & ((here == 32) | (here == 10))
    cut[1:-1] |= after_word
    cut[2:-1] |= after_word[:-1] & (before[1:] == 10) & opens[2:]
    cut[1:-1] |= (letter[:-1] | digit[:-1]) & mark[1:] | letter[:-1] & digit[1:] | digit[:-1] & letter[1:]
    cut[1:-1] |= mark[:-1] & (before != 39) & (letter[1:] | digit[1:])
    cut[bounds] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Byte-level BPE through the tokenizers library, each distinct piece of text once."""

    def __init__(self, model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(model)
        self._model = self._tokenizer.model
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._known: dict[bytes, bytes] = {}

    def _encode_piece(self, piece: bytes) -> bytes:
        # Letters are one unit of the model, which can then be asked directly.
        word = piece[1:] if piece[0] == 32 else piece
        if word.isalpha():
            name = word.decode() if word is piece else _SPACE + word.decode()
        elif word.decode().isalpha():
            name = piece.decode("latin-1").translate(_BYTE_NAMES)
        else:
            return array(self._code, self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids).tobytes()
        return array(self._code, [t.id for t in self._model.tokenize(name)]).tobytes()

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id`` if given, and how many each has."""
        end = np.array([] if end_id is None else [end_id], self.dtype)
        column = texts.cast(pa.large_binary())
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy())])
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        begin = np.frombuffer(column.buffers()[1], np.int64)[column.offset] if len(column) else 0
        data = data[begin : begin + bounds[-1]]
        if any(name in data.tobytes() for name in self._special):  # the library cuts these out first
            whole = [[*self._tokenizer.encode(t.as_py().decode(), add_special_tokens=False).ids, *end] for t in column]
            return np.concatenate([np.array(ids, self.dtype) for ids in whole]), np.array([len(ids) for ids in whole])
        starts = piece_starts(data, bounds) if len(data) else np.zeros(0, np.int64)
        offsets = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct, known = pieces.dictionary.to_pylist(), self._known
        if len(known) > _CACHED_PIECES:
            known.clear()
        packed = []
        for piece in distinct:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._encode_piece(piece)
            packed.append(ids)
        packed.append(end.tobytes())
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // self.dtype.itemsize
        # After its pieces, each text has the end id as one more piece.
        which = np.insert(pieces.indices.to_numpy(), np.searchsorted(starts, bounds[1:]), len(distinct))
        counts = lengths[which]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(lengths) - lengths)[which] - (ends - counts), counts)
        closed = ends[which == len(distinct)]
        return np.frombuffer(b"".join(packed), self.dtype)[places], np.diff(closed, prepend=0)


def text_encoder(model: str) -> TextEncoder:
    """The encoder of a model file's content, one for each Python worker."""
    key = zlib.crc32(model.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(model)
    return _encoders[key]


class TokenFileWriter:
    """Appends ids to a token file; ``close`` pads the last sequence."""

    def __init__(self, folder: str, dtype: np.dtype, length: int) -> None:
        self.path, self.length, self.dtype, self.n_tokens = files.new_file(folder, ".arrow"), length, dtype, 0
        self._held, self._size = [], 0
        kind = pa.from_numpy_dtype(dtype)
        self._schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        system, inner = files.locate(self.path)
        self._sink = system.open_output_stream(inner)
        self._out = pa.ipc.new_file(self._sink, self._schema)

    def append(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._size += len(ids)
        self.n_tokens += len(ids)
        if self._size >= self.length * SEQUENCES_PER_BATCH:
            self._flush(whole=False)

    def _flush(self, whole: bool) -> None:
        ids = np.concatenate([*self._held, np.zeros(0, self.dtype)])
        batch = self.length * SEQUENCES_PER_BATCH
        while len(ids) >= batch or (whole and len(ids)):
            part, ids = ids[:batch], ids[batch:]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[: len(part)] = part
            mask = pa.array(np.arange(len(padded)) < len(part))
            self._out.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length), pa.FixedSizeListArray.from_arrays(mask, self.length)],
                schema=self._schema,
            ))
        self._held, self._size = [ids.copy()], len(ids)

    def close(self) -> None:
        self._flush(whole=True)
        self._out.close()
        self._sink.close()


class TokenFile:
    """Random access to the sequences of a token file."""

    def __init__(self, path: str) -> None:
        system, inner = files.locate(path)
        local = system.type_name == "local"
        self._reader = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        self.length = self._reader.schema.field("ids").type.list_size
        self.n_batches = self._reader.num_record_batches

    def __len__(self) -> int:
        if not self.n_batches:
            return 0
        return (self.n_batches - 1) * SEQUENCES_PER_BATCH + self._reader.get_batch(self.n_batches - 1).num_rows

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``: views into the mapped file."""
        batch = self._reader.get_batch(i // SEQUENCES_PER_BATCH)
        at = i % SEQUENCES_PER_BATCH * self.length
        return tuple(x.slice(at, self.length) for x in (batch["ids"].values, batch["mask"].values))

    def id_runs(self) -> Iterator[np.ndarray]:
        """All ids in order, a record batch at a time, padding included."""
        for k in range(self.n_batches):
            yield self._reader.get_batch(k)["ids"].values.to_numpy()


def _write(folder: str, model, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(model.value)
        out, ids, sizes = None, [], []
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            begin = 0
            while begin < len(batch):
                done = ends[begin - 1] if begin else 0
                part = batch.slice(begin, max(1, int(np.searchsorted(ends, done + _BLOCK_BYTES, "right")) - begin))
                out = out or TokenFileWriter(folder, encoder.dtype, length)
                encoded, counts = encoder.encode(part["text"], end_id)
                out.append(encoded)
                sizes.append(counts)
                ids.append(part["id"])
                begin += len(part)
        if out is None:
            return
        out.close()
        sizes = np.concatenate(sizes).astype(np.int64)
        listed = pa.table({"id": pa.concat_arrays(ids), "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
        yield pa.RecordBatch.from_pydict({
            "tokens": [out.path], "documents": [files.write_table(folder, listed)],
            "first_id": pa.array([ids[0][0].as_py()], pa.int64()), "n_tokens": pa.array([out.n_tokens], pa.int64()),
        })

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of each file, with the checksum of its ids."""
    for row in (r for b in batches for r in b.to_pylist()):
        listed = files.read_table(row["documents"])
        sizes, crcs = listed["n_tokens"].to_numpy(), []
        runs, held = TokenFile(row["tokens"]).id_runs(), np.zeros(0, np.uint16)
        for left in sizes.tolist():
            crc = 0
            while left:
                if not len(held):
                    held = next(runs)
                part, held = held[:left], held[left:]
                crc, left = zlib.crc32(part.astype("<u4"), crc), left - len(part)
            crcs.append(crc)
        yield pa.RecordBatch.from_arrays([
            listed["id"].combine_chunks(), pa.array(listed["start"].to_numpy() + row["offset"]), pa.array(sizes), pa.array(crcs, pa.int64()),
        ], names=["id", "start", "n_tokens", "ids_crc32"])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode all texts in id order into token files under ``folder``.

    ``tokenizer`` is the path of a byte-level BPE model of the tokenizers
    library; ids are those of its plain ``encode`` call.  ``end_id`` follows each
    document.  Returns a row per file: the paths ``tokens`` and
    ``documents``, ``first_id``, ``n_tokens`` and ``offset``, the ids in all
    files before it.  A null text is empty, null ids come first, and rows with
    equal ids follow one another.  No documents give no files.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    system, inner = files.locate(tokenizer)
    with system.open_input_stream(inner) as source:
        model = spark.sparkContext.broadcast(source.read().decode())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.col("id")).sortWithinPartitions("id", F.xxhash64("text"))
    manifest = stored(ordered.mapInArrow(releasing(_write(folder, model, sequence_length, end_id)), _MANIFEST), "token-files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Read token files back: id, ``start``, ``n_tokens`` and ``ids_crc32`` per document."""
    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(_read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def token_file_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read them back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, new_scratch_path(docs.sparkSession, "tokens"), tokenizer))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_file_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
