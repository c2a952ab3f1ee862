"""Chat conversations as one prefix tree of tokens.

Conversations that begin with the same turns share the tokens of those turns.
Distinct conversations are sorted by their turns, which is depth-first order; of
each, only the turns that no earlier one has are written, as its *branch*.  A
branch says at which position it starts and which earlier token ranges it may
attend to, so training on it equals training on the whole conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm import files
from sentiflow.llm.components import stored
from sentiflow.llm.token_files import text_encoder
from sentiflow.session import ship_package

# A turn is "### role", a line feed, the text and "</turn>".
OPEN, CLOSE = "### ", "</turn>"
_CONTROL = re.compile(r"\\|### |</turn>")
_CONTROL_OR_LINE = re.compile(r"\\|### |</turn>|\n")
_ESCAPED = re.compile(r"\\(\\|### |</turn>|\n)")
_MARK = re.compile(r"\\(?:\\|### |</turn>|\n)|</turn>|\n")


def _escape(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(lambda found: "\\" + found[0], text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[1], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the escaped text, and what follows it."""
    return f"{OPEN}{_escape(role, _CONTROL_OR_LINE)}\n", _escape(text), CLOSE


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, role, begin = [], None, len(OPEN)
    for mark in _MARK.finditer(formatted):
        if role is None and mark[0] == "\n":
            role, begin = _unescape(formatted[begin : mark.start()]), mark.end()
        elif mark[0] == CLOSE:
            turns.append((role, _unescape(formatted[begin : mark.start()])))
            role, begin = None, mark.end() + len(OPEN)
    return turns


def _encode(model, loss_role: str):
    """The tokens of each branch, which of them count for the loss, and the size of each turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(model.value)
        for batch in batches:
            branches = batch["turns"].to_pylist()
            turns = [t for branch in branches for t in branch]
            ids, lengths = encoder.encode(pa.array([p for t in turns for p in format_turn(t["role"], t["text"])], pa.string()))
            counted = np.array([(False, t["role"] == loss_role, False) for t in turns], bool).ravel()
            ends = np.concatenate([[0], np.cumsum(lengths)])
            first = np.cumsum([0, *map(len, branches)])
            cuts, loss, of_turn = ends[3 * first], np.repeat(counted, lengths), lengths.reshape(-1, 3).sum(axis=1)
            tokens = [ids[a:b].astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            losses = [loss[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            sizes = [of_turn[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["rank"], batch["shared"], pa.array(tokens, pa.list_(pa.int32())), pa.array(losses, pa.list_(pa.bool_())), pa.array(sizes, pa.list_(pa.int64())),
            ], names=["rank", "shared", "tokens", "loss", "sizes"])

    return run


def _decode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(model.value)
        for batch in batches:
            # Token ids stay in arrays: as lists of objects they would take longer than decoding.
            pieces = batch["pieces"]
            parts = pieces.flatten()
            tokens, losses = pc.struct_field(parts, "tokens"), pc.struct_field(parts, "loss")
            ends = np.cumsum([0, *pc.list_value_length(tokens).to_numpy()])
            bounds = ends[np.cumsum([0, *pc.list_value_length(pieces).to_numpy()])].tolist()
            all_ids, all_loss = tokens.flatten().to_numpy(), losses.flatten().to_numpy(zero_copy_only=False)
            rows = []
            for conv, begin, end in zip(batch["conv"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                ids = all_ids[begin:end].tolist()
                edges = np.flatnonzero(np.diff(all_loss[begin:end].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                formatted = encoder.decode(ids)
                learned = [_unescape(encoder.decode(ids[a:b])) for a, b in edges.tolist()]
                rows.append({"conv": conv, "turns": [{"role": r, "text": t} for r, t in parse_turns(formatted)], "learned": learned, "formatted_chars": len(formatted)})
            yield pa.RecordBatch.from_pylist(rows, schema=_READ_BACK)

    return run


_READ_BACK = pa.schema([
    ("conv", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("learned", pa.list_(pa.string())), ("formatted_chars", pa.int64()),
])


class ChatTree:
    """A prefix tree: ``branches`` and the branch that ends each conversation.

    ``branches`` has ``rank`` (depth-first order), ``start`` (place of its first
    token among all), ``tokens``, ``loss``, ``position_ids`` and ``attends``, the
    token ranges of its ancestors: ``rank`` and ``start`` of the branch they are
    in, ``begin`` and ``end`` among all tokens.  ``members`` has ``conv`` and
    ``rank``.
    """

    def __init__(self, branches: DataFrame, members: DataFrame, model) -> None:
        self.branches, self.members, self._model = branches, members, model

    def read_conversations(self) -> DataFrame:
        """Turns, texts under the loss mask and formatted length, from the tokens."""
        own = F.struct("rank", "start", F.col("start").alias("begin"), (F.col("start") + F.size("tokens")).alias("end"))
        paths = self.branches.select(F.col("rank").alias("leaf"), F.explode(F.concat("attends", F.array(own))).alias("range"))
        tokens = self.branches.select("rank", "tokens", "loss")
        offset, length = F.col("range.begin") - F.col("range.start") + 1, F.col("range.end") - F.col("range.begin")
        cut = lambda name: F.slice(name, offset.cast("int"), length.cast("int")).alias(name)
        pieces = paths.join(tokens, F.col("range.rank") == F.col("rank")).select(
            "leaf", F.struct(F.col("range.begin").alias("begin"), cut("tokens"), cut("loss")).alias("piece")
        )
        whole = pieces.groupBy("leaf").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
        read = self.members.join(whole, F.col("rank") == F.col("leaf")).select("conv", "pieces")
        return read.mapInArrow(_decode(self._model), "conv long, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long")


def build_chat_tree(
    turns: DataFrame, tokenizer: str | None = None, *, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", loss_role: str = "assistant",
) -> ChatTree:
    """Merge conversations into a prefix tree of tokens.

    Rows of a conversation are taken in order of turn, then role and text, so
    repeated turn numbers have a fixed order.  Null roles and texts are empty;
    rows without a conversation id form one conversation.  A single
    conversation must fit into a task; shared turns and equal conversations may
    be any number.
    """
    spark: SparkSession = turns.sparkSession
    ship_package(spark)
    system, inner = files.locate(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with system.open_input_stream(inner) as source:
        model = spark.sparkContext.broadcast(source.read().decode())
    empty = F.lit("")
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, empty).alias("role"), F.coalesce(text_col, empty).alias("text"))
    convs = turns.groupBy(F.col(conv_col).cast("long").alias("conv")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Each turn is named by a hash of all turns up to it.
    step = lambda path, t: F.concat(path, F.array(F.md5(F.concat(F.coalesce(F.get(path, F.size(path) - 1), empty), F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))))
    convs = stored(convs.withColumn("path", F.aggregate("turns", F.array().cast("array<string>"), step)), "conversations")
    leaf = F.element_at("path", -1)
    distinct = convs.groupBy(leaf.alias("leaf")).agg(F.first("path").alias("path"), F.first("turns").alias("turns"))
    ranked = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("rank", F.monotonically_increasing_id()), "ranked")

    steps = ranked.select("rank", F.posexplode("path").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("rank").alias("owner"))
    owned = stored(steps.join(owners, "node"), "owners")
    shared = owned.groupBy("rank").agg(F.count(F.when(F.col("owner") < F.col("rank"), 1)).cast("int").alias("shared"))
    fresh = ranked.join(shared, "rank").select("rank", "shared", F.slice("turns", F.col("shared") + 1, F.size("turns")).alias("turns"))
    encoded = stored(fresh.mapInArrow(_encode(model, loss_role), "rank long, shared int, tokens array<int>, loss array<boolean>, sizes array<long>"), "encoded")

    # Ranks of one sorted partition share their upper bits.
    part = F.shiftright("rank", 33)
    sizes = encoded.select("rank", part.alias("part"), F.size("tokens").cast("long").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("rank")
    starts = stored(sizes.withColumn("upto", F.sum("n").over(within)).join(parts, "part").select("rank", (F.col("base") + F.col("upto") - F.col("n")).alias("start")), "starts")

    placed = encoded.join(starts, "rank")
    upto = lambda k: F.aggregate(F.slice("sizes", 1, k), F.lit(0).cast("long"), lambda a, b: a + b)
    nodes = placed.select("rank", "start", "shared", "sizes", F.posexplode("sizes").alias("at", "size")).select(
        F.col("rank").alias("owner"), (F.col("shared") + F.col("at")).alias("depth"), "start", "size", (F.col("start") + upto(F.col("at"))).alias("begin")
    )
    ancestors = owned.where("owner < rank").join(nodes, ["owner", "depth"]).groupBy("rank", "owner").agg(
        F.min("start").alias("start"), F.min("begin").alias("begin"), F.max(F.col("begin") + F.col("size")).alias("end")
    )
    attends = ancestors.groupBy("rank").agg(
        F.array_sort(F.collect_list(F.struct(F.col("owner").alias("rank"), "start", "begin", "end"))).alias("attends"), F.sum(F.col("end") - F.col("begin")).alias("position")
    )
    kind = attends.schema["attends"].dataType
    position = F.coalesce("position", F.lit(0).cast("long"))
    branches = placed.join(attends, "rank", "left").select(
        "rank", "start", "tokens", "loss",
        F.when(F.size("tokens") > 0, F.sequence(position, position + F.size("tokens") - 1)).otherwise(F.array().cast("array<long>")).alias("position_ids"),
        F.coalesce("attends", F.array().cast(kind)).alias("attends"),
    )
    members = convs.select("conv", leaf.alias("leaf")).join(ranked.select("leaf", "rank"), "leaf").select("conv", "rank")
    return ChatTree(stored(branches, "branches"), members, model)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of all conversations, read back from their prefix tree."""
    read = build_chat_tree(turns).read_conversations()
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return read.select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
