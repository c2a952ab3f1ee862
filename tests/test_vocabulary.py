"""Vocabulary layouts, prepared vectors and the embedding table on small files."""

from __future__ import annotations

import pytest

from sentiflow.operators.lookup import encode_tokens, pad_sequence, truncate_sequence
from sentiflow.operators.vocabulary import VectorVocabulary


def _vocab(spark, tokens, dim=2):
    lines = [(i + 1, f"{t} " + " ".join(["0.5"] * dim)) for i, t in enumerate(tokens)]
    return VectorVocabulary(spark.createDataFrame(lines, "line_no long, line string"), dim=dim)


@pytest.mark.parametrize(
    "layout, ids",
    [("line_order", [1, 2, 3, 0]), ("unknown_first", [3, 0, 4, 2]), ("aligned", [3, 1, 4, 2])],
)
def test_layouts_golden(spark, layout, ids):
    # A made-up word list and tweet tokens for the test.
    vocab = _vocab(spark, ["the", "good", "<unk>", "day", "good"])
    df = spark.createDataFrame([(["good", "Good", "day", "the"],), ([],), (None,)], "tokens array<string>")
    out = encode_tokens(df, "tokens", vocab.lookup(layout))
    rows = out.select("ids", pad_sequence("ids", 6).alias("p"), truncate_sequence("ids", 3).alias("t")).collect()
    by_len = {None if r.ids is None else len(r.ids): r for r in rows}
    assert by_len[4].ids == ids
    assert by_len[4].p == ids + [0, 0]
    assert by_len[4].t == ids[:3]
    assert by_len[0].ids == [] and by_len[0].p == [0] * 6
    assert by_len[None].ids is None and by_len[None].p is None


def test_prepared_vectors_and_embedding_table(spark):
    # Dimension 2, table size 6; the last token is a whitespace character.
    lines = [(1, "the 1 0"), (2, "<unk> 0.5 0.5"), (3, "good 0 1"), (4, "\u0085 -1 1")]
    vocab = VectorVocabulary(spark.createDataFrame(lines, "line_no long, line string"), dim=2)
    prepared = {r.id: (r.token, list(r.vector)) for r in vocab.prepared.collect()}
    assert prepared == {
        0: ("<pad>", [0.0, 0.0]),
        1: ("<unknown>", [0.5, 0.5]),
        2: ("the", [1.0, 0.0]),
        3: ("good", [0.0, 1.0]),
        4: ("", [-1.0, 1.0]),
    }
    table = {r.id: list(r.vector) for r in vocab.embedding_table(6).collect()}
    assert table[5] == [0.0, 0.0] and len(table) == 6
    with pytest.raises(ValueError):
        vocab.embedding_table(4)


def test_no_unk_line_reserves_zero_row(spark):
    vocab = _vocab(spark, ["a", "b"])
    prepared = {r.id: r.token for r in vocab.prepared.collect()}
    assert prepared == {0: "<pad>", 1: "<unknown>", 2: "a", 3: "b"}


def test_reserve_tokens_keeps_existing_pad(spark):
    vocab = _vocab(spark, ["x", "<unknown>", "<pad>", "<unk>", "y", "<unk>"])
    rows = [r.token for r in vocab.unknown_first.orderBy("id").collect()]
    assert rows == ["<unknown>", "<pad>", "x", "<pad>", "y", "<unk>"]


def test_numbering_has_no_gaps_across_blocks(spark):
    from pyspark.sql import functions as F

    from sentiflow.operators.numbering import number_rows

    df = spark.range(0, 5000, 3).withColumn("g", F.col("id") % 2).repartition(7)
    out = number_rows(df, ["id"], group_by=["g"], blocks={"b": F.floor(F.col("id") / 97)}, index_col="i")
    for g in (0, 1):
        rows = sorted((r.id, r.i) for r in out.where(F.col("g") == g).collect())
        assert [i for _, i in rows] == list(range(len(rows)))


def test_unpersist_releases_tables(spark):
    vocab = _vocab(spark, ["a", "<unk>", "b"])
    lookup = vocab.lookup("aligned")
    assert lookup.table.is_cached and vocab.lines.is_cached
    vocab.unpersist()
    assert not lookup.table.is_cached and not vocab.lines.is_cached
