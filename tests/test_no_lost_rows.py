"""Readers and writers report or keep rows that they cannot place."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sentiflow.operators.numbering import number_rows
from sentiflow.sources.feature_files import classify_feature_lines
from sentiflow.sources.labelled_csv import parse_labelled_csv
from sentiflow.sources.sinks import write_features


def test_text_after_the_object_is_invalid(spark):
    good = '{"features": [1, 2], "sentiment": 4}'
    # Made-up corrupted lines: objects joined by a lost line break, stray text.
    lines = [good, f" {good} ", good + good, f"{good},{good}", f"{good} x", f"{good}] {good}", f'{good},"end"', "[1]"]
    rows = classify_feature_lines(spark.createDataFrame([(x,) for x in lines], "line string"), length=2).collect()
    assert {r.line: r.reason for r in rows} == {x: None if x.strip() == good else "json" for x in lines}


def test_quotes_inside_unquoted_fields(spark):
    content = 'Sentiment,Tweet\n4,5" pizza\n0,a "b" c\n2,"x, ""y""\nz"\n\n4,7" disc\n'.encode("cp1252")
    files = spark.createDataFrame([("f", "train", bytearray(content))], "path string, split string, content binary")
    rows = sorted((r.record_no, r.sentiment, r.tweet) for r in parse_labelled_csv(files).collect())
    assert rows == [(1, 4, '5" pizza'), (2, 0, 'a "b" c'), (3, 2, 'x, "y"\nz'), (4, 4, '7" disc')]


def test_unlisted_split_writes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(4, [1], "train"), (0, [2], "dev")], "sentiment long, features array<int>, split string")
    with pytest.raises(ValueError, match="dev"):
        write_features(rows, {"train": str(tmp_path / "train")})
    assert not (tmp_path / "train").exists()


def test_null_key_is_an_error(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "g string, i long")
    with pytest.raises(PySparkException, match="null key"):
        number_rows(rows, ["i"], group_by=["g"]).agg(F.sum("idx")).collect()
