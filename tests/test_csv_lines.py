"""CSV files stored as lines, against parsing each file in one piece."""

from __future__ import annotations

import csv
import io
import random

import pandas as pd
import pytest

from sentiflow.sources.labelled_csv import parse_csv_lines, parse_labelled_csv, read_large_labelled_csv


def _file(rng: random.Random, records: int) -> bytes:
    """A made-up file whose tweets hold quotes, line breaks, blank lines and what looks like records."""
    names = ["ItemID", "Sentiment", "Tweet"]
    rng.shuffle(names)
    end = rng.choice(["\n", "\r\n"])
    out = [",".join(names)]
    bits = ["a", ",", '""', "\n", "\r\n", "\n\n", '4,1,"x"\n', "“é”", " ", '"",""', "z"]
    for k in range(records):
        tweet = "".join(rng.choices(bits, k=rng.randrange(8)))
        tweet = f'"{tweet.replace(chr(34) * 2, chr(0)).replace(chr(34), chr(34) * 2).replace(chr(0), chr(34) * 2)}"' + rng.choice(["", "", "", "cd", ' "e" '])
        values = {"ItemID": str(k), "Sentiment": rng.choice(["0", "4", ""]), "Tweet": rng.choice([tweet, tweet, 'plain "text', ""])}
        out.append(",".join(values[n] for n in names) + rng.choice(["", "", end]))
    return (end.join(out) + rng.choice(["", end, end + end])).encode("windows-1252")


def _expected(raw: bytes) -> list[tuple]:
    frame = pd.read_csv(io.StringIO(raw.decode("windows-1252"), newline=""), dtype=str, keep_default_na=False, quoting=csv.QUOTE_MINIMAL)
    return [(k, int(s) if s else None, t) for k, (s, t) in enumerate(zip(frame["Sentiment"], frame["Tweet"], strict=True), 1)]


@pytest.fixture(scope="module")
def files():
    rng = random.Random(6)
    return {f"labelled/{split}/{k}.csv": _file(rng, n) for k, (split, n) in enumerate([("train", 300), ("dev", 0), ("dev", 40), ("eval", 1), ("eval", 60)])}


@pytest.mark.parametrize("block_lines", [1, 7, 1 << 16])
def test_lines_give_the_records_of_whole_files(spark, files, block_lines):
    lines = [(path, n, line) for path, raw in files.items() for n, line in enumerate(io.BytesIO(raw), 1)]
    random.Random(1).shuffle(lines)
    table = spark.createDataFrame(lines, "path string, line_no long, bytes binary").repartition(5)
    got: dict[str, list] = {path: [] for path in files}
    for r in parse_csv_lines(table, block_lines=block_lines).collect():
        got[r.path].append((r.record_no, r.sentiment, r.tweet))
    for path, raw in files.items():
        assert sorted(got[path], key=lambda r: r[0]) == _expected(raw)


def test_whole_files_keep_text_after_a_closing_quote(spark, files):
    table = spark.createDataFrame([(p, "s", raw) for p, raw in files.items()], "path string, split string, content binary")
    got: dict[str, list] = {path: [] for path in files}
    for r in parse_labelled_csv(table).collect():
        got[r.path].append((r.record_no, r.sentiment, r.tweet))
    assert {p: sorted(rows, key=lambda r: r[0]) for p, rows in got.items()} == {p: _expected(raw) for p, raw in files.items()}


def test_one_file_is_read_by_many_tasks(spark, files, tmp_path):
    for path, raw in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(raw)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_large_labelled_csv(spark, f"{tmp_path}/labelled/*/*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for path, raw in files.items():
        own = [(r.record_no, r.sentiment, r.tweet) for r in rows if r.path.endswith(path)]
        assert sorted(own, key=lambda r: r[0]) == _expected(raw)
        assert {r.split for r in rows if r.path.endswith(path)} <= {path.split("/")[1]}
