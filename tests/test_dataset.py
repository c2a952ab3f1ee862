"""Feature-line validation, batching and the labelled CSV reader on built rows."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import batching
from sentiflow.plans import dataset_queries
from sentiflow.sources.feature_files import (
    fail_on_invalid,
    feature_lines,
    invalid_lines,
    valid_records,
)
from sentiflow.sources.labelled_csv import parse_labelled_csv


def _line(features, sentiment=4, **extra):
    return json.dumps({"features": features, "sentiment": sentiment, **extra})


GOOD = [3] * 10 + [0] * 130

# Made-up feature lines for the test, several deliberately broken.
LINES = [
    (1, _line(GOOD, 0)),
    (2, "   "),
    (3, _line(GOOD[:139])),
    (4, _line(["Error1"] + GOOD[1:], twitterid=77)),
    (5, '{"features": null, "sentiment": 0}'),
    (6, json.dumps({"features": GOOD})),
    (7, "{not json"),
    (8, "[1, 2]"),
    (9, _line(GOOD, 2)),
    (10, _line(GOOD, 2)),
    (11, _line(GOOD + [1])),
    (12, _line([1.5] * 140)),
    (13, json.dumps({"features": GOOD, "sentiment": "4"})),
]
REASONS = {3: "length", 4: "features_type", 5: "features_missing", 6: "sentiment_missing", 7: "json",
           8: "json", 11: "length", 12: "features_type", 13: "sentiment_missing"}


@pytest.fixture()
def classified(spark):
    rows = [("features/train/part-0.json", n, line) for n, line in LINES]
    return feature_lines(spark.createDataFrame(rows, "path string, line_no long, line string"))


def test_reasons_and_quarantine(classified):
    got = {r.line_no: (r.reason, r.n_features, r.twitterid) for r in invalid_lines(classified).collect()}
    assert {k: v[0] for k, v in got.items()} == REASONS
    assert got[4] == ("features_type", 140, 77)
    assert got[5][1] is None


def test_valid_records_and_labels(classified):
    rows = {r.line_no: r for r in valid_records(classified).collect()}
    assert sorted(rows) == [1, 9, 10]
    assert rows[1].label == 0.0 and rows[9].label == 0.5
    assert rows[1].features == GOOD and rows[1].split == "train"


def test_strict_load_names_the_line(spark, classified):
    with pytest.raises(Exception, match=r"invalid feature line: features/train/part-0.json line \d+"):
        fail_on_invalid(classified).collect()
    one_bad = spark.createDataFrame(
        [("features/dev/p.json", 1, _line(GOOD)), ("features/dev/p.json", 2, _line(GOOD[:5], twitterid=42))],
        "path string, line_no long, line string",
    )
    with pytest.raises(Exception, match="line 2 reason length twitterid 42"):
        fail_on_invalid(feature_lines(one_bad)).collect()


def test_batches_of_250_rows(spark):
    rows = [("train", f"features/train/p{i // 90}.json", i % 90 + 1) for i in range(250)]
    df = spark.createDataFrame(rows, "split string, path string, line_no long").repartition(5)
    out = batching.assign_batches(df, 100).collect()
    sizes = sorted({(r.batch_id, r.batch_size) for r in out})
    assert sizes == [(0, 100), (1, 100), (2, 50)]
    ordered = sorted(out, key=lambda r: (r.path, r.line_no))
    assert [r.idx for r in ordered] == list(range(250))
    twice = batching.repeat_epochs(spark.createDataFrame(out), 2)
    assert twice.count() == 500
    assert twice.select("epoch", "batch_id").distinct().count() == 6
    with pytest.raises(ValueError):
        batching.repeat_epochs(df, 0)


def test_shuffle_is_a_permutation_and_repeatable(spark):
    a = batching.shuffle_batches(spark, 37, epochs=3, seed=12345)
    b = batching.shuffle_batches(spark, 37, epochs=3, seed=12345).repartition(3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    for e in (1, 2, 3):
        assert sorted(r[2] for r in rows_a if r[0] == e) == list(range(37))
    orders = {e: [r[1] for r in sorted((r for r in rows_a if r[0] == e), key=lambda r: r[2])] for e in (1, 2)}
    assert orders[1] != orders[2]


def _csv_file(spark, path, split, raw: bytes):
    return spark.createDataFrame([(path, split, bytearray(raw))], "path string, split string, content binary")


def test_csv_windows_1252_and_quoting(spark):
    # Made-up file: layouts, quoting and bytes chosen for the test.
    raw = (
        b"ItemID,Tweet,Sentiment,Source\r\n"
        b'1,"caf\xe9 \x93hi\x94 \x80",4,a\r\n'
        b'2,"two\nlines, ""quoted""",0,b\r\n'
        b"\r\n"
        b"3,plain,,c\r\n"
        b"\n"
    )
    out = parse_labelled_csv(_csv_file(spark, "labelled/dev/a.csv", "dev", raw)).orderBy("record_no").collect()
    assert [(r.record_no, r.sentiment, r.tweet) for r in out] == [
        (1, 4, "café “hi” €"),
        (2, 0, 'two\nlines, "quoted"'),
        (3, None, "plain"),
    ]


def test_csv_header_by_name(spark):
    # Made-up file for the test.
    raw = b"Sentiment,ItemID,Tweet\n,9,x\n2,8,\"a,b\"\n"
    out = parse_labelled_csv(_csv_file(spark, "labelled/eval/b.csv", "eval", raw)).orderBy("record_no").collect()
    assert [(r.sentiment, r.tweet) for r in out] == [(None, "x"), (2, "a,b")]


def test_feature_usage_counts(spark):
    from sentiflow.operators.word_stats import occurrence_counts

    df = spark.createDataFrame([([0, 5, 0, 7],), ([5, 5],), ([],)], "features array<int>")
    got = {r.id: (r.n, r.n_rows) for r in occurrence_counts(df, "features", [], item_col="id").collect()}
    assert got == {0: (2, 1), 5: (3, 2), 7: (1, 1)}


def test_top_k_per_group_is_exact(spark):
    from sentiflow.operators.word_stats import top_k_per_group

    rows = [(g, f"w{i:03d}", (i * 37) % 101) for g in (0, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, word string, n long")
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("word")], 5, salt_buckets=7)
    for g in (0, 1):
        expect = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        got = sorted((r for r in top.collect() if r.g == g), key=lambda r: r["rank"])
        assert [(r.word, r.n) for r in got] == [(e[1], e[2]) for e in expect]


def test_map_records_applies_any_function(spark):
    from sentiflow.operators.records import map_records

    # Made-up records, one with nulls and an array.
    df = spark.createDataFrame([(1, "a b", [1]), (2, None, None)], "k int, tweet string, ids array<int>")
    by_python = map_records(df, lambda r: {**r, "length": len(r["tweet"] or "")}, "length bigint").orderBy("k").collect()
    assert [(r.k, r.tweet, r.ids, r.length) for r in by_python] == [(1, "a b", [1], 3), (2, None, None, 0)]
    assert map_records(df, dict).orderBy("k").collect() == df.orderBy("k").collect()
    with pytest.raises(Exception, match="no such field"):
        map_records(df, lambda r: (_ for _ in ()).throw(KeyError("no such field"))).collect()


def test_loading_job_writes_records_quarantine_and_report(spark, sf001, tmp_path):
    out = str(tmp_path / "dataset")
    dataset_queries.run_load_dataset_job(spark, sf001, out)
    report = {r.split: r for r in spark.read.parquet(f"{out}/report").collect()}
    rows = Counter(r.split for r in spark.read.parquet(f"{out}/records").select("split").collect())
    bad = Counter(r.split for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert rows == Counter({k: r.n_rows for k, r in report.items()}) and +bad == +Counter({k: r.n_invalid for k, r in report.items()})
    with pytest.raises(Exception, match="invalid feature line"):
        dataset_queries.run_load_dataset_job(spark, sf001, str(tmp_path / "strict"), strict=True)
