"""File-writing jobs: save modes, round trips and the featurize laws on real tables."""

from __future__ import annotations

import io
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans import csv_queries, jobs
from sentiflow.plans.featurize import featurize
from sentiflow.sources import sinks
from sentiflow.sources.catalog import read_table
from sentiflow.sources.labelled_csv import parse_labelled_csv


def test_featurize_table_laws(spark, sf001):
    rows = jobs.featurize_table(spark, sf001).collect()
    raw = read_table(spark, sf001, "raw_tweets")
    assert len(rows) == raw.count()
    vocab_size = read_table(spark, sf001, "vector_lines").count() + 1
    for r in rows:
        if r.features is None:
            continue
        f = r.features
        assert len(f) >= 140
        n = len(f) - next((i for i, x in enumerate(reversed(f)) if x != 0), len(f))
        assert all(x >= 1 for x in f[:n]) and all(x == 0 for x in f[n:])
        assert max(f) < vocab_size
    nulls = sum(1 for r in rows if r.features is None)
    assert nulls == raw.where(F.col("tweet").isNull()).count()


def test_written_features_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    jobs.run_featurize_table_job(spark, sf001, out)
    with pytest.raises(Exception):
        jobs.run_featurize_table_job(spark, sf001, out)
    back = sinks.read_written_features(spark, out)
    direct = jobs.featurize_table(spark, sf001)
    def key(r):
        return (r.sentiment, None if r.features is None else tuple(r.features), r.split)

    assert Counter(map(key, back.collect())) == Counter(map(key, direct.collect()))
    first_file = next((tmp_path / "features").glob("split=*/*.json"))
    assert set(pd.read_json(first_file, lines=True).columns) <= {"sentiment", "features"}


def test_vector_file_round_trips(spark, sf001, tmp_path):
    prepared = jobs.run_prepare_vectors_job(spark, sf001, str(tmp_path / "vectors"))
    with pytest.raises(Exception):
        jobs.run_prepare_vectors_job(spark, sf001, str(tmp_path / "vectors"))
    lines = [line for f in sorted((tmp_path / "vectors").glob("part-*")) for line in f.read_text().splitlines()]
    rows = sorted(prepared.collect(), key=lambda r: r.id)
    assert len(lines) == len(rows)
    assert lines[0].split() == ["<pad>"] + ["0"] * 25
    assert lines[1].split()[0] == "<unknown>"
    words = jobs.run_vocabulary_file_job(spark, sf001, str(tmp_path / "words"))
    back = sinks.read_vocabulary(spark, str(tmp_path / "words"))
    assert sorted(map(tuple, back.collect())) == sorted((r.id, r.token.rstrip()) for r in words.collect())
    n_lines = read_table(spark, sf001, "vector_lines").count()
    assert sorted(r.id for r in back.collect()) == list(range(n_lines))


def test_csv_reader_matches_pandas(spark, sf001):
    files = duckdb.sql(f"SELECT path, split, content FROM '{sf001}/csv_files.parquet'").fetchall()
    expected = Counter()
    for path, split, content in files:
        frame = pd.read_csv(io.BytesIO(bytes(content)), encoding="windows-1252", dtype=str, keep_default_na=False)
        for i, (s, t) in enumerate(zip(frame["Sentiment"], frame["Tweet"])):
            expected[(path, i + 1, split, int(s) if s.strip() else None, t)] += 1
    got = Counter(tuple(r) for r in csv_queries.read_labelled_csv(spark, sf001).collect())
    assert got == expected


def _weights_from_duckdb(base):
    import numpy as np

    rows = duckdb.sql(f"SELECT DISTINCT tensor, \"row\", vals FROM '{base}/model_weights.parquet'").fetchall()
    tensors = {}
    for name, row, vals in rows:
        tensors.setdefault(name, {})[row] = vals
    return {k: np.array([v[i] for i in sorted(v)], dtype=float) for k, v in tensors.items()}


def test_scores_match_numpy_brute_force(spark, sf001):
    import json

    import numpy as np

    from sentiflow.plans import model_queries

    w = _weights_from_duckdb(sf001)
    lines = {(p, n): line for p, n, line in duckdb.sql(f"SELECT path, line_no, line FROM '{sf001}/feature_lines.parquet'").fetchall()}
    emb, k, cb = w["embedding"], w["conv_kernel"], w["conv_bias"][0]
    worst = 0.0
    scored = model_queries.score_features_job(spark, sf001).collect()
    docs = {(r.path, r.line_no): r.doc_vector for r in model_queries.encode_documents(spark, sf001).collect()}
    for r in scored:
        x = emb[json.loads(lines[(r.path, r.line_no)])["features"]]
        pooled = np.maximum(x[:-1] @ k[:25] + x[1:] @ k[25:] + cb, 0).max(axis=0)
        hidden = np.maximum(pooled @ w["hidden_kernel"] + w["hidden_bias"][0], 0)
        p = 1 / (1 + np.exp(-(hidden @ w["output_kernel"] + w["output_bias"][0])[0]))
        worst = max(worst, abs(p - r.probability), float(np.abs(pooled - docs[(r.path, r.line_no)]).max()))
    assert len(scored) == len(docs) > 0
    assert worst < 1e-9


def test_training_improves_eval_loss(spark, sf001):
    import numpy as np

    from sentiflow.operators.model import SentimentModel, evaluate
    from sentiflow.plans import model_queries

    result = model_queries.train_evaluate_job(spark, sf001).first()
    eval_rows = model_queries.training_rows(spark, sf001, "eval").select("label", "features")
    embedding = model_queries.initial_embedding(VectorVocabulary(read_table(spark, sf001, "vector_lines")))
    from sentiflow.operators import cnn

    untrained = {**cnn.initial_dense(embedding.shape[1], 100, 100, 0), "embedding": embedding}
    before = evaluate(SentimentModel.from_arrays(spark, untrained).transform(eval_rows), []).first()
    assert result.n == before.n > 0
    assert np.isfinite(result.loss) and result.loss < before.loss
    assert 0.0 <= result.accuracy <= 1.0


def test_split_job_writes_one_explicit_path_per_split(spark, sf001, tmp_path):
    paths = {split: str(tmp_path / f"{split}-features") for split in ("train", "dev", "eval")}
    jobs.run_featurize_splits_job(spark, sf001, paths)
    expected = Counter(r.split for r in csv_queries.read_labelled_csv(spark, sf001).collect())
    for split, path in paths.items():
        rows = spark.read.schema(sinks.FEATURE_SCHEMA).json(path).collect()
        assert len(rows) == expected[split]
        assert all(r.features is None or len(r.features) >= 140 for r in rows)
    with pytest.raises(Exception):
        jobs.run_featurize_splits_job(spark, sf001, paths)


def test_featurizer_stage(spark):
    from sentiflow.operators.vocabulary import VectorVocabulary
    from sentiflow.plans.featurize import TweetFeaturizer

    # Made-up vector lines and tweets for the test.
    lines = spark.createDataFrame([(1, "good 1 0"), (2, "<unk> 0 0"), (3, "day 0 1")], "line_no long, line string")
    vocab = VectorVocabulary(lines, dim=2)
    tweets = spark.createDataFrame([(1, "RT @x: good day!"), (2, None)], "k int, tweet string")
    stage = TweetFeaturizer(vocab, length=4, truncate=True)
    out = {r.k: (r.tweet, r.features) for r in stage.transform(tweets).collect()}
    assert out[1] == ("RT @x: good day!", [2, 3, 1, 0])
    assert out[2] == (None, None)


def test_feature_files_read_from_folders(spark, sf001, tmp_path):
    from sentiflow.plans import dataset_queries
    from sentiflow.sources.feature_files import read_feature_files, valid_records

    rows = duckdb.sql(f"SELECT path, line_no, line FROM '{sf001}/feature_lines.parquet' ORDER BY path, line_no").fetchall()
    files = {}
    for path, _line_no, line in rows:
        files.setdefault(path, []).append(line)
    roots = [tmp_path / "shard-a", tmp_path / "shard-b"]
    for i, (path, lines) in enumerate(sorted(files.items())):
        target = roots[i % 2] / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(lines) + "\n")
    got = valid_records(read_feature_files(spark, [str(r / "features") + "/*/*.json" for r in roots]))

    def key(r):
        return (r.split, r.path.split("/features/")[-1], r.line_no, tuple(r.features), r.sentiment, r.twitterid)

    expected = dataset_queries.read_feature_lines(spark, sf001).collect()
    assert Counter(map(key, got.collect())) == Counter(
        (r.split, r.path.split("features/")[-1], r.line_no, tuple(r.features), r.sentiment, r.twitterid) for r in expected
    )


def test_labelled_csv_read_from_files(spark, sf001, tmp_path):
    from sentiflow.sources.labelled_csv import read_labelled_csv

    for path, _split, content in duckdb.sql(f"SELECT path, split, content FROM '{sf001}/csv_files.parquet'").fetchall():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(content))
    got = read_labelled_csv(spark, str(tmp_path / "labelled") + "/*/*.csv")
    expected = csv_queries.read_labelled_csv(spark, sf001)
    assert Counter((r.split, r.record_no, r.sentiment, r.tweet) for r in got.collect()) == Counter(
        (r.split, r.record_no, r.sentiment, r.tweet) for r in expected.collect()
    )


def test_fit_classifier_shapes_and_history_laws(spark, sf001):
    import math

    from sentiflow.plans import model_queries

    trained = {(r.tensor, r.row): len(r.vals) for r in model_queries.fit_classifier(spark, sf001).collect()}
    saved = {(r.tensor, r.row): len(r.vals) for r in read_table(spark, sf001, "model_weights").collect()}
    assert trained == saved
    history = model_queries.validation_history(spark, sf001).orderBy("epoch").collect()
    assert [r.epoch for r in history] == list(range(1, 11))
    assert len({r.n for r in history}) == 1 and history[0].n > 0
    assert all(math.isfinite(r.loss) and 0.0 <= r.accuracy <= 1.0 for r in history)


def test_large_csv_job_equals_whole_files(spark, sf001, tmp_path):
    """Every record of the line table, as if each file were parsed in one piece."""
    out = str(tmp_path / "features")
    got = Counter((r.path, r.record_no, r.split, r.sentiment, tuple(r.features)) for r in jobs.run_featurize_large_csv_job(spark, sf001, out).collect())
    lines = duckdb.sql(f"SELECT path, bytes FROM '{sf001}/csv_lines.parquet' ORDER BY path, line_no").fetchall()
    files: dict[str, bytes] = {}
    for path, line in lines:
        files[path] = files.get(path, b"") + bytes(line)
    table = spark.createDataFrame([(p, p.split("/")[1], c) for p, c in files.items()], "path string, split string, content binary")
    vocabulary = VectorVocabulary(read_table(spark, sf001, "vector_lines"))
    expected = featurize(parse_labelled_csv(table), vocabulary)
    assert got == Counter((r.path, r.record_no, r.split, r.sentiment, tuple(r.features)) for r in expected.collect())
    assert sinks.read_written_features(spark, out).count() == got.total()
    with pytest.raises(FileExistsError):
        jobs.run_featurize_large_csv_job(spark, sf001, out)


def test_failed_outputs_leave_nothing(spark, tmp_path):
    rows = spark.range(20).select(F.lit("train").alias("split"), F.col("id").alias("sentiment"), F.array(F.lit(1)).alias("features"))
    late = rows.withColumn("split", F.when(F.col("sentiment") < 19, "dev").otherwise("train"))
    failing = late.withColumn("features", F.when(F.col("sentiment") == 19, F.raise_error(F.lit("stop")).cast("array<int>")).otherwise(F.col("features")))
    with pytest.raises(Exception, match="stop"):
        sinks.write_features(failing, str(tmp_path / "all"))
    with pytest.raises(ZeroDivisionError):
        sinks.publish(spark, {str(tmp_path / "one"): rows.write.json, str(tmp_path / "two"): lambda path: 1 / 0})
    assert list(tmp_path.iterdir()) == []
    sinks.write_features(late, {"dev": str(tmp_path / "dev"), "train": str(tmp_path / "train")})
    assert sorted(p.name for p in tmp_path.iterdir()) == ["dev", "train"]
