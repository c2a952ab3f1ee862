"""Jobs that score, evaluate, save and train the sentiment classifier.

Inputs are the valid records of the feature files (see
:mod:`sentiflow.plans.dataset_queries`), the saved model in table
``model_weights`` and, for training, the vector lines that initialise the
embedding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.batching import number_records
from sentiflow.operators.lookup import embed_sequences as _embed_sequences
from sentiflow.operators.model import (
    SentimentModel,
    TrainingRun,
    TrainingSettings,
    default_embedding_rows,
    evaluate,
    fit,
)
from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans.dataset_queries import CLASSIFIED_LINES_CTE, valid_lines
from sentiflow.plans.jobs import featurize_table_job
from sentiflow.plans.text_classifier import TextClassifier
from sentiflow.session import new_scratch_path
from sentiflow.config import BATCH_SIZE, SEQUENCE_LENGTH
from sentiflow.sources.catalog import read_table
from sentiflow.sources.sinks import require_free


def saved_model(spark: SparkSession, base: str) -> SentimentModel:
    return SentimentModel(read_table(spark, base, "model_weights"))


def score_features(spark: SparkSession, base: str) -> DataFrame:
    """Probability of positive sentiment for every valid record (not written)."""
    records = valid_lines(spark, base).select("path", "line_no", "features")
    return saved_model(spark, base).transform(records)


def score_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every valid record, write the scores as a table and read it back."""
    out = new_scratch_path(spark, "scores")
    score_features(spark, base).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def run_score_tweets_job(spark: SparkSession, base: str, features: DataFrame, output: str, *, mode: str = "errorifexists") -> None:
    """Score feature records; those without exactly 140 ids go to ``quarantine``, the others to ``scores``."""
    complete = F.coalesce(F.size("features") == SEQUENCE_LENGTH, F.lit(False))
    scored = saved_model(spark, base).transform(features.where(complete).withColumn("ids", F.col("features")), "ids")
    scored.write.mode(mode).parquet(f"{output}/scores")
    features.where(~complete).write.mode(mode).parquet(f"{output}/quarantine")


def score_featurized_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Featurize the tweet table, then score what that job wrote."""
    out = new_scratch_path(spark, "tweet-scores")
    features = featurize_table_job(spark, base).select("sentiment", "split", "features")
    run_score_tweets_job(spark, base, features, out)
    return spark.read.parquet(f"{out}/scores")


def predictions_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Lines, positive predictions and mean probability of the saved model per split and label."""
    scored = saved_model(spark, base).transform(valid_lines(spark, base).select("split", "label", "features"))
    return scored.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("probability") > 0.5, 1)).alias("n_positive"),
        F.avg("probability").alias("mean_probability"),
    )


def evaluate_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Mean clipped cross-entropy and accuracy of the saved model per split."""
    records = valid_lines(spark, base).select("split", "label", "features")
    scored = saved_model(spark, base).transform(records)
    return evaluate(scored, ["split"]).select("split", "n", "loss", "accuracy")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 100-value max-pooled filter vector of every valid record."""
    records = valid_lines(spark, base).select("path", "line_no", "features")
    return saved_model(spark, base).encode(records)


def embed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """One row per valid record and position with that id's embedding vector."""
    records = valid_lines(spark, base).select("path", "line_no", "features")
    weights = read_table(spark, base, "model_weights").where(F.col("tensor") == "embedding")
    embedding = weights.dropDuplicates(["row"]).select(F.col("row").alias("id"), F.col("vals").alias("vector"))
    return _embed_sequences(records, "features", embedding, ["path", "line_no"])


def save_model_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Save the model to a new location and load it back."""
    out = new_scratch_path(spark, "model")
    saved_model(spark, base).save(out)
    return SentimentModel.load(spark, out).weights


# --- training ------------------------------------------------------------------------


def split_rows(records: DataFrame, split: str) -> DataFrame:
    """Valid records of one split with position, batch, label and features."""
    chosen = records.where(F.col("split") == split).select("split", "path", "line_no", "label", "features")
    numbered = number_records(chosen)
    return numbered.withColumn("batch_id", F.floor(F.col("idx") / BATCH_SIZE).cast("bigint"))


def training_rows(spark: SparkSession, base: str, split: str) -> DataFrame:
    """Valid records of one split of the catalog's feature files, numbered and batched."""
    return split_rows(valid_lines(spark, base), split)


def initial_embedding(vocab: VectorVocabulary) -> np.ndarray:
    """Prepared vectors as the starting embedding; rows without a line are zero."""
    rows = default_embedding_rows(vocab.markers["n_lines"])
    table = vocab.embedding_table(rows).toArrow()
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    embedding = np.zeros((rows, flat.size // max(len(ids), 1)), dtype=np.float32)
    embedding[ids] = flat.reshape(len(ids), -1)
    return embedding


def train(
    spark: SparkSession, base: str, vocab: VectorVocabulary, *, validate: bool, settings: TrainingSettings = TrainingSettings()
) -> TrainingRun:
    """Train on the train split, scoring the dev split after each epoch if asked."""
    records = valid_lines(spark, base)
    dev = records.where("split = 'dev'").select("label", "features") if validate else None
    # Numbering reads the records twice; parsing them takes much longer than that.
    chosen = records.where("split = 'train'").select("split", "path", "line_no", "label", "features").persist()
    run = fit(split_rows(chosen, "train"), initial_embedding(vocab), settings, validation=dev)
    chosen.unpersist()
    return run


def _vocabulary(spark: SparkSession, base: str) -> VectorVocabulary:
    return VectorVocabulary(read_table(spark, base, "vector_lines"))


def fit_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train all weights on the train split; return them as a weights table."""
    run = train(spark, base, _vocabulary(spark, base), validate=False)
    out = new_scratch_path(spark, "trained-model")
    run.model.save(out)
    return SentimentModel.load(spark, out).weights


def run_train_evaluate_job(
    spark: SparkSession, base: str, output: str, *, settings: TrainingSettings = TrainingSettings(), overwrite: bool = False
) -> None:
    """Train, and write all that a later job needs under ``output``.

    ``model`` is a :class:`TextClassifier`; ``history`` has loss and accuracy on
    the dev split after each epoch, ``metrics`` those of the saved model on the
    eval split.  Fails before training if ``output`` is taken, unless
    ``overwrite``.
    """
    if not overwrite:
        require_free(spark, output)
    mode = "overwrite" if overwrite else "errorifexists"
    vocab = _vocabulary(spark, base)
    run = train(spark, base, vocab, validate=True, settings=settings)
    model = run.model
    TextClassifier(model, vocab.prepared.select("id", "token")).save(f"{output}/model", overwrite=overwrite)
    history = [(h["epoch"], h["n"], h["loss"], h["accuracy"]) for h in run.history]
    spark.createDataFrame(history, "epoch int, n bigint, loss double, accuracy double").coalesce(1).write.mode(mode).parquet(f"{output}/history")
    evaluate(predict_split(spark, base, output, "eval"), []).write.mode(mode).parquet(f"{output}/metrics")
    vocab.unpersist()


def predict_split(spark: SparkSession, base: str, trained: str, split: str) -> DataFrame:
    """Label and probability of each valid record of ``split``, by the model that a training job saved."""
    records = valid_lines(spark, base).where(F.col("split") == split).select("path", "line_no", "label", "features")
    return TextClassifier.load(spark, f"{trained}/model").model.transform(records)


def _trained(spark: SparkSession, base: str) -> str:
    out = new_scratch_path(spark, "training")
    run_train_evaluate_job(spark, base, out)
    return out


def validation_history(spark: SparkSession, base: str) -> DataFrame:
    """Dev-split loss and accuracy after each training epoch."""
    return spark.read.parquet(f"{_trained(spark, base)}/history")


def train_evaluate_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the training job into a fresh folder; its metrics on the eval split."""
    return spark.read.parquet(f"{_trained(spark, base)}/metrics")


def predict_with_trained_model(spark: SparkSession, base: str) -> DataFrame:
    """Run the training job, then predict the eval split from what it saved."""
    return predict_split(spark, base, _trained(spark, base), "eval")


# --- SQL statement of the embedding lookup (DuckDB) ------------------------------

EMBED_SEQUENCES_SQL = CLASSIFIED_LINES_CTE + """,
v AS (SELECT path, line_no, CAST(json_extract(j, '$.features') AS INTEGER[]) AS f FROM c WHERE valid),
p AS (SELECT path, line_no, unnest(f) AS id, unnest(range(len(f)))::INTEGER AS pos FROM v),
e AS (SELECT DISTINCT "row" AS id, vals FROM model_weights WHERE tensor = 'embedding')
SELECT p.path, p.line_no, p.pos, p.id, e.vals AS vector FROM p JOIN e ON p.id = e.id
"""


# --- SQL statements of the classifier's scores (DuckDB) --------------------------
# Tensors are read from model_weights (repeated rows are copies); the widths of
# the layers come from the bias tensors.

_SCORES_CTE = CLASSIFIED_LINES_CTE + """,
v AS (SELECT split, path, line_no, json_extract(j, '$.sentiment')::DOUBLE / 4 AS label,
             CAST(json_extract(j, '$.features') AS INTEGER[]) AS f FROM c WHERE valid),
w AS (SELECT DISTINCT tensor, "row" AS r, CAST(vals AS DOUBLE[]) AS vals FROM model_weights),
emb AS (SELECT r AS id, vals FROM w WHERE tensor = 'embedding'),
conv_bias AS (SELECT vals FROM w WHERE tensor = 'conv_bias'),
hidden_bias AS (SELECT vals FROM w WHERE tensor = 'hidden_bias'),
conv_cols AS (SELECT g.i AS unit, list(w.vals[g.i + 1] ORDER BY w.r) AS col
              FROM w, range((SELECT len(vals) FROM conv_bias)) AS g(i)
              WHERE w.tensor = 'conv_kernel' GROUP BY g.i),
hidden_cols AS (SELECT g.i AS unit, list(w.vals[g.i + 1] ORDER BY w.r) AS col
                FROM w, range((SELECT len(vals) FROM hidden_bias)) AS g(i)
                WHERE w.tensor = 'hidden_kernel' GROUP BY g.i),
out_col AS (SELECT list(vals[1] ORDER BY r) AS col FROM w WHERE tensor = 'output_kernel'),
out_bias AS (SELECT vals[1] AS b FROM w WHERE tensor = 'output_bias'),
pos AS (SELECT path, line_no, f, unnest(range(len(f) - 1)) AS t FROM v),
pair AS (SELECT pos.path, pos.line_no, list_concat(e0.vals, e1.vals) AS xx
         FROM pos JOIN emb e0 ON e0.id = pos.f[pos.t + 1] JOIN emb e1 ON e1.id = pos.f[pos.t + 2]),
pooled AS (SELECT pair.path, pair.line_no, conv_cols.unit,
                  greatest(max(list_dot_product(pair.xx, conv_cols.col)) + (SELECT vals FROM conv_bias)[conv_cols.unit + 1], 0) AS m
           FROM pair, conv_cols GROUP BY pair.path, pair.line_no, conv_cols.unit),
doc AS (SELECT path, line_no, list(m ORDER BY unit) AS m FROM pooled GROUP BY path, line_no),
hid AS (SELECT doc.path, doc.line_no,
               list(greatest(list_dot_product(doc.m, hidden_cols.col) + (SELECT vals FROM hidden_bias)[hidden_cols.unit + 1], 0)
                    ORDER BY hidden_cols.unit) AS h
        FROM doc, hidden_cols GROUP BY doc.path, doc.line_no),
scores AS (SELECT v.split, v.path, v.line_no, v.label,
                  1 / (1 + exp(-(list_dot_product(hid.h, (SELECT col FROM out_col)) + (SELECT b FROM out_bias)))) AS probability
           FROM v JOIN hid ON v.path = hid.path AND v.line_no = hid.line_no)"""

SCORE_FEATURES_SQL = _SCORES_CTE + "\nSELECT path, line_no, probability FROM scores"
EVALUATE_SAVED_MODEL_SQL = _SCORES_CTE + """,
q AS (SELECT split, label, probability, least(greatest(probability, 1e-7), 1 - 1e-7) AS p FROM scores)
SELECT split, count(*)::BIGINT AS n,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS loss,
       avg(CASE WHEN (CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM q GROUP BY split"""

# Saving and loading returns the weights table unchanged, copies included.
SAVE_MODEL_ROUND_TRIP_SQL = 'SELECT tensor, "row", vals FROM model_weights'
ENCODE_DOCUMENTS_SQL = _SCORES_CTE + "\nSELECT path, line_no, m AS doc_vector FROM doc"

PREDICTIONS_BY_LABEL_SQL = _SCORES_CTE + """
SELECT split, label, count(*)::BIGINT AS n, count(*) FILTER (probability > 0.5)::BIGINT AS n_positive,
       avg(probability) AS mean_probability
FROM scores GROUP BY split, label"""
