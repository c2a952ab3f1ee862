"""A classifier together with its vocabulary, so that raw text can be scored.

The weights alone cannot score text: each embedding row belongs to a word.
:class:`TextClassifier` keeps both, and the featurizing settings, in one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import SEQUENCE_LENGTH, UNKNOWN_ID
from sentiflow.operators.model import SentimentModel
from sentiflow.operators.numbering import fits_broadcast
from sentiflow.operators.vocabulary import Lookup, VectorVocabulary
from sentiflow.plans.featurize import featurize
from sentiflow.session import new_scratch_path
from sentiflow.sources.catalog import read_raw_tweets, read_table
from sentiflow.sources.sinks import require_free


class SavedVocabulary:
    """Words and their aligned ids ``(id int, token string)``, ready for featurizing."""

    def __init__(self, words: DataFrame) -> None:
        self.words = words
        self._lookup: Lookup | None = None

    def lookup(self, layout: str = "aligned") -> Lookup:
        if layout != "aligned":
            raise ValueError(f"a saved vocabulary has aligned ids only, not {layout!r}")
        if self._lookup is None:
            table = self.words.where(F.col("id") > UNKNOWN_ID).groupBy("token").agg(F.min("id").alias("id")).persist()
            self._lookup = Lookup(table, F.lit(UNKNOWN_ID), fits_broadcast(table))
        return self._lookup


class TextClassifier:
    """A sentiment model, its vocabulary and the length of its sequences."""

    def __init__(self, model: SentimentModel, words: DataFrame, *, length: int = SEQUENCE_LENGTH, truncate: bool = False) -> None:
        self.model, self.vocabulary, self.length, self.truncate = model, SavedVocabulary(words), length, truncate

    def score(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Replace ``text_col`` by ``probability``; null for null texts and for texts that are too long."""
        features = featurize(df, self.vocabulary, text_col=text_col, out_col="_features", length=self.length, truncate=self.truncate)
        return self.model.score_complete(features, self.length, "_features").drop("_features")

    def embedding(self) -> DataFrame:
        """``id``, ``token`` and ``vector`` of every embedding row; rows beyond the vocabulary have no token."""
        rows = self.model.weights.where("tensor = 'embedding'").dropDuplicates(["row"])
        vectors = rows.select(F.col("row").alias("id"), F.col("vals").alias("vector"))
        return vectors.join(self.vocabulary.words, "id", "left").select("id", "token", "vector")

    def save(self, path: str, *, overwrite: bool = False) -> None:
        """Write weights, vocabulary and settings as tables under ``path``.

        Fails if ``path`` is taken, unless ``overwrite``, or if the vocabulary has
        more words than the model has embedding rows.
        """
        spark = self.vocabulary.words.sparkSession
        if not overwrite:
            require_free(spark, path)
        last_word = self.vocabulary.words.agg(F.max("id")).first()[0]
        last_row = self.model.weights.where("tensor = 'embedding'").agg(F.max("row")).first()[0]
        if last_row is None or (last_word is not None and last_word > last_row):
            raise ValueError(f"the last word has id {last_word}, but the last embedding row is {last_row}")
        mode = "overwrite" if overwrite else "errorifexists"
        self.model.save(f"{path}/weights", overwrite=overwrite)
        self.vocabulary.words.select("id", "token").write.mode(mode).parquet(f"{path}/vocabulary")
        settings = spark.createDataFrame([(self.length, self.truncate)], "length int, truncate boolean")
        settings.coalesce(1).write.mode(mode).parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        settings = spark.read.parquet(f"{path}/settings").first()
        words = spark.read.parquet(f"{path}/vocabulary")
        return cls(SentimentModel.load(spark, f"{path}/weights"), words, length=settings["length"], truncate=settings["truncate"])


def saved_text_classifier(spark: SparkSession, base: str) -> TextClassifier:
    """The model of table ``model_weights`` with the words of ``vector_lines``."""
    vocabulary = VectorVocabulary(read_table(spark, base, "vector_lines"))
    return TextClassifier(SentimentModel(read_table(spark, base, "model_weights")), vocabulary.prepared.select("id", "token"))


def save_model_with_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Save model and vocabulary in a fresh folder; the embedding rows as loaded from there."""
    out = new_scratch_path(spark, "text-classifier")
    saved_text_classifier(spark, base).save(out)
    return TextClassifier.load(spark, out).embedding()


def daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Tweets, scored tweets and their mean probability per day of arrival."""
    arrived = read_raw_tweets(spark, base, extra=["ingested_at"]).select(F.to_date("ingested_at").alias("day"), "tweet")
    scored = saved_text_classifier(spark, base).score(arrived)
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count("probability").alias("n_scored"), F.avg("probability").alias("mean_probability")
    )
