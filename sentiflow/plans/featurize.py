"""Featurizing: text to padded word-id sequences.

``featurize`` chains cleaning, tokenizing, the vocabulary lookup and padding
into one lazy plan: a map-side projection, a broadcast join against the
vocabulary and one aggregation that regroups ids per row.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import SEQUENCE_LENGTH
from sentiflow.functions.text import clean_text, clean_words, tokenize
from sentiflow.operators.lookup import encode_tokens, pad_sequence, truncate_sequence
from sentiflow.operators.saved_stages import TableStage
from sentiflow.operators.vocabulary import SavedLookup, VectorVocabulary, save_lookup


def featurize(
    df: DataFrame,
    vocabulary: VectorVocabulary,
    *,
    text_col: str = "tweet",
    out_col: str = "features",
    layout: str = "aligned",
    length: int = SEQUENCE_LENGTH,
    truncate: bool = False,
    tweet_aware: bool = True,
) -> DataFrame:
    """Add ``out_col``: the ids of ``text_col`` padded with zeros to ``length``.

    The text is cleaned (``'RT '`` deleted, mention, hashtag and URL words
    dropped), then tokenized tweet-aware with case kept (``tweet_aware``) or
    split on spaces, looked up in ``layout`` and right-padded.  Sequences
    longer than ``length`` are kept whole unless ``truncate`` is set.  The
    text column is consumed; every other column is carried through.
    """
    if tweet_aware:
        tokens = tokenize(clean_text(F.col(text_col)))
    else:
        tokens = clean_words(F.col(text_col))
    staged = df.withColumn("_tokens", tokens).drop(text_col)
    encoded = encode_tokens(staged, "_tokens", vocabulary.lookup(layout), out_col="_ids")
    shaped = truncate_sequence("_ids", length) if truncate else pad_sequence("_ids", length)
    return encoded.withColumn(out_col, shaped).drop("_ids")


def encode_words(
    df: DataFrame,
    vocabulary: VectorVocabulary,
    *,
    text_col: str = "tweet",
    out_col: str = "ids",
    layout: str = "aligned",
) -> DataFrame:
    """Add ``out_col``: one id per cleaned word of ``text_col``, no padding."""
    staged = df.withColumn("_tokens", clean_words(F.col(text_col))).drop(text_col)
    return encode_tokens(staged, "_tokens", vocabulary.lookup(layout), out_col=out_col)


class TweetFeaturizer(Transformer, HasInputCol, HasOutputCol, TableStage):
    """Pipeline stage around :func:`featurize` with a fixed vocabulary, saved with it."""

    layout = Param(Params._dummy(), "layout", "id layout", typeConverter=TypeConverters.toString)
    length = Param(Params._dummy(), "length", "sequence length", typeConverter=TypeConverters.toInt)
    truncate = Param(Params._dummy(), "truncate", "cut long sequences", typeConverter=TypeConverters.toBoolean)

    def __init__(self, vocabulary: VectorVocabulary | SavedLookup, inputCol: str = "tweet", outputCol: str = "features",
                 layout: str = "aligned", length: int = SEQUENCE_LENGTH, truncate: bool = False):
        super().__init__()
        self.vocabulary = vocabulary
        self._set(inputCol=inputCol, outputCol=outputCol, layout=layout, length=length, truncate=truncate)

    def save_state(self, path: str) -> None:
        save_lookup(self.vocabulary.lookup(self.getOrDefault(self.layout)), path)

    @classmethod
    def from_state(cls, spark: SparkSession, path: str) -> TweetFeaturizer:
        return cls(SavedLookup(spark, path))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self.getInputCol()
        kept = dataset.withColumn("_text_copy", F.col(text))
        out = featurize(
            kept,
            self.vocabulary,
            text_col="_text_copy",
            out_col=self.getOutputCol(),
            layout=self.getOrDefault(self.layout),
            length=self.getOrDefault(self.length),
            truncate=self.getOrDefault(self.truncate),
        )
        return out
