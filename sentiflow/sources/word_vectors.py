"""Pretrained word-vector text: one token and its numbers per line.

A line is split on runs of Unicode whitespace.  When it has ``dim + 1`` fields
the first is the token; a line whose token is itself a whitespace character
splits into ``dim`` fields and gets the empty token.  The vector is always the
last ``dim`` fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import VECTOR_DIM
from sentiflow.functions.text import split_words


def parse_vector_lines(
    lines: DataFrame, *, line_col: str = "line", dim: int = VECTOR_DIM, keep_text: bool = False
) -> DataFrame:
    """Add ``token`` and ``vector array<float>`` parsed from ``line_col``.

    With ``keep_text`` the vector's fields are also kept verbatim, joined by
    single spaces, as ``vector_text``, so that the numbers can be written back
    unchanged.
    """
    fields = split_words(F.col(line_col))
    token = F.when(F.size(fields) == dim + 1, F.element_at(fields, 1)).otherwise(F.lit(""))
    numbers = F.slice(fields, -dim, dim)
    out = lines.withColumns(
        {
            "token": token,
            "vector": F.transform(numbers, lambda x: x.try_cast("float")),
        }
    )
    if keep_text:
        out = out.withColumn("vector_text", F.array_join(numbers, " "))
    return out


def read_word_vectors(spark: SparkSession, path: str, *, dim: int = VECTOR_DIM) -> DataFrame:
    """Read vector text files into ``line_no`` (1-based, file order), token, vector.

    Every line of every file is read.  Lines are numbered in path order and
    then file order without pulling the file through one task: see
    :func:`sentiflow.sources.text_lines.read_numbered_lines`.
    """
    from sentiflow.sources.text_lines import read_numbered_lines

    lines = read_numbered_lines(spark, path).withColumn("line_no", F.col("line_index") + 1)
    return parse_vector_lines(lines.select("line_no", "line"), dim=dim)


__all__ = ["parse_vector_lines", "read_word_vectors"]
