"""Jobs over the pretrained word-vector lines of a catalog folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import sql_words
from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.sources.catalog import read_table
from sentiflow.sources.word_vectors import parse_vector_lines


def _vocabulary(spark: SparkSession, base: str) -> VectorVocabulary:
    return VectorVocabulary(read_table(spark, base, "vector_lines"))


def read_word_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Token and 25-value vector of every vector line, by line number."""
    lines = read_table(spark, base, "vector_lines")
    return parse_vector_lines(lines).select("line_no", "token", "vector")


def reserve_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The unknown-first word list: <unknown> at 0, <pad> at 1, then the lines."""
    return _vocabulary(spark, base).unknown_first.select("id", "token")


def embedding_rows(spark: SparkSession, base: str) -> int:
    """Number of embedding rows of the saved model in the catalog folder."""
    weights = read_table(spark, base, "model_weights")
    return weights.where(F.col("tensor") == "embedding").select("row").distinct().count()


def embedding_table(spark: SparkSession, base: str) -> DataFrame:
    """Id-to-vector table sized like the saved model's embedding."""
    return _vocabulary(spark, base).embedding_table(embedding_rows(spark, base))


DUPLICATE_VECTOR_TOKENS_SQL = f"""
WITH parsed AS (SELECT line_no, {sql_words('line')} AS fields FROM vector_lines)
SELECT CASE WHEN len(fields) = 26 THEN fields[1] ELSE '' END AS token,
       count(*)::BIGINT AS n,
       min(line_no)::BIGINT AS first_line,
       list_sort(list(line_no::BIGINT)) AS lines
FROM parsed
GROUP BY 1
HAVING count(*) > 1
"""


def duplicate_vector_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens found on more than one vector line, with all their line numbers."""
    lines = parse_vector_lines(read_table(spark, base, "vector_lines"))
    grouped = lines.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_no").cast("bigint").alias("first_line"),
        F.array_sort(F.collect_list(F.col("line_no").cast("bigint"))).alias("lines"),
    )
    return grouped.where(F.col("n") > 1)


# --- SQL statements of what the queries above return (DuckDB) ---------------------

_VECTOR_TOKENS_CTE = f"""
vl AS (SELECT line_no, {sql_words('line')} AS f FROM vector_lines),
tok AS (SELECT line_no, CASE WHEN len(f) = 26 THEN f[1] ELSE '' END AS token,
               CAST(list_slice(f, len(f) - 24, len(f)) AS FLOAT[]) AS vector
        FROM vl)"""

VOCABULARY_FILE_JOB_SQL = f"WITH {_VECTOR_TOKENS_CTE}\nSELECT (line_no - 1)::BIGINT AS id, token FROM tok"
READ_VOCABULARY_SQL = VOCABULARY_FILE_JOB_SQL
READ_WORD_VECTORS_SQL = f"WITH {_VECTOR_TOKENS_CTE}\nSELECT line_no, token, vector FROM tok"
RESERVE_TOKENS_SQL = f"""WITH {_VECTOR_TOKENS_CTE},
firsts AS (SELECT min(line_no) FILTER (WHERE token = '<unknown>') AS u1,
                  min(line_no) FILTER (WHERE token = '<unk>') AS u2 FROM tok),
keep AS (SELECT token, line_no FROM tok, firsts
         WHERE line_no IS DISTINCT FROM u1 AND line_no IS DISTINCT FROM u2)
SELECT 0::BIGINT AS id, '<unknown>' AS token
UNION ALL SELECT 1::BIGINT, '<pad>'
UNION ALL SELECT (row_number() OVER (ORDER BY line_no) + 1)::BIGINT, token FROM keep
"""
_PREPARED_CTE = f"""{_VECTOR_TOKENS_CTE},
unk AS (SELECT min(line_no) AS unk_line FROM tok WHERE token = '<unk>'),
zeros AS (SELECT list_transform(range(25), lambda x: 0::FLOAT) AS z),
prepared AS (
  SELECT 0 AS id, '<pad>' AS token, (SELECT z FROM zeros) AS vector
  UNION ALL
  SELECT 1, '<unknown>', coalesce((SELECT vector FROM tok WHERE line_no = (SELECT unk_line FROM unk)),
                                  (SELECT z FROM zeros))
  UNION ALL
  SELECT (row_number() OVER (ORDER BY line_no) + 1)::INTEGER, token, vector
  FROM tok WHERE line_no IS DISTINCT FROM (SELECT unk_line FROM unk))"""
PREPARE_VECTORS_JOB_SQL = f"WITH {_PREPARED_CTE}\nSELECT id::INTEGER AS id, token, vector FROM prepared"
EMBEDDING_TABLE_SQL = f"""WITH {_PREPARED_CTE},
size AS (SELECT count(DISTINCT "row") AS n FROM model_weights WHERE tensor = 'embedding'),
ids AS (SELECT range::INTEGER AS id FROM range((SELECT n FROM size)))
SELECT ids.id, coalesce(p.vector, (SELECT z FROM zeros)) AS vector
FROM ids LEFT JOIN prepared p ON p.id = ids.id
"""
