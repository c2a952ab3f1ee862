"""Reports on the cleaned words of the tweet table.

They answer sizing questions before training: how long cleaned tweets are
(to choose the sequence length), how many distinct words there are (to size
the vocabulary), which words are frequent, and how much of the text the
pretrained vector vocabulary covers.  Words are the cleaned text split on
single spaces; they compare exactly, and null tweets have no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import SEQUENCE_LENGTH
from sentiflow.functions.text import clean_words
from sentiflow.functions.text import sql_clean_words as clean_sql
from sentiflow.functions.text import sql_words as words_sql
from sentiflow.operators.numbering import bounded_broadcast
from sentiflow.operators.word_stats import global_top_k, occurrence_counts, top_k_per_group
from sentiflow.plans.tweet_queries import tweets, vocabulary

PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def _words(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return tweets(spark, base).select(*cols, clean_words(F.col("tweet")).alias("words"))


def _vector_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tokens of the vector file, checked for broadcast."""
    return bounded_broadcast(vocabulary(spark, base).lines.select("token").distinct())


def cleaned_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per split: rows, null and empty tweets, word-count range and mean, overlong rows."""
    df = _words(spark, base, "split")
    n = F.size("words")
    present = F.col("words").isNotNull()
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~present, 1)).alias("n_null"),
        F.count(F.when(present & (n == 0), 1)).alias("n_empty"),
        F.min(F.when(present, n)).cast("bigint").alias("min_words"),
        F.max(F.when(present, n)).cast("bigint").alias("max_words"),
        F.avg(F.when(present, n)).cast("double").alias("mean_words"),
        F.count(F.when(present & (n > SEQUENCE_LENGTH), 1)).alias("n_over_140"),
    )


def length_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate word-count percentiles per split (rank error below 0.01%)."""
    df = _words(spark, base, "split").where(F.col("words").isNotNull())
    qs = F.percentile_approx(F.size("words"), PERCENTILES, 10000)
    per_split = df.groupBy("split").agg(qs.alias("_w"))
    return per_split.select(
        "split",
        F.posexplode("_w").alias("_i", "words"),
    ).select(
        "split",
        F.element_at(F.array(*[F.lit(q) for q in PERCENTILES]), F.col("_i") + 1).alias("q"),
        F.col("words").cast("bigint").alias("words"),
    )


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct words per split and over all rows."""
    words = _words(spark, base, "split").select("split", F.explode_outer("words").alias("word"))
    # One pass: the roll-up's grand total (split null, which no tweet has)
    # is the estimate over all rows.
    estimate = F.approx_count_distinct("word", rsd=0.01)
    rolled = words.rollup("split").agg(estimate.alias("n_distinct"), F.grouping("split").alias("_total"))
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        F.col("n_distinct").cast("bigint"),
    )


def overlong_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose cleaned word count exceeds the sequence length."""
    df = _words(spark, base, "twitterid", "userid", "split")
    n = F.size("words")
    return df.where(n > SEQUENCE_LENGTH).select("twitterid", "userid", "split", n.cast("bigint").alias("n_words"))


def token_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word per split, and rows containing it."""
    return occurrence_counts(_words(spark, base, "split"), "words", ["split"])


def top_tokens_by_sentiment(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of the train split for each sentiment."""
    df = _words(spark, base, "split", "sentiment").where(
        (F.col("split") == "train") & F.col("sentiment").isNotNull()
    )
    counts = df.select("sentiment", F.explode("words").alias("word")).groupBy("sentiment", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = top_k_per_group(
        counts,
        ["sentiment"],
        [F.col("n").desc(), F.col("word").asc()],
        k,
        salt_of=F.xxhash64("word"),
    )
    return top.select("sentiment", "rank", "word", "n")


def unknown_token_report(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words missing from the vector vocabulary."""
    tokens = _vector_tokens(spark, base)
    words = _words(spark, base).select(F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    unknown = counts.join(tokens, counts.word == tokens.token, "left_anti")
    top = global_top_k(unknown, [F.col("n").desc(), F.col("word").asc()], k)
    lowered = tokens.select(F.col("token").alias("_lower"))
    flagged = top.join(lowered, F.lower(top.word) == lowered._lower, "left")
    return flagged.select(
        "rank", "word", "n", F.col("_lower").isNotNull().alias("lower_known")
    )


def vocabulary_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of word occurrences, and of whole rows, found in the vocabulary."""
    tokens = _vector_tokens(spark, base)
    rows = _words(spark, base, "split").withColumn("_row", F.monotonically_increasing_id())
    exploded = rows.select("split", "_row", F.explode_outer("words").alias("word"))
    marked = exploded.join(tokens, exploded.word == tokens.token, "left").select(
        "split", "_row", "word", F.col("token").isNotNull().alias("known")
    )
    per_row = marked.groupBy("split", "_row").agg(
        F.count("word").alias("n_words"),
        F.count(F.when(F.col("word").isNotNull() & F.col("known"), 1)).alias("n_known"),
    )
    out = per_row.groupBy("split").agg(
        F.sum("n_words").cast("bigint").alias("n_words"),
        F.sum("n_known").cast("bigint").alias("n_known"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("n_known") == F.col("n_words"), 1)).alias("n_rows_all_known"),
    )
    coverage = F.when(F.col("n_words") > 0, F.col("n_known") / F.col("n_words"))
    return out.select("split", "n_words", "n_known", coverage.alias("coverage"), "n_rows", "n_rows_all_known")


# --- SQL statements of what the reports return (DuckDB) -------------------------

_WORDS_CTE = f"WITH t AS (SELECT *, {clean_sql('tweet')} AS words FROM raw_tweets)"

CLEANED_LENGTH_STATS_SQL = _WORDS_CTE + """
SELECT split, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE words IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE len(words) = 0)::BIGINT AS n_empty,
       min(len(words))::BIGINT AS min_words, max(len(words))::BIGINT AS max_words,
       avg(len(words))::DOUBLE AS mean_words,
       count(*) FILTER (WHERE len(words) > 140)::BIGINT AS n_over_140
FROM t GROUP BY split
"""
OVERLONG_TWEETS_SQL = _WORDS_CTE + """
SELECT twitterid, userid, split, len(words)::BIGINT AS n_words FROM t WHERE len(words) > 140
"""
TOKEN_FREQUENCIES_SQL = _WORDS_CTE + """,
r AS (SELECT row_number() OVER () AS rid, split, words FROM t),
w AS (SELECT rid, split, unnest(words) AS word FROM r)
SELECT split, word, count(*)::BIGINT AS n, count(DISTINCT rid)::BIGINT AS n_rows FROM w GROUP BY split, word
"""
TOP_TOKENS_BY_SENTIMENT_SQL = _WORDS_CTE + """,
w AS (SELECT sentiment, unnest(words) AS word FROM t WHERE split = 'train' AND sentiment IS NOT NULL),
c AS (SELECT sentiment, word, count(*)::BIGINT AS n FROM w GROUP BY sentiment, word),
r AS (SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM c)
SELECT sentiment, rank, word, n FROM r WHERE rank <= 20
"""
_VECTOR_TOKENS_CTE = """
v AS (SELECT DISTINCT CASE WHEN len(f) = 26 THEN f[1] ELSE '' END AS token
      FROM (SELECT """ + f"{words_sql('line')}" + """ AS f FROM vector_lines))"""
UNKNOWN_TOKEN_REPORT_SQL = _WORDS_CTE + "," + _VECTOR_TOKENS_CTE + """,
w AS (SELECT unnest(words) AS word FROM t),
c AS (SELECT word, count(*)::BIGINT AS n FROM w WHERE word NOT IN (SELECT token FROM v) GROUP BY word),
r AS (SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM c)
SELECT rank, word, n, lower(word) IN (SELECT token FROM v) AS lower_known FROM r WHERE rank <= 100
"""
VOCABULARY_COVERAGE_SQL = _WORDS_CTE + "," + _VECTOR_TOKENS_CTE + """,
r AS (SELECT row_number() OVER () AS rid, split, words FROM t),
w AS (SELECT rid, unnest(words) AS word FROM r),
k AS (SELECT rid, count(*) AS n_words, count(*) FILTER (WHERE word IN (SELECT token FROM v)) AS n_known
      FROM w GROUP BY rid),
s AS (SELECT r.split, coalesce(k.n_words, 0) AS n_words, coalesce(k.n_known, 0) AS n_known
      FROM r LEFT JOIN k USING (rid))
SELECT split, sum(n_words)::BIGINT AS n_words, sum(n_known)::BIGINT AS n_known,
       CASE WHEN sum(n_words) > 0 THEN sum(n_known) / sum(n_words) END AS coverage,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE n_known = n_words)::BIGINT AS n_rows_all_known
FROM s GROUP BY split
"""
