"""Jobs over the tweet table of a catalog folder.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.  Per-row text transforms keep one output row per
input row, repeated rows included, and carry ``twitterid`` and ``ingested_at``
so that results can be traced back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import text as T
from sentiflow.operators.records import map_records
from sentiflow.operators.vocabulary import VectorVocabulary
from sentiflow.plans.featurize import encode_words, featurize
from sentiflow.operators.lookup import pad_sequence, truncate_sequence
from sentiflow.sources.catalog import read_raw_tweets as _read_raw_tweets
from sentiflow.sources.catalog import read_table
from sentiflow.session import spread


def tweets(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "raw_tweets"))


def vocabulary(spark: SparkSession, base: str) -> VectorVocabulary:
    return VectorVocabulary(read_table(spark, base, "vector_lines"))


def read_raw_tweets(spark: SparkSession, base: str) -> DataFrame:
    """The tweet table through its declared six-field schema, plus split."""
    return _read_raw_tweets(spark, base)


def _per_row(spark: SparkSession, base: str, expr, name: str = "result") -> DataFrame:
    return tweets(spark, base).select("twitterid", "ingested_at", expr(F.col("tweet")).alias(name))


def strip_retweet(spark: SparkSession, base: str) -> DataFrame:
    """Tweet text with every 'RT ' deleted in one pass."""
    return _per_row(spark, base, T.strip_retweet)


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Tweet text with whitespace runs collapsed to single spaces."""
    return _per_row(spark, base, T.normalize_whitespace)


def drop_mentions_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Tweet words not starting with '@' or '#'."""
    return _per_row(spark, base, T.drop_mentions_hashtags)


def drop_urls(spark: SparkSession, base: str) -> DataFrame:
    """Tweet words without an http(s) scheme."""
    return _per_row(spark, base, T.drop_urls)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tweet text."""
    return _per_row(spark, base, T.clean_text, "cleaned")


def _with_cleaned(record: dict) -> dict:
    """A tweet record with its cleaned text, in plain Python."""
    tweet = record["tweet"]
    if tweet is not None:
        words = tweet.replace(T.RETWEET_MARKER, "").split()
        tweet = " ".join(w for w in words if w[0] not in "@#" and not re.search("https?://", w, re.ASCII | re.IGNORECASE))
    return {**record, "cleaned": tweet}


def cleaned_records(spark: SparkSession, base: str) -> DataFrame:
    """The whole tweet table with cleaned text, added by a plain Python function."""
    return map_records(tweets(spark, base), _with_cleaned, "cleaned string")


def realign_old_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature records with line-order ids, converted to the ids of the embedding rows."""
    vocab = vocabulary(spark, base)
    old = encode_words(tweets(spark, base).select("twitterid", "ingested_at", "tweet"), vocab, layout="line_order")
    old = old.select("twitterid", "ingested_at", pad_sequence("ids").alias("features"))
    return old.withColumn("features", vocab.aligned_from_line_order("features"))


def decode_entities(spark: SparkSession, base: str) -> DataFrame:
    """Tweet text with HTML character references decoded in one pass."""
    return _per_row(spark, base, T.decode_entities)


def strip_handles(spark: SparkSession, base: str) -> DataFrame:
    """Tweet text with user handles replaced by a space."""
    return _per_row(spark, base, T.strip_handles)


def reduce_lengthening(spark: SparkSession, base: str) -> DataFrame:
    """Tweet text with character runs longer than three cut to three."""
    return _per_row(spark, base, T.reduce_lengthening)


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Tweet-aware tokens of each cleaned tweet, case kept."""
    return _per_row(spark, base, lambda c: T.tokenize(T.clean_text(c)), "tokens")


def scale_labels(spark: SparkSession, base: str) -> DataFrame:
    """Training label sentiment / 4, with no range check."""
    return tweets(spark, base).select(
        "twitterid", "sentiment", (F.col("sentiment").cast("double") / 4).alias("label")
    )


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split and sentiment value, with the share of the split."""
    counts = tweets(spark, base).groupBy("split", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    split_total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "sentiment", "n", (F.col("n") / split_total).alias("share"))


def _encoded(spark: SparkSession, base: str, layout: str) -> DataFrame:
    df = tweets(spark, base).select("twitterid", "ingested_at", "tweet")
    return encode_words(df, vocabulary(spark, base), layout=layout)


def encode_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Aligned ids of each cleaned word, in order; unknown words get 1."""
    return _encoded(spark, base, "aligned")


def encode_tokens_line_order(spark: SparkSession, base: str) -> DataFrame:
    """Line-number ids of each cleaned word; unknown words get <unk>'s line."""
    return _encoded(spark, base, "line_order")


def encode_tokens_unknown_first(spark: SparkSession, base: str) -> DataFrame:
    """Unknown-first ids of each cleaned word; unknown words get 0."""
    return _encoded(spark, base, "unknown_first")


def pad_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Aligned word ids right-padded with zeros to 140, never truncated."""
    return _encoded(spark, base, "aligned").select(
        "twitterid", "ingested_at", pad_sequence("ids").alias("ids")
    )


def truncate_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Aligned word ids cut or padded to exactly 140."""
    return _encoded(spark, base, "aligned").select(
        "twitterid", "ingested_at", truncate_sequence("ids").alias("ids")
    )


def featurize_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Tweet-aware aligned features padded to 140, one row per tweet row."""
    df = tweets(spark, base).select("twitterid", "ingested_at", "tweet")
    return featurize(df, vocabulary(spark, base)).select("twitterid", "ingested_at", "features")


# --- SQL statements of what the queries above return (DuckDB) ---------------------

READ_RAW_TWEETS_SQL = (
    "SELECT sentiment, twitterid, date, querytype, userid, tweet, split FROM raw_tweets"
)
SCALE_LABELS_SQL = "SELECT twitterid, sentiment, sentiment::DOUBLE / 4 AS label FROM raw_tweets"
LABEL_DISTRIBUTION_SQL = """
SELECT split, sentiment, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM raw_tweets GROUP BY split, sentiment
"""
STRIP_RETWEET_SQL = "SELECT twitterid, ingested_at, replace(tweet, 'RT ', '') AS result FROM raw_tweets"
NORMALIZE_WHITESPACE_SQL = (
    f"SELECT twitterid, ingested_at, array_to_string({T.sql_words('tweet')}, ' ') AS result FROM raw_tweets"
)
DROP_MENTIONS_HASHTAGS_SQL = (
    "SELECT twitterid, ingested_at, array_to_string(list_filter("
    f"{T.sql_words('tweet')}, lambda w: NOT (starts_with(w, '@') OR starts_with(w, '#'))), ' ') AS result "
    "FROM raw_tweets"
)
DROP_URLS_SQL = (
    "SELECT twitterid, ingested_at, array_to_string(list_filter("
    f"{T.sql_words('tweet')}, lambda w: strpos(lower(w), 'http://') = 0 AND strpos(lower(w), 'https://') = 0), ' ') "
    "AS result FROM raw_tweets"
)
CLEAN_TEXT_SQL = (
    f"SELECT twitterid, ingested_at, array_to_string({T.sql_clean_words('tweet')}, ' ') AS cleaned FROM raw_tweets"
)

# Aligned ids: the vector lines in line order, the first '<unk>' line taken
# out (it becomes id 1), the rest numbered from 2; a token keeps its first id.
_ALIGNED_VOCABULARY_CTE = f"""
vl AS (SELECT line_no, {T.sql_words('line')} AS f FROM vector_lines),
tok AS (SELECT line_no, CASE WHEN len(f) = 26 THEN f[1] ELSE '' END AS token FROM vl),
unk AS (SELECT min(line_no) AS unk_line FROM tok WHERE token = '<unk>'),
ranked AS (SELECT token, row_number() OVER (ORDER BY line_no) + 1 AS id
           FROM tok WHERE line_no IS DISTINCT FROM (SELECT unk_line FROM unk)),
vocab AS (SELECT token, min(id) AS id FROM ranked GROUP BY token)"""

_ENCODED_CTE = f"""WITH {_ALIGNED_VOCABULARY_CTE},
rows AS (SELECT row_number() OVER () AS rid, twitterid, ingested_at,
                {T.sql_clean_words('tweet')} AS words FROM raw_tweets),
pieces AS (SELECT rid, unnest(words) AS token, unnest(range(len(words))) AS pos FROM rows),
ids AS (SELECT p.rid, list(coalesce(v.id, 1)::INTEGER ORDER BY p.pos) AS ids
        FROM pieces p LEFT JOIN vocab v ON p.token = v.token GROUP BY p.rid),
encoded AS (SELECT r.twitterid, r.ingested_at,
                   CASE WHEN r.words IS NULL THEN NULL ELSE coalesce(i.ids, []::INTEGER[]) END AS ids
            FROM rows r LEFT JOIN ids i USING (rid))"""

ENCODE_TOKENS_SQL = _ENCODED_CTE + "\nSELECT twitterid, ingested_at, ids FROM encoded"
PAD_SEQUENCES_SQL = _ENCODED_CTE + """
SELECT twitterid, ingested_at,
       CASE WHEN ids IS NULL THEN NULL
            ELSE list_concat(ids, list_transform(range(greatest(0, 140 - len(ids))), lambda x: 0::INTEGER)) END AS ids
FROM encoded"""
TRUNCATE_SEQUENCES_SQL = _ENCODED_CTE + """
SELECT twitterid, ingested_at,
       CASE WHEN ids IS NULL THEN NULL
            ELSE list_concat(ids[1:140], list_transform(range(greatest(0, 140 - len(ids))), lambda x: 0::INTEGER)) END AS ids
FROM encoded"""

_LINE_ORDER_VOCABULARY_CTE = f"""
vl AS (SELECT line_no, {T.sql_words('line')} AS f FROM vector_lines),
tok AS (SELECT line_no, CASE WHEN len(f) = 26 THEN f[1] ELSE '' END AS token FROM vl),
vocab AS (SELECT token, min(line_no) - 1 AS id FROM tok GROUP BY token),
miss AS (SELECT min(line_no) - 1 AS id FROM tok WHERE token = '<unk>')"""
_UNKNOWN_FIRST_VOCABULARY_CTE = f"""
vl AS (SELECT line_no, {T.sql_words('line')} AS f FROM vector_lines),
tok AS (SELECT line_no, CASE WHEN len(f) = 26 THEN f[1] ELSE '' END AS token FROM vl),
firsts AS (SELECT min(line_no) FILTER (WHERE token = '<unknown>') AS u1,
                  min(line_no) FILTER (WHERE token = '<unk>') AS u2 FROM tok),
listed AS (SELECT 0 AS id, '<unknown>' AS token UNION ALL SELECT 1, '<pad>'
           UNION ALL SELECT row_number() OVER (ORDER BY line_no) + 1, token FROM tok, firsts
           WHERE line_no IS DISTINCT FROM u1 AND line_no IS DISTINCT FROM u2),
vocab AS (SELECT token, min(id) AS id FROM listed GROUP BY token),
miss AS (SELECT 0 AS id)"""


def _encoded_sql(vocabulary_cte: str) -> str:
    return f"""WITH {vocabulary_cte},
rows AS (SELECT row_number() OVER () AS rid, twitterid, ingested_at,
                {T.sql_clean_words('tweet')} AS words FROM raw_tweets),
pieces AS (SELECT rid, unnest(words) AS token, unnest(range(len(words))) AS pos FROM rows),
ids AS (SELECT p.rid, list(coalesce(v.id, (SELECT id FROM miss))::INTEGER ORDER BY p.pos) AS ids
        FROM pieces p LEFT JOIN vocab v ON p.token = v.token GROUP BY p.rid)
SELECT r.twitterid, r.ingested_at,
       CASE WHEN r.words IS NULL THEN NULL ELSE coalesce(i.ids, []::INTEGER[]) END AS ids
FROM rows r LEFT JOIN ids i USING (rid)"""


ENCODE_TOKENS_LINE_ORDER_SQL = _encoded_sql(_LINE_ORDER_VOCABULARY_CTE)
ENCODE_TOKENS_UNKNOWN_FIRST_SQL = _encoded_sql(_UNKNOWN_FIRST_VOCABULARY_CTE)
