"""Each query with a SQL statement of its result matches DuckDB on real tables."""

from __future__ import annotations

import pytest

from sentiflow.plans import dataset_queries as D
from sentiflow.plans import jobs as J
from sentiflow.plans import model_queries as M
from sentiflow.plans import tweet_queries as Q
from sentiflow.plans import vector_queries as V
from sentiflow.plans import word_reports as W

from .sql_check import duckdb_rows, spark_rows

CASES = [
    (M.predictions_by_label, M.PREDICTIONS_BY_LABEL_SQL),
    (Q.read_raw_tweets, Q.READ_RAW_TWEETS_SQL),
    (Q.scale_labels, Q.SCALE_LABELS_SQL),
    (Q.label_distribution, Q.LABEL_DISTRIBUTION_SQL),
    (Q.strip_retweet, Q.STRIP_RETWEET_SQL),
    (Q.normalize_whitespace, Q.NORMALIZE_WHITESPACE_SQL),
    (Q.drop_mentions_hashtags, Q.DROP_MENTIONS_HASHTAGS_SQL),
    (Q.drop_urls, Q.DROP_URLS_SQL),
    (Q.clean_text, Q.CLEAN_TEXT_SQL),
    (W.cleaned_length_stats, W.CLEANED_LENGTH_STATS_SQL),
    (W.overlong_tweets, W.OVERLONG_TWEETS_SQL),
    (W.token_frequencies, W.TOKEN_FREQUENCIES_SQL),
    (W.top_tokens_by_sentiment, W.TOP_TOKENS_BY_SENTIMENT_SQL),
    (W.unknown_token_report, W.UNKNOWN_TOKEN_REPORT_SQL),
    (W.vocabulary_coverage, W.VOCABULARY_COVERAGE_SQL),
    (V.duplicate_vector_tokens, V.DUPLICATE_VECTOR_TOKENS_SQL),
    (D.number_feature_rows, D.NUMBER_FEATURE_ROWS_SQL),
    (D.assign_batches, D.ASSIGN_BATCHES_SQL),
    (D.dataset_stats, D.DATASET_STATS_SQL),
    (D.read_feature_lines, D.READ_FEATURE_LINES_SQL),
    (D.invalid_feature_lines, D.INVALID_FEATURE_LINES_SQL),
    (D.load_split_dataset, D.LOAD_SPLIT_DATASET_SQL),
    (D.repeat_epochs, D.REPEAT_EPOCHS_SQL),
    (D.feature_id_usage, D.FEATURE_ID_USAGE_SQL),
    (Q.encode_tokens, Q.ENCODE_TOKENS_SQL),
    (Q.pad_sequences, Q.PAD_SEQUENCES_SQL),
    (Q.truncate_sequences, Q.TRUNCATE_SEQUENCES_SQL),
    (Q.encode_tokens_line_order, Q.ENCODE_TOKENS_LINE_ORDER_SQL),
    (Q.encode_tokens_unknown_first, Q.ENCODE_TOKENS_UNKNOWN_FIRST_SQL),
    (V.reserve_tokens, V.RESERVE_TOKENS_SQL),
    (V.read_word_vectors, V.READ_WORD_VECTORS_SQL),
    (V.embedding_table, V.EMBEDDING_TABLE_SQL),
    (J.prepare_vectors_job, V.PREPARE_VECTORS_JOB_SQL),
    (J.vocabulary_file_job, V.VOCABULARY_FILE_JOB_SQL),
    (J.read_vocabulary_job, V.READ_VOCABULARY_SQL),
    (M.embed_sequences, M.EMBED_SEQUENCES_SQL),
    (M.score_features_job, M.SCORE_FEATURES_SQL),
    (M.evaluate_saved_model, M.EVALUATE_SAVED_MODEL_SQL),
    (M.save_model_round_trip, M.SAVE_MODEL_ROUND_TRIP_SQL),
    (M.encode_documents, M.ENCODE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, tables, query, sql):
    base = request.getfixturevalue(tables)
    assert spark_rows(query(spark, base)) == duckdb_rows(base, sql)
