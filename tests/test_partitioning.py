"""Results do not depend on how rows are partitioned or on adaptive execution."""

from __future__ import annotations

from collections import Counter

import pytest

from sentiflow.plans import dataset_queries as D
from sentiflow.plans import tweet_queries as Q
from sentiflow.plans import word_reports as W

QUERIES = [D.number_feature_rows, D.assign_batches, Q.encode_tokens, W.token_frequencies, W.top_tokens_by_sentiment]


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_under_other_partitioning(spark, sf001, query):
    baseline = _rows(query(spark, sf001))
    old_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    old_adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert _rows(query(spark, sf001)) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_partitions)
        spark.conf.set("spark.sql.adaptive.enabled", old_adaptive)
