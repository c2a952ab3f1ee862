"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from sentiflow.functions.text import clean_words
from sentiflow.plans import word_reports as W
from sentiflow.sources.catalog import read_table


def _words(spark, base):
    return read_table(spark, base, "raw_tweets").select("split", clean_words("tweet").alias("words"))


def test_approx_distinct_words_within_five_percent(spark, sf001):
    words = _words(spark, sf001).select("split", F.explode("words").alias("w"))
    exact = {r.split: r.n for r in words.groupBy("split").agg(F.countDistinct("w").alias("n")).collect()}
    exact["all"] = words.select("w").distinct().count()
    got = {r.split: r.n_distinct for r in W.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(exact)
    for split, n in exact.items():
        assert abs(got[split] - n) <= 0.05 * n


def test_length_percentiles_rank_error(spark, sf001):
    counts = {}
    for r in _words(spark, sf001).where(F.col("words").isNotNull()).select("split", F.size("words").alias("n")).collect():
        counts.setdefault(r.split, []).append(r.n)
    rows = W.length_percentiles(spark, sf001).collect()
    assert len(rows) == 4 * len(counts)
    for r in rows:
        values = sorted(counts[r.split])
        n = len(values)
        low, high = bisect.bisect_left(values, r.words), bisect.bisect_right(values, r.words)
        assert low - 0.01 * n <= r.q * n <= high + 0.01 * n
    for split in counts:
        ws = [r.words for r in sorted((r for r in rows if r.split == split), key=lambda r: r.q)]
        assert ws == sorted(ws) and min(counts[split]) <= ws[0] and ws[-1] <= max(counts[split])
