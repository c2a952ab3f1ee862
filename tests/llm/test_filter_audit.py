"""The filter audit against applying every order of filters one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from sentiflow.llm.filter_audit import audit_filters, audit_quality_filters, positional_counts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_positional_counts():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def _fails(rows):
    """The letters of the filters that each row fails, by the rules in words."""
    out = []
    for i, text, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        smaller = any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows)
        out.append({name for name, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            any(c in text for c in "#$%&*|"), smaller,
        ), strict=True) if failed})
    return out


def test_every_order_against_plain_filtering(spark):
    # Made-up documents with copies, repeated rows, null ids and clashing column names.
    rng = random.Random(4)
    texts = [None, "", "  ", "é" * 300]
    for _ in range(40):
        stock = [rng.choice(["w", "W", "#", " x"]) + str(k) for k in range(rng.choice([5, 150, 400]))]
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(rng.choices(stock, k=rng.choice([3, 199, 200, 500]))))
    rows = [(rng.choice([None, *range(60)]), rng.choice(texts), rng.choice([None, "", "s1", "s2"]), "x", True) for _ in range(150)]
    rows += rows[:5]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 60, 2)] + [(0, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string, A boolean")
    got = {
        (r.part, r.filter_order, r.step): tuple(r)[3:]
        for r in audit_quality_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    }
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    fails, expected, shapley = _fails(rows), {}, Counter()
    for part in ("", "s1", "s2"):
        own = [(r[0], f) for r, f in zip(rows, fails, strict=True) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                lost, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                shapley[part, name] += len(lost)
                expected[part, order, step] = (
                    len(left), len(lost), sum(name in f for _, f in own) - len(lost), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost),
                )
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert audit_quality_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_fewer_filters_and_null_conditions(spark):
    rows = spark.range(10).withColumn("odd", F.when(F.col("id") > 1, F.col("id") % 2 == 1))
    result = audit_filters(rows, {"x": F.col("odd"), "y": F.col("id") > 7}, part=F.lit(None), labels={})
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in result.collect()}
    assert got == {("xy", 1): (6, 4, 0, 3, 7), ("xy", 2): (5, 1, 1, 1, 3), ("yx", 1): (8, 2, 0, 1, 3), ("yx", 2): (5, 3, 1, 3, 7)}
