"""Per-row text transforms match a plain-Python statement of their rules on real tables."""

from __future__ import annotations

import html.entities
import random
import re
from collections import Counter

import pytest

from sentiflow.functions.text import strip_handles
from sentiflow.plans import tweet_queries as Q

from .sql_check import duckdb_rows


def _decode(text):
    def one(match):
        body = match.group(0)[1:-1]
        if body.startswith("#x"):
            digits, base = body[2:], 16
        elif body.startswith("#"):
            digits, base = body[1:], 10
        else:
            code = html.entities.name2codepoint.get(body)
            return chr(code) if code is not None else match.group(0)
        allowed = "0123456789abcdefABCDEF" if base == 16 else "0123456789"
        if not digits or not all(c in allowed for c in digits):
            return match.group(0)
        code = int(digits, base)
        if 0x80 <= code <= 0x9F:
            try:
                return bytes([code]).decode("cp1252")
            except UnicodeDecodeError:
                return match.group(0)
        if code > 0x10FFFF or 0xD800 <= code <= 0xDFFF:
            return match.group(0)
        return chr(code)

    return None if text is None else re.sub(r"&[^&;\s]+;", one, text)


def _strip_handles(text: str | None) -> str | None:
    """Handles found by walking along the text, without a pattern."""
    if text is None:
        return None
    name = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
    out, i = [], 0
    while i < len(text):
        end = i + 1
        while end < len(text) and text[end] in name:
            end += 1
        size = end - i - 1
        if text[i] != "@" or not size or (i and (text[i - 1] in name or text[i - 1] in "!@#$%&*")) or (size < 15 and text[end : end + 1] == "@"):
            out.append(text[i])
            i += 1
        else:
            out.append(" ")
            i += 1 + min(size, 15)
    return "".join(out)


_RUN = re.compile(r"(.)\1{2,}")


CASES = {
    "decode_entities": (Q.decode_entities, _decode),
    "strip_handles": (Q.strip_handles, _strip_handles),
    "reduce_lengthening": (Q.reduce_lengthening, lambda t: None if t is None else _RUN.sub(r"\1\1\1", t)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_python_rule(spark, request, tables, name):
    base = request.getfixturevalue(tables)
    query, rule = CASES[name]
    rows = duckdb_rows(base, "SELECT twitterid, ingested_at, tweet FROM raw_tweets")
    expected = Counter()
    for (tid, ingested, tweet), n in rows.items():
        expected[(tid, ingested, rule(tweet))] += n
    got = Counter((r[0], r[1].replace(tzinfo=None) if r[1] else None, r[2]) for r in query(spark, base).collect())
    assert got == expected


def test_handles_of_all_lengths(spark):
    # Made-up strings of the characters that decide about handles.
    rng = random.Random(3)
    texts = ["".join(rng.choices("@@ab_.!é ", k=rng.randrange(1, 12))).replace("b", "b" * rng.choice([1, 6, 13, 15])) for _ in range(5000)]
    texts += ["@abcdefghijklmno@y", ".@bob hi", "mail a@b.com", "@x_y: ok"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_handles("t").alias("s")).collect()
    assert [(r.t, r.s) for r in got if r.s != _strip_handles(r.t)] == []
