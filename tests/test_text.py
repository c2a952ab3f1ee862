"""Golden cases for the text expressions, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import text as T


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


# Made-up tweets for the test, with the markup the cleaning rules act on.
CLEANING = [
    ("RT @bob: great day #sun http://t.co/x", "great day"),
    ("SMART move", "SMAmove"),
    ("rt this RT", "rt this RT"),
    ("RRT T x", "RT x"),
    ("mail a@b.com c#", "mail a@b.com c#"),
    ("see(HTTPS://x.y) www.x.com", "www.x.com"),
    (" a\t\xa0b\n", "a b"),
    (".@bob hi", ".@bob hi"),
    ("@a #b", ""),
    ("", ""),
    ("x　y\x85z\x1cw", "x y z w"),
    ("＠full width", "＠full width"),
    (None, None),
]


def test_clean_text_golden(spark):
    got = _apply(spark, T.clean_text, [c[0] for c in CLEANING])
    assert got == [c[1] for c in CLEANING]


def test_clean_text_matches_python_split(spark):
    samples = ["RT  RT x", "a b", "http://x HTTP://Y ok", "#a@ @#b c", "RT\tx", "​zero width"]

    def python_clean(s):
        words = s.replace("RT ", "").split()
        kept = [w for w in words if w[0] not in "@#" and "http://" not in w.lower() and "https://" not in w.lower()]
        return " ".join(kept)

    assert _apply(spark, T.clean_text, samples) == [python_clean(s) for s in samples]


def test_strip_retweet_and_word_filters(spark):
    assert _apply(spark, T.strip_retweet, ["RRT T x", "RT", "RT\tx", None]) == ["RT x", "RT", "RT\tx", None]
    assert _apply(spark, T.drop_mentions_hashtags, ["a @b #c d@e", "@x"]) == ["a d@e", ""]
    assert _apply(spark, T.drop_urls, ["x (HTTPS://a.b) www.c.d hTTp://e"]) == ["x www.c.d"]
    assert _apply(spark, T.normalize_whitespace, ["  a \n\n b  ", "\t"]) == ["a b", ""]


# Made-up tweets for the test.
TOKENS = [
    ("Sooooo good!!!!!", ["Sooo", "good", "!", "!", "!"]),
    ("can't wait :-)", ["can't", "wait", ":-)"]),
    (".@bob hi", [".", "hi"]),
    ("tea &amp; cake &lt;3", ["tea", "&", "cake", "<3"]),
    ("well... 3.50", ["well", "...", "3.50"]),
    ("1000000 cafés", ["1000", "cafés"]),
    ("", []),
    ("see site.co.uk/a?b=(1) now", ["see", "site.co.uk/a?b=(1)", "now"]),
    ("site.com-2 no.x", ["site.com", "-", "2", "no", ".", "x"]),
    (">:-( (: 8) D:", [">:-(", "(:", "8)", "D:"]),
    ("<b>x</b> --> <- a-b", ["<b>", "x", "</b>", "-->", "<-", "a-b"]),
    ("x#tag_1 mail.me+now@a-b.co.uk.", ["x", "#tag_1", "mail.me", "+now@a-b.co.uk", "."]),
    ("rock'n'roll -1,5+ 12 . . é", ["rock'n'roll", "-1,5+", "12", ". .", "é"]),
]


def test_tokenize_words_of_any_length(spark):
    long = ["ab" * 500_000, "a.b" * 50_000, "a@b." + "c.d" * 50_000, "a'" * 100_000 + "a", ". " * 100_000]
    got = _apply(spark, lambda c: F.size(T.tokenize(c)), long)
    assert got[0] == 1 and got[3] == 1 and got[4] == 1 and all(n > 0 for n in got)


def test_tokenize_golden(spark):
    got = _apply(spark, T.tokenize, [t[0] for t in TOKENS])
    assert got == [t[1] for t in TOKENS]


def test_decode_entities_one_pass(spark):
    got = _apply(
        spark,
        T.decode_entities,
        ["&amp;lt;", "&#146;", "&#x1F600;", "&#129;", "&foo;", "&amp", "&#X41;", "a &eacute; b", "&#xD800;", None, "&#99999999;", "&#x1234567;"],
    )
    assert got == ["&lt;", "’", "\U0001F600", "&#129;", "&foo;", "&amp", "&#X41;", "a é b", "&#xD800;", None, "&#99999999;", "&#x1234567;"]


def test_strip_handles(spark):
    got = _apply(spark, T.strip_handles, [".@bob hi", "mail a@b.com", "@x_y: ok", "@" + "a" * 20])
    # Each handle becomes one space, so the space after it remains.
    assert got == [".  hi", "mail a@b.com", " : ok", " " + "a" * 5]


@pytest.mark.parametrize(
    "raw, expected",
    [("oOOOO", "oOOO"), ("1000000", "1000"), ("!!!!!", "!!!"), ("\n\n\n\n", "\n\n\n\n"), ("\r\r\r\r", "\r\r\r"), ("aaa", "aaa")],
)
def test_reduce_lengthening(spark, raw, expected):
    assert _apply(spark, T.reduce_lengthening, [raw]) == [expected]


def test_a_web_address_holds_its_own_dot(spark):
    texts = {"wait...don't": ["wait", "...", "don't"], "ok...lol/smh": ["ok", "...", "lol", "/", "smh"], "see a.com/x y": ["see", "a.com/x", "y"]}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.w for r in df.select("t", T.tokenize(F.col("t")).alias("w")).collect()} == texts
