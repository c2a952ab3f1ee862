"""The comparison of sources against its formula, term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sentiflow.llm import source_divergence
from sentiflow.llm.source_divergence import compare_sources, shares

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def share(own):
            total = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 2) // total for t in kept}

        every = share(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: share(counts[lang, s]) for s in sources}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(o, sum(f(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(own[s][t], every[t])) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(items[:most], 1)}
    return out


def test_against_the_formula(spark, monkeypatch):
    # Made-up texts in words of several scripts, with empty and null values.
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("to", "Éa", "é", "日", "z\U0001f600", "K") for b in "abcdefgh"]
    rows = [(None, "en", "s9"), ("12 ... _", "xx", "s1"), ("", "xx", None), ("once", None, None)]
    for _ in range(400):
        k = rng.randrange(1, len(words))
        rows.append((rng.choice([" ", "1", "_\x7f"]).join(rng.choices(words[:k], k=rng.randrange(60))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None])))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    expected = _expected(rows, 10, 10)
    assert {tuple(r) for r in compare_sources(docs).collect()} == expected
    # The same from many small pieces of each vocabulary.
    monkeypatch.setattr(source_divergence, "_CELLS", 20)
    assert {tuple(r) for r in compare_sources(docs).collect()} == expected
    assert compare_sources(docs.limit(0)).count() == 0


def test_shares_of_very_large_counts():
    counts = [0, 1, 10**12, 3 * 10**14]
    assert shares(np.array(counts), sum(counts), 10**7).tolist() == [1 + 10**9 * (n + 2) // (sum(counts) + 2 * 10**7) for n in counts]
