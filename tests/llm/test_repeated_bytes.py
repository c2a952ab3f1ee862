"""Removal of repeated strings against comparing all strings, one by one."""

from __future__ import annotations

import itertools
import random

import pytest

from sentiflow.llm import repeated_bytes
from sentiflow.llm.repeated_bytes import COVERS, remove_repeated_strings


def test_covers_have_every_difference():
    for period, cover in COVERS.items():
        assert sorted((a - b) % period for a, b in itertools.permutations(cover, 2)) == list(range(1, period))


def _expected(rows, length):
    texts = [((i if i is not None else 1 << 63), (t or "").encode()) for i, t, *_ in rows]
    first: dict[bytes, int] = {}
    for i, text in texts:
        for k in range(len(text) - length + 1):
            first[text[k : k + length]] = min(i, first.get(text[k : k + length], i))
    out = []
    for (i, text), (doc_id, *_) in zip(texts, rows, strict=True):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans, at = [], 0
        for value, run in itertools.groupby(gone):
            size = len(list(run))
            spans += [(at, at + size)] if value else []
            at += size
        out.append((doc_id, len(text), sum(gone), spans, kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk_bytes,length", [(1 << 22, 50), (3000, 50), (1, 27)])
def test_against_all_strings(spark, monkeypatch, chunk_bytes, length):
    # Made-up texts of few letters that share pieces at all offsets, with odd rows.
    rng = random.Random(chunk_bytes)
    pieces = ["".join(rng.choices("ab é日", k=rng.choice([30, 49, 50, 51, 80, 200]))) for _ in range(12)]
    texts = [None, "", "short", pieces[0], "aaaa" * 60, "a" * 300, "b".join(pieces)]
    for _ in range(120):
        texts.append("".join(p[rng.randrange(9) :] + rng.choice(["", "x", "yz"]) for p in rng.choices(pieces, k=rng.randrange(6))))
    rows = [(rng.choice([None, *range(-3, 150)]), t, 1, b"x") for t in texts] + [(7, texts[-1], 1, b"x")] * 2
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, kept binary").repartition(3)
    got = [
        (r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.removed], bytes(r.kept))
        for r in remove_repeated_strings(docs, length=length).collect()
    ]
    assert sorted(got, key=repr) == _expected(rows, length)


def test_no_documents(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
