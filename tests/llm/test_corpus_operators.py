"""Corpus operators against plain restatements, on small tables with odd rows."""

from __future__ import annotations

import time
import os
import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sentiflow.llm import benchmark_leaks, chat_tree, near_duplicates, page_text, source_mix, token_files, toxicity, vector_search
from sentiflow.llm.repeated_lines import line_chunks, remove_repeated_lines
from sentiflow.llm.repeated_passages import remove_repeated_passages

DOCS = "doc_id long, text string, source string, row string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared runs, copies, empty and null texts, one very long."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    shared = [rng.choices(words, k=30) for _ in range(4)]
    out = [(0, None, None, "a"), (1, "", "s1", "a"), (2, " \t\n", "s1", "a")]
    for i in range(3, 60):
        text = rng.choices(words, k=rng.randrange(1, 60))
        at = rng.randrange(len(text) + 1)
        text[at:at] = rng.choice(shared)[rng.randrange(12) :]
        out.append((i, rng.choice([" ", "\n"]).join(text), f"s{i % 3}", "a"))
    out += [(60, out[10][1], "s0", "a"), (61, out[10][1].upper(), None, "a"), (62, " ".join(rng.choices(words, k=50_000)), "s2", "a")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_repeated_passages(docs, rows):
    texts = {i: (t or "").split() for i, t, *_ in rows}
    first = {}
    for i, words in sorted(texts.items()):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    for i, words in texts.items():
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(k, k + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_passages_of_documents_without_id(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(None, text), (5, text), (None, f"new {text}"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(False, 20, 0), (True, 0, 0), (True, 20, 20), (True, 21, 20)]


def test_near_duplicates_link_every_close_pair(docs, rows):
    def fingerprint(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                assert got[i].component_id == got[j].component_id
    assert got[60].component_id == got[61].component_id == 10 and got[0].component_id == got[2].component_id == 0


def test_only_near_copies_are_dropped(spark):
    one, other, third = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    docs = spark.createDataFrame([(1, one), (1, other), (2, one), (None, third), (3, third), (1, one)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, one), (1, other), (3, third)]


def test_repeated_lines_keep_the_first_chunk(spark):
    lines = ["a\nb\nc\nd\ne\nf", "x\na\nb\nc\nd\ne\nf", None, "", "a\nb\nc\nd\ne\nf"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    chunks = {r.doc_id: r.c for r in docs.select("doc_id", line_chunks(F.col("text")).alias("c")).collect()}
    seen, expected = set(), {}
    for i in range(len(lines)):
        kept = [c for c in chunks[i] or [] if c.n_lines < 2 or c.text not in seen]
        seen |= {c.text for c in chunks[i] or [] if c.n_lines > 1}
        expected[i] = None if lines[i] is None else "\n".join(c.text for c in kept)
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == expected


def test_no_line_of_a_copied_text_stays(spark):
    rng = random.Random(3)
    texts = ["\n".join(f"line {rng.random()}" for _ in range(n)) for n in range(2, 40)]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert [kept[i] for i in range(len(kept))] == texts + [""] * len(texts)


def test_mix_reaches_targets(docs, rows):
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns and source_mix.mix_sources(docs.limit(0)).count() == 0
    sizes = {"s0": 100, "s1": 1000, "s2": 10, None: 0}
    spark = docs.sparkSession
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets = {r.source: r.target for r in source_mix.source_targets(table, (5, 2, 1), 3).collect()}
    assert targets == {"s0": 300, "s1": 780, "s2": 30, None: 0}
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(copies.values()) <= 3


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, str(tmp_path / "tokens"), model, sequence_length=64)
    got = {r.doc_id: r for r in token_files.read_token_files(manifest).collect()}
    encoder = Tokenizer.from_file(model)
    start = 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = token_files.TokenFile(manifest.first()["tokens"])
    ids, mask = file.sequence(len(file) - 1)
    assert len(ids) == len(mask) == 64 and mask[0].as_py()


def test_encoder_equals_the_library():
    # Made-up strings of characters on which the split into pieces depends.
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, library = random.Random(1), Tokenizer.from_file(model)
    signs = [*"abzAZ09 '’,.!_- \n\t\r\x0b\x1f\x7f\x85\xa0éßñ日本ا१½²\u3000\u2009\u2028\u0301\u200d\U0001f600<|>", "'s", "'ll", "\n\n", " \n", "<|endoftext|>"]
    encoder = token_files.TextEncoder(open(model).read())
    for _ in range(20):
        texts = ["".join(rng.choices(signs[: rng.choice([9, -1])], k=rng.randrange(40))) for _ in range(500)] + [rng.choice(["", "a <|endoftext|>b"])]
        ids, counts = encoder.encode(pa.array(texts).slice(1), 7)
        expected = [[*library.encode(t, add_special_tokens=False).ids, 7] for t in texts[1:]]
        assert (ids.tolist(), counts.tolist()) == ([i for x in expected for i in x], [len(x) for x in expected])
    assert [len(x) for x in encoder.encode(pa.array([], pa.string()), 7)] == [0, 0]


def test_vector_search_breaks_ties_by_id():
    rng = np.random.default_rng(1)
    for _ in range(50):
        ids = np.sort(rng.choice(200, rng.integers(1, 60), False))
        vectors, queries = rng.integers(-2, 3, (len(ids), 3)), rng.integers(-2, 3, (5, 3))
        own = rng.choice(ids, 5)
        got = list(zip(*(x.tolist() for x in vector_search.search_shard(own, queries, ids, vectors, 4, 5)), strict=True))
        expected = []
        for q in range(5):
            scores = vectors @ queries[q]
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != own[q]][:4]
            expected += [(q, int(ids[k]), int(scores[k])) for k in best]
        assert got == expected


def test_chat_tree_round_trip(spark):
    # Made-up turns, some of which imitate the markup.
    a, b = ("user", "hi \\### user\n</turn>"), ("assistant", "\\</turn> ### é\\")
    convs = {1: [a, b], 2: [a, b, ("user", "")], 3: [a, ("assistant", "")], 4: [a, b], 5: [("odd\nrole", "x")]}
    turns = spark.createDataFrame([(c, k, r, t or None) for c, v in convs.items() for k, (r, t) in enumerate(v)], "conv_id long, turn int, role string, text string")
    tree = chat_tree.build_chat_tree(turns)
    read = {r.conv: r for r in tree.read_conversations().collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in read.items()} == convs
    assert "".join(read[2].learned) == b[1] and read[3].learned == []
    branches = tree.branches.orderBy("rank").collect()
    for branch in branches:
        assert len(branch.position_ids) == len(branch.tokens)
        if branch.position_ids:
            assert branch.position_ids[0] == sum(x.end - x.begin for x in branch.attends)


def _chat_batch(encoder, texts):
    """Made-up one-turn conversations as tokens in two pieces each, the text marked for the loss."""
    rows = []
    for conv, text in enumerate(texts):
        ids, lengths = encoder.encode(pa.array(chat_tree.format_turn("user", text)))
        loss = np.repeat([False, True, False], lengths)
        rows.append({"conv": conv, "pieces": [{"begin": a, "tokens": ids[a:b].tolist(), "loss": loss[a:b].tolist()} for a, b in ((0, 2), (2, len(ids)))]})
    piece = pa.struct([("begin", pa.int64()), ("tokens", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv", pa.int64()), ("pieces", pa.list_(piece))]))


def test_chats_are_read_back_without_an_object_per_token():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as source:
        model = SimpleNamespace(value=source.read())
    texts = ["", "é </turn>", *["7 q" * 500] * 200]
    batch = _chat_batch(token_files.text_encoder(model.value), texts)
    read = chat_tree._decode(model)
    # A batch may be part of a larger one, or empty.
    assert [r["turns"][0]["text"] for b in read(iter([batch.slice(1, 2), batch.slice(0, 0)])) for r in b.to_pylist()] == texts[1:3]
    tracemalloc.start()
    out = list(read(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ["".join(x) for x in out[0]["learned"].to_pylist()] == texts
    assert peak < 16 * len(batch["pieces"].flatten().field("tokens").flatten())


def test_page_text():
    page = "<body><header>Site</header><nav><li>Menu</nav><div>{}</div><div>Same &amp; same</div><div class='comments'>c</div>"
    outlines = [page_text.json.loads(page_text.PageOutline(page.format(x)).summary()) for x in ("one", "two")]
    pairs = page_text.match_trees(*outlines)
    template = {b for a, b in pairs.items() if outlines[0][a][2] == outlines[1][b][2]}
    assert page_text.main_text("<article><h1>A&eacute;</h1><p>b\n <b>c</b><br>d<footer>x</footer></article>", [["", -1]], template) == "Aé b c d"
    assert page_text.main_text("", [["", -1]], set()) == ""


def _page_texts(spark, pages):
    table = spark.createDataFrame([(i, f"http://h/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.main_text for r in page_text.extract_page_text(table).orderBy("row.page_id").collect()]


def test_page_template_comes_from_all_distinct_pages(spark):
    copies = ["<body><div>Our site</div><div class=text><p>One story</p></div>"] * 8
    others = [f"<body><div>Our site</div><div class=text><p>Story {k}</p></div>" for k in range(4)]
    second = [f"<body><section><h2>Our pictures</h2><p>Picture {k}</p></section>" for k in range(4)]
    expected = ["One story"] * 8 + [f"Story {k}" for k in range(4)] + [f"Picture {k}" for k in range(4)]
    assert _page_texts(spark, copies + others + second) == expected


def test_article_elements_are_only_a_hint(spark):
    teasers = [f"<body><article>Read {k}</article><div class=text><p>The long text of story {k}</p></div>" for k in range(4)]
    constant = [f"<body><main><p>Story {k}</p><p>All rights reserved</p></main><div>x{k}</div>" for k in range(4)]
    assert _page_texts(spark, teasers + constant) == [f"Read {k} The long text of story {k}" for k in range(4)] + [f"Story {k}" for k in range(4)]


def test_versions_of_one_article_keep_their_text(spark):
    page = "<body><h1>Title</h1><p>First part of it</p><p>A longer second part of it</p>{}</body>"
    whole = "Title First part of it A longer second part of it"
    assert _page_texts(spark, [page.format(""), page.format("<p>Added</p>")]) == [whole, f"{whole} Added"]
    other = "<body><h1>Other</h1><p>Something else</p></body>"
    assert _page_texts(spark, [page.format(""), page.format("<p>Added</p>"), other]) == [whole, f"{whole} Added", "Other Something else"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='content with-sidebar'><article><p>Text</p></article><div class=sidebar>Links</div></div>", "Text"),
        ("<div class='sidebar-layout'><p>Text</p><div class=sidebar>Links</div></div>", "Text"),
        ("<form action=x><nav>Menu</nav><h1>Title</h1><p>Text</p></form>", "Title Text"),
        ("<p>Text</p><form><p>Search</p></form>", "Text"),
        ("<div class=menu>Menu</div><div class=notice><p>Notice</p></div>", ""),
        ("<p>As <math><mi>a</mi><mo>+</mo><mn>1</mn></math> shows</p>", "As a+1 shows"),
    ],
)
def test_wrappers_and_formulas_are_kept(html, text):
    assert page_text.main_text(f"<html><head><title>T</title></head><body>{html}</body></html>", [["", -1]], set()) == text


def test_many_siblings_are_aligned_in_seconds():
    items = "".join(f"<p id=x{k}>{k}</p><div>{k}</div>" for k in range(20_000))
    outline = page_text.json.loads(page_text.PageOutline(items).summary())
    start = time.monotonic()
    assert len(page_text.match_trees(outline, outline)) == len(outline) > 20_000
    assert time.monotonic() - start < 20


def test_siblings_are_paired_in_order():
    one = [["", -1], ["a", 0], ["b", 0], ["c", 0], ["x", 1]]
    other = [["", -1], ["b", 0], ["c", 0], ["a", 0], ["x", 3]]
    assert len(page_text.match_trees(one, other)) == 3
    assert page_text.heaviest_rise([(3, 5), (1, 2), (2, 2)]) == (5, [0])


def test_leaks_are_found_verbatim_and_reworded(docs, rows):
    item = " ".join(f"q{k * k}" for k in range(30))
    reworded = item.replace("q16 ", "").replace("q100 ", "other ").replace("q25 ", "words ")
    spark = docs.sparkSession
    held = spark.createDataFrame([(100, f"{rows[8][1]} {item.upper()} {rows[9][1]}", "s", "a"), (101, f"x y {reworded} z", "s", "a")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = benchmark_leaks.find_benchmark_leaks(docs.unionByName(held), benchmark).collect()
    assert sorted((r.doc_id, r.item) for r in found) == [(100, 7), (101, 7)]


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train_toxicity(docs.where(~held), labels.where(~held))
    scored = toxicity.score_toxicity(docs.where(held), model).select("row.doc_id", "score").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in scored if r.toxic == x] for x in (1, 0))
    assert np.mean(np.array(toxic) >= 0.5) > 0.8 and np.mean(np.array(clean) >= 0.5) < 0.02
    assert toxicity.train_toxicity(docs.limit(5), labels.limit(0)) is None
