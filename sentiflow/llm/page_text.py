"""Main text of web pages, by wrapper induction over the pages of a host.

Every page is reduced to an outline: its block elements, with equal siblings
folded into one.  The outlines of a host are aligned with that of its first page
by simple tree matching, which gives every block a place.  A text that most pages
of a layout have in the same place belongs to the host's template; the other
blocks are slots for content.  Pages with equal text count once.  Versions of one
article share most of their text too, so a template's text must also stand beside
several articles, told apart by the longest block of a page.

Element names and class names settle what alignment cannot: menus, footers,
adverts, forms and reader comments vary from page to page but are no content.  A
form or named element that holds all of a page, or its ``main`` element, is only
a wrapper.
Where ``article`` or ``main`` elements hold at least half of the text in slots,
the slots outside them are left out.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.components import stored
from sentiflow.session import ship_package

# A text is template if it is on more than this share of the pages that have its place.
CONSTANT_SHARE = 0.5
# ... and beside at least this many different articles.
LEAST_ARTICLES = 3

_INLINE = set(
    "a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN_TAGS = set("annotation annotation-xml datalist head iframe noscript object script style svg template".split())
_NOISE_TAGS = set("aside button dialog footer menu nav select textarea".split())
_NOISE_ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
_NOISE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead "
    "menu menubar modal nav navbar navigation newsletter notice notices popup promo promotion related respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Class names such as "with-sidebar" describe what is beside an element.
_BESIDE = ("has-", "no-", "with-", "without-")
_MAIN = {"article", "main"}
# An element around a whole page is a wrapper if it holds any of these.
_PROSE = {"article", "h1", "h2", "p"}
_MOST_WRAPPERS = 3
# The outermost of these that hold text tell the layouts of a host apart.
_PARTS = {"article", "div", "main", "section", "table"}
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+")
# How a block is hidden: not at all, as noise, or from every reader.
_SHOWN, _NOISE, _UNSEEN = range(3)
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class PageOutline(HTMLParser):
    """Text blocks of a page in order, each with its node in the folded outline."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[list] = [["", -1]]  # label and parent
        self._children: dict[tuple[int, str], int] = {}
        self.blocks: list[list] = []  # node, noise, in main element, text parts
        self._open = [("", 0, _SHOWN, False, ())]  # tag, node, noise, in main element, elements that are noise or wrappers
        self._around: list[tuple[int, ...]] = []  # the last of these per block
        self._n_doubtful = 0
        self._with_main: set[int] = set()
        self._with_prose: set[int] = set()
        self._new = True
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._settle_noise()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._new = True
        names = " ".join(v for k, v in attrs if v and k in ("class", "id")).lower() if attrs else ""
        role = next((v for k, v in attrs if k == "role"), None) if attrs else None
        doubtful = tag == "form" or role in _NOISE_ROLES or bool(names and tag not in _MAIN and tag not in ("html", "body") and _names_noise(names))
        own = _UNSEEN if tag in _UNSEEN_TAGS else _NOISE if tag in _NOISE_TAGS else _SHOWN
        if tag in _VOID or (tag in _INLINE and not own and not doubtful):
            return
        self._new = True
        closed = _CLOSES_ITSELF.get(tag, {"p"})
        if self._open[-1][0] in closed:
            self._open.pop()
        _, parent, noise, main, around = self._open[-1]
        if tag == "main":
            self._with_main.update(around)
        if tag in _PROSE:
            self._with_prose.update(around)
        if tag == "header" and not main:
            own = _NOISE
        if doubtful and len(around) == _MOST_WRAPPERS:
            own = max(own, _NOISE)
        elif doubtful:
            around = (*around, self._n_doubtful)
            self._n_doubtful += 1
        label = f"{tag}.{names}" if names else tag
        node = self._children.setdefault((parent, label), len(self.nodes))
        if node == len(self.nodes):
            self.nodes.append([label, parent])
        self._open.append((tag, node, max(noise, own), main or tag in _MAIN, around))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                self._new = True
                break

    def handle_data(self, data: str) -> None:
        if self._new:
            _, node, noise, main, around = self._open[-1]
            self.blocks.append([node, noise, main, []])
            self._around.append(around)
            self._new = False
        self.blocks[-1][3].append(data)

    def _settle_noise(self) -> None:
        """Decide which forms and named elements are wrappers, and so which blocks are noise."""
        shown = [set(around) for block, around in zip(self.blocks, self._around, strict=True) if block[1] != _UNSEEN and "".join(block[3]).strip()]
        wrappers = self._with_main | (set.intersection(*shown) & self._with_prose if shown else set())
        for block, around in zip(self.blocks, self._around, strict=True):
            block[1] = block[1] != _SHOWN or not wrappers.issuperset(around)

    def summary(self) -> str:
        """Label, parent and checksums of the content blocks of every node, as JSON."""
        sums: list[list[int]] = [[] for _ in self.nodes]
        for node, noise, _, parts in self.blocks:
            if not noise and (words := "".join(parts).split()):
                sums[node].append(_checksum(words))
        return json.dumps([[label, parent, checks] for (label, parent), checks in zip(self.nodes, sums, strict=True)])

    def longest(self) -> list[int]:
        """Checksums of the two longest different texts outside noise."""
        texts = {" ".join(words) for _, noise, _, parts in self.blocks if not noise and (words := "".join(parts).split())}
        return [_checksum([text]) for text in heapq.nlargest(2, texts, key=lambda t: (len(t), t))]

    def content(self) -> int:
        """Checksum of the text outside noise."""
        return _checksum([word for _, noise, _, parts in self.blocks if not noise for word in "".join(parts).split()])

    def layout(self) -> int:
        """Checksum of the names of the two outermost parts around each content block."""
        found = set()
        for node in {b[0] for b in self.blocks if not b[1] and "".join(b[3]).strip()}:
            path = []
            while node > 0:
                label, node = self.nodes[node]
                if label.split(".")[0] in _PARTS:
                    path.append(" ".join(_NAME.findall(label)))
            found.add("/".join(path[:-3:-1]))
        return _checksum(sorted(found))


def _names_noise(names: str) -> bool:
    return any(not _NOISE_NAMES.isdisjoint(_NAME.findall(name)) for name in names.split() if not name.startswith(_BESIDE))


def _checksum(words: list[str]) -> int:
    return zlib.crc32(" ".join(words).encode("utf-8", "replace"))


def heaviest_rise(items: list[tuple[int, int]]) -> tuple[int, list[int]]:
    """The heaviest subsequence of ``(place, weight)`` with rising places: its weight and positions."""
    ranks = {place: k for k, place in enumerate(sorted(place for place, _ in items), 1)}
    # A Fenwick tree: weight and end of the heaviest subsequence up to a rank.
    best = [(0, -1)] * (len(items) + 1)

    def up_to(rank: int) -> tuple[int, int]:
        found = (0, -1)
        while rank:
            found = max(found, best[rank], key=lambda x: x[0])
            rank -= rank & -rank
        return found

    before = []
    for k, (place, weight) in enumerate(items):
        total, last = up_to(ranks[place] - 1)
        before.append(last)
        rank = ranks[place]
        while rank <= len(items):
            best[rank] = max(best[rank], (total + weight, k), key=lambda x: x[0])
            rank += rank & -rank
    total, k = up_to(len(items))
    chosen = []
    while k >= 0:
        chosen.append(k)
        k = before[k]
    return total, chosen


def match_trees(one: list[list], other: list[list]) -> dict[int, int]:
    """Simple tree matching: the largest order-keeping pairing of equal labels.

    Siblings differ in their labels, so a node has one possible partner, and
    the time is close to linear in the number of nodes.
    """
    places = {(parent, label): k for k, (label, parent, *_) in enumerate(other)}
    partner = {0: 0}
    below: dict[int, list[int]] = {}
    for k, (label, parent, *_) in enumerate(one[1:], 1):
        match = places.get((partner.get(parent), label))
        if match is not None:
            partner[k] = match
            below.setdefault(parent, []).append(k)
    # Parents precede children, so going backwards meets all children first.
    size: dict[int, int] = {}
    for k in reversed(partner):
        children = below.get(k, [])
        total, chosen = heaviest_rise([(partner[c], size[c]) for c in children])
        size[k] = total + 1
        below[k] = [children[c] for c in chosen]
    pairs, waiting = {}, [0]
    while waiting:
        k = waiting.pop()
        pairs[k] = partner[k]
        waiting += below[k]
    return pairs


def find_places(nodes: list[list], first: list[list]) -> list[int]:
    """Per node a checksum of its place: its partner in ``first``, or its path from the nearest one."""
    pairs = match_trees(nodes, first)
    places: list[int] = []
    for k, (label, parent, *_) in enumerate(nodes):
        places.append(_checksum([str(pairs[k])]) if k in pairs else _checksum([str(places[parent]), label]))
    return places


def _placed(place: int, check: int) -> int:
    """Checksum of a text, given by its own checksum, in a place."""
    return zlib.crc32(place.to_bytes(4, "little"), check)


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [PageOutline(h.as_py()) for h in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"], batch["host"], pa.array([p.content() for p in pages], pa.int64()),
                pa.array([p.layout() for p in pages], pa.int64()), pa.array([p.summary() for p in pages], pa.string()),
                pa.array([p.longest() for p in pages], pa.list_(pa.int64())),
            ],
            names=["id", "host", "content", "layout", "outline", "longest"],
        )


def _place_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of a page once with a null text, and once with each of its texts.

    ``article`` is the page's longest other text, by which articles are told apart.
    """
    for batch in batches:
        rows = []
        for own, first, longest in zip(batch["outline"].to_pylist(), batch["first"].to_pylist(), batch["longest"].to_pylist(), strict=True):
            own = json.loads(own)
            places = find_places(own, json.loads(first))
            texts = {
                (p, _placed(p, check), next((other for other in longest if other != check), 0))
                for p, (_, _, checks) in zip(places, own, strict=True) for check in checks
            }
            rows.append([{"place": p, "text": t, "article": a} for p, t, a in texts | {(p, None, None) for p, *_ in texts}])
        kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.int64()), ("article", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["host"], batch["layout"], pa.array(rows, kind)], names=["host", "layout", "texts"])


def main_text(html: str, first: list[list], template: set[int]) -> str:
    """The text of a page's content blocks, given the wrapper of its host."""
    page = PageOutline(html)
    blocks = [(node, main, words) for node, noise, main, parts in page.blocks if not noise and (words := "".join(parts).split())]
    if template:
        places = find_places(page.nodes, first)
        blocks = [b for b in blocks if _placed(places[b[0]], _checksum(b[2])) not in template]
    inside, total = (sum(len(w) for _, main, words in blocks if main or every for w in words) for every in (False, True))
    if 2 * inside >= total:
        blocks = [b for b in blocks if b[1]]
    return " ".join(word for b in blocks for word in b[2])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, list[list]] = {}
    for batch in batches:
        texts = []
        for html, first, template in zip(batch["html"], batch["first"].to_pylist(), batch["template"].to_pylist(), strict=True):
            if first is not None and first not in wrappers:
                wrappers = {first: json.loads(first)}
            texts.append(main_text(html.as_py() or "", wrappers.get(first) or [], set(template or ())))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "main_text"])


def extract_page_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` as the struct ``row``, with the page's ``main_text``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    page has an empty text.  Pages without a host in their address share one
    wrapper; a host with fewer than three different articles has no template.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    source = pages.select(F.col(id_col).cast("string").alias("id"), host.alias("host"), F.col(html_col).alias("html")).where("html <> ''")
    outlined = source.mapInArrow(_outline, "id string, host string, content long, layout long, outline string, longest array<long>")
    distinct = outlined.groupBy("host", "content").agg(F.min(F.struct("id", "layout", "outline", "longest")).alias("x"))
    outlines = stored(distinct.select("host", "x.*"), "outlines")
    firsts = stored(outlines.groupBy("host").agg(F.min(F.struct("id", "outline")).alias("x")).select("host", F.col("x.outline").alias("first")), "first-pages")
    placed = outlines.join(firsts, "host").select("host", "layout", "outline", "longest", "first").mapInArrow(
        _place_texts, "host string, layout long, texts array<struct<place: long, text: long, article: long>>"
    )
    by_article = stored(
        placed.select("host", "layout", F.inline("texts")).groupBy("host", "layout", "place", "text", "article").agg(F.count("*").alias("n")), "place-texts"
    )
    # Rare layouts have too few pages of their own, so the host as a whole counts as one more.
    every = by_article.groupBy("host", F.lit(-1).cast("long").alias("layout"), "place", "text", "article").agg(F.sum("n").alias("n"))
    counts = by_article.unionByName(every).groupBy("host", "layout", "place", "text").agg(F.sum("n").alias("n"), F.count("*").alias("articles"))
    totals = counts.where("text is null").select("host", "layout", "place", F.col("n").alias("pages"))
    often = counts.where(F.col("text").isNotNull() & (F.col("articles") >= LEAST_ARTICLES)).join(totals, ["host", "layout", "place"]).where(F.col("n") > CONSTANT_SHARE * F.col("pages"))
    constant = often.groupBy("host").agg(F.sort_array(F.collect_set("text")).alias("template"))
    wrappers = stored(firsts.join(constant, "host", "left").select(F.col("host").alias("_host"), "first", "template"), "wrappers")
    whole = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), host.alias("host"), pages[html_col].alias("html"))
    ready = whole.join(wrappers, F.col("host") == F.col("_host"), "left").select("row", "html", "first", "template")
    return ready.mapInArrow(_extract, ready.select("row").schema.add("main_text", "string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_page_text(pages).select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
