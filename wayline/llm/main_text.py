"""Main text of web pages, with boilerplate found by a suffix array per host.

A page becomes blocks of text in page order. Blocks inside ``article`` or
``main`` elements are its declared text. All other blocks of a host's pages
are joined into one stream of words, whose suffixes are sorted: neighbours
that begin alike on different pages are repeated runs, such as menus, notices
and imprints. On a page that declares no main text, the repeated runs are
removed and the unique ones are its text.

Repetition alone can't tell an article that a host serves twice from a menu,
nor a footer that stands on one page from text. So markup has the last word
where it speaks: declared text stays although other pages repeat it, and
elements that are no text by their name, role or class go although unique.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import written
from wayline.llm.words import slices
from wayline.sources.tables import read_table

#: Tokens of a repeated run at least: words and starts of blocks. A power of two.
RUN_TOKENS = 8
#: Bytes of pages that one suffix array covers; a larger host gets several.
SHARD_BYTES = 16 << 20

#: Elements without text for readers.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "canvas", "audio", "video"}
#: Elements and ARIA roles beside the text of a page.
BESIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
BESIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu"}
#: Words in classes and ids of elements beside the text.
BESIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Elements that belong to the head of a page; any other one ends it.
HEAD = {"head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text; any other one begins and ends a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

TEXT, OPEN, ASIDE, NOTHING = "text", "open", "aside", "nothing"


class Blocks(HTMLParser):
    """Blocks of a page: ``found`` lists each one's kind and text."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str]] = []
        self._open: list[tuple[str, str]] = []
        self._counts: Counter[str] = Counter()
        self._line: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _kind(self) -> str:
        return self._open[-1][1] if self._open else OPEN

    def _end_block(self) -> None:
        text = " ".join("".join(self._line).split())
        self._line.clear()
        if text and self._kind() != NOTHING:
            self.found.append((self._kind(), text))

    def _leave(self, tag: str) -> None:
        while self._counts[tag]:
            name = self._open.pop()[0]
            self._counts[name] -= 1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._counts["head"] and tag not in HEAD:
            self._end_block()
            self._leave("head")
        kind = own_kind(tag, dict(attrs), self._kind())
        if tag not in INLINE or kind != self._kind():
            self._end_block()
        if tag not in INLINE and tag != "br":
            self._leave("p")  # a paragraph ends where the next block begins
        if tag not in VOID:
            self._open.append((tag, own_kind(tag, dict(attrs), self._kind())))
            self._counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._counts[tag]:
            before = len(self._open)
            outer = next(i for i in range(before - 1, -1, -1) if self._open[i][0] == tag)
            if tag not in INLINE or self._kind() != (self._open[outer - 1][1] if outer else OPEN):
                self._end_block()
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        self._line.append(data)


def own_kind(tag: str, attrs: dict[str, str | None], outer: str) -> str:
    """The kind of text in an element, given that around it."""
    if outer == NOTHING or tag in HIDDEN:
        return NOTHING
    if outer == ASIDE:
        return ASIDE
    role = (attrs.get("role") or "").lower()
    names = set(re.split(r"[^a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())) if attrs else set()
    if tag in BESIDE or role in BESIDE_ROLES or (tag not in ("html", "body") and names & BESIDE_NAMES):
        return ASIDE
    if tag in ("article", "main") or role in ("article", "main"):
        return TEXT
    # the header of an article holds its title, that of a page its logo
    return ASIDE if outer != TEXT and (tag == "header" or "header" in names) else outer


def parsed(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text_id`` (a hash of all their text), declared ``text``
    (null if none is declared) and the other blocks, instead of ``html``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "html"):
            found = [Blocks(html or "").found for html in rows.column("html").to_pylist()]
            ids = [xxhash.xxh3_64_intdigest("\n".join(text for _, text in page)) for page in found]
            declared = [[text for kind, text in page if kind == TEXT] for page in found]
            others = [[{"aside": kind == ASIDE, "text": text} for kind, text in page if kind != TEXT] for page in found]
            rows = rows.drop_columns(["html"])
            for name, column in {
                "text_id": pa.array(np.array(ids, np.uint64).view(np.int64)),
                "text": pa.array([" ".join(page) if page else None for page in declared], pa.string()),
                "others": pa.array(others, pa.list_(pa.struct({"aside": pa.bool_(), "text": pa.string()}))),
            }.items():
                rows = rows.append_column(name, column)
            yield rows

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name != "html")
    return pages.mapInArrow(parse, f"{kept}, text_id long, text string, others array<struct<aside: boolean, text: string>>")


class Stream:
    """Words outside the declared text of a host's pages, in one sequence.

    Each block begins with the token "", and each page ends with a token of
    its own, so that no repeated run reaches over it. Pages with the same
    text count as one and stand here once.
    """

    def __init__(self, text_ids: list[int], pages: list[list[dict]]) -> None:
        distinct = dict(zip(text_ids, pages))
        streams = [[word for block in page for word in ("", *block["text"].split(" "))] for page in distinct.values()]
        codes: dict[str, int] = {"": 0}
        ends = range(-1, -len(streams) - 1, -1)
        self.codes = np.array([c for end, stream in zip(ends, streams) for c in (*[codes.setdefault(w, len(codes)) for w in stream], end)], np.int64)
        self.words = list(codes)
        sizes = np.array([len(s) + 1 for s in streams], np.int64)
        self.starts = dict(zip(distinct, np.cumsum(sizes) - sizes))
        self.owner = np.repeat(np.array(list(distinct), np.int64), sizes)

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of their first ``RUN_TOKENS`` tokens, and
        where each group of suffixes that agree in them begins."""
        ranks, step = np.unique(self.codes, return_inverse=True)[1], 1
        while step < RUN_TOKENS:
            later = np.zeros_like(ranks)
            later[:-step] = ranks[step:] + 1
            ranks = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1]
            step *= 2
        order = np.argsort(ranks, kind="stable")
        return order, np.flatnonzero(np.r_[True, np.diff(ranks[order]) > 0])[: len(order)]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffix order, group starts, and each group's least and greatest page."""
        order, starts = self.suffixes()
        pages = self.owner[order]
        return order, starts, np.minimum.reduceat(pages, starts), np.maximum.reduceat(pages, starts)

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """A hash of the ``RUN_TOKENS`` tokens from each place on, alike in all arrays."""
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        tokens = np.r_[np.where(self.codes < 0, np.uint64(1), own[np.maximum(self.codes, 0)]), np.ones(RUN_TOKENS, np.uint64)]
        found = np.zeros(len(at), np.uint64)
        for k in range(RUN_TOKENS):
            found = (found ^ tokens[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(29)
        return found.view(np.int64)

    def whole(self, at: np.ndarray) -> np.ndarray:
        """Whether a run from each place on ends within its page."""
        ends = np.flatnonzero(self.codes < 0)
        return ends[np.searchsorted(ends, at)] - at >= RUN_TOKENS

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Whether each token lies in a run that another page has too.
        ``elsewhere``: hashes of runs known to repeat in other arrays."""
        order, starts, least, most = self.runs()
        hit = np.repeat(least != most, np.diff(np.r_[starts, len(order)]))
        begins = order[hit]
        if len(elsewhere):
            at = np.arange(len(self.codes))
            begins = np.r_[begins, at[np.isin(self.hashes(at), elsewhere)]]
        begins = np.unique(begins[self.whole(begins)])
        change = np.zeros(len(self.codes) + 1, np.int64)
        np.add.at(change, begins, 1)
        np.add.at(change, begins + RUN_TOKENS, -1)
        return np.cumsum(change[:-1]) > 0


def long_runs(covered: np.ndarray) -> np.ndarray:
    """``covered`` words of a block without stretches that are shorter than a
    run and leave words of the block over: a text may begin with the same word
    as others after the same menu."""
    edges = np.flatnonzero(np.r_[True, covered[1:] != covered[:-1]])
    sizes = np.diff(np.r_[edges, len(covered)])
    return covered & np.repeat((sizes >= RUN_TOKENS) | (sizes == len(covered)), sizes)


def _runs_by_shard(key: tuple, pages: pa.Table) -> pa.Table:
    stream = Stream(pages.column("text_id").to_pylist(), pages.column("others").to_pylist())
    order, starts, least, most = stream.runs()
    at = order[starts]
    whole = stream.whole(at)
    n = int(whole.sum())
    return pa.table({
        "host": pa.array([key[0].as_py()] * n, pa.string()), "shard": pa.array([key[1].as_py()] * n, pa.int64()),
        "run": stream.hashes(at[whole]), "least": least[whole], "most": most[whole],
    })


def _without_runs(pages: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """Fill in the text of pages that declare none; count words left out."""
    ids, others = pages.column("text_id").to_pylist(), pages.column("others").to_pylist()
    texts = pages.column("text").to_pylist()
    template, own = [0] * len(ids), [0] * len(ids)
    if ids:
        stream = Stream(ids, others)
        repeated = stream.repeated(elsewhere.column("run").to_numpy())
        for i, (text_id, page) in enumerate(zip(ids, others)):
            at, unique = stream.starts[text_id], []
            for block in page:
                words = block["text"].split(" ")
                covered = long_runs(repeated[at + 1 : at + 1 + len(words)])
                at += 1 + len(words)
                template[i] += int(covered.sum())
                if texts[i] is None and not block["aside"]:
                    unique += [word for word, gone in zip(words, covered) if not gone]
                else:
                    own[i] += int((~covered).sum())
            if texts[i] is None:
                texts[i] = " ".join(unique)
    rest = pages.drop_columns(["text_id", "others", "host", "shard", "text"])
    for name, column in {"text": pa.array(texts, pa.string()), "template_words": pa.array(template, pa.int64()), "own_words_left_out": pa.array(own, pa.int64())}.items():
        rest = rest.append_column(name, column)
    return rest


def main_text(pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``page_id, url, text, template_words, own_words_left_out`` for every row
    of ``pages`` (``page_id, url, html``; other columns are ignored).

    ``template_words`` counts words outside the text that other pages of the
    host repeat, and ``own_words_left_out`` those that only this page has.
    A null or empty page has the text "". Rows that repeat a page count as one
    page, and so do pages with equal text. Pages without a host share one. A
    page of any length is read whole.

    A host beyond ``shard_bytes`` is dealt over several arrays, which exchange
    the hashes of their runs, so the result doesn't depend on the bound.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = rows.groupBy("host").agg(F.ceil(F.sum(F.octet_length("html")) / shard_bytes).alias("shards")).filter("shards > 1")
    sizes = written(sizes.withColumnRenamed("host", "large"), "large-hosts")
    dealt = rows.join(sizes, F.col("host").eqNullSafe(F.col("large")), "left")
    shard = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("shards", F.lit(1))).alias("shard")
    dealt = dealt.select("page_id", "url", "html", "host", shard, F.col("shards").isNotNull().alias("large"))

    # large hosts are parsed again below, which costs less than storing their texts
    split = parsed(dealt.filter("large").select("html", "host", "shard")).drop("text")
    runs = split.groupBy("host", "shard").applyInArrow(_runs_by_shard, "host string, shard long, run long, least long, most long")
    shared = runs.groupBy("host", "run").agg(F.collect_set("shard").alias("shards"), F.min("least").alias("least"), F.max("most").alias("most"))
    elsewhere = shared.filter("least != most AND size(shards) > 1").select("host", F.explode("shards").alias("shard"), "run")

    groups = parsed(dealt.drop("large")).groupBy("host", "shard")
    return groups.cogroup(elsewhere.groupBy("host", "shard")).applyInArrow(
        _without_runs, "page_id long, url string, text string, template_words long, own_words_left_out long")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    found = main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "template_words", "own_words_left_out")
