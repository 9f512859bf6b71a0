"""The main text of web pages, with each site's template removed.

Elements that stand outside the article are hashed with everything in them. An
element that recurs on many pages of its host, such as a menu, a notice or a
footer, belongs to the site's template and is deleted. Elements whose tag, role
or class names them as no part of the text go even if they occur only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import send_package, settle

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements without any text of the page.
SILENT = frozenset("head script style noscript template iframe object svg math canvas audio video "
                   "select textarea button".split())

#: Elements and roles that stand beside the text.
ASIDE = frozenset("nav header footer aside form menu dialog".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())

#: Words in a class or id that name an element beside the text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar".split())

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())

_TEXT = frozenset(("article", "main"))

#: Elements of running text. In an article they stand beside the text only if every word of their class says so.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())

#: Elements that hold the whole page, so they are never part of a template.
_WHOLE = frozenset(("html", "body"))

PAGE = ("page_id long, url string, host string, page long, "
        "blocks array<struct<text:string,aside:boolean,inside:array<bigint>>>")


def _digest(*parts: str) -> int:
    held = "\n".join(parts).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(held, digest_size=8).digest(), "big", signed=True)


class PageReader(HTMLParser):
    """Collects a page's blocks of text: ``[text, stands beside the article, hashes of enclosing elements]``.

    The host is part of the hashes, so equal elements of two sites differ.
    """

    def __init__(self, host: str = "") -> None:
        super().__init__(convert_charrefs=True)
        self.host = host
        self.open: list[tuple[str, int, bool, bool, bool]] = []   # tag, first block, silent, aside, in the article
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.in_article: list[bool] = []
        self.text: list[str] = []
        self.holds_article = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((text, bool(self.open) and self.open[-1][3], []))
            self.in_article.append(bool(self.open) and self.open[-1][4])

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, first, _, _, inside = self.open[-1]
            if tag in BLOCKS:
                self._end_block()
                if tag in _TEXT:
                    self.holds_article = first + 1
                elif tag not in _WHOLE and not inside and first < len(self.blocks) and self.holds_article <= first:
                    digest = _digest(self.host, tag, *[b[0] for b in self.blocks[first:]])
                    for block in self.blocks[first:]:
                        block[2].append(digest)
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS or tag == "br":
            if tag != "br":
                for i in range(len(self.open) - 1, -1, -1):      # a block ends an open paragraph, an item an item
                    if self.open[i][0] == "p" or tag == self.open[i][0] == "li":
                        self._close_to(i)
                        break
                    if self.open[i][0] in BLOCKS:
                        break
                self._end_block()
            else:
                self.text.append(" ")
        if tag in VOID:
            return
        _, _, silent, aside, inside = self.open[-1] if self.open else ("", 0, False, False, False)
        named = dict(attrs)
        words = set(re.findall(r"[a-z0-9]+", f"{named.get('class') or ''} {named.get('id') or ''}".lower())) \
            if attrs and tag not in _WHOLE else set()
        if tag in _TEXT:
            aside = aside or "comment" in words
            inside = True
        elif not (inside and tag == "header"):
            beside = set() < words <= ASIDE_NAMES if inside and tag in _PROSE else not ASIDE_NAMES.isdisjoint(words)
            aside = aside or tag in ASIDE or named.get("role") in ASIDE_ROLES or "hidden" in named or beside
        self.open.append((tag, len(self.blocks), silent or tag in SILENT, aside, inside))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close_to(i)
                return
            if self.open[i][0] in _TEXT and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def finish(self) -> list[tuple[str, bool, list[int]]]:
        self.close()
        self._close_to(0)
        self._end_block()
        if any(inside and not aside for inside, (_, aside, _) in zip(self.in_article, self.blocks, strict=True)):
            return [(text, aside or not inside, held)
                    for inside, (text, aside, held) in zip(self.in_article, self.blocks, strict=True)]
        return self.blocks


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("text", pa.string()), ("aside", pa.bool_()), ("inside", pa.list_(pa.int64()))])
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part, found, pages = batch.slice(first, 500), [], []
            for html, host in zip(part.column("html"), part.column("host").to_pylist(), strict=True):
                reader = PageReader(host or "")
                reader.feed(html.as_py() or "")
                merged: list[dict] = []
                for text, aside, inside in reader.finish():
                    if merged and not inside and not aside and not merged[-1]["inside"] and not merged[-1]["aside"]:
                        merged[-1]["text"].append(text)
                    else:
                        merged.append({"text": [text], "aside": aside, "inside": inside})
                found.append([{**b, "text": " ".join(b["text"])} for b in merged])
                pages.append(_digest(host or "", *[b["text"] for b in found[-1] if not b["aside"]]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), part.column("host"),
                                              pa.array(pages, pa.int64()), pa.array(found, pa.list_(block))],
                                             ["page_id", "url", "host", "page", "blocks"])


def extract_text(pages: DataFrame, min_pages: int = 5, max_broadcast: int = 1_000_000) -> DataFrame:
    """The main text of ``pages`` (``page_id``, ``url``, ``html``) as ``text`` and ``n_chars``.

    Where a page has an ``article`` or ``main`` element with text, that is its text and
    everything else stands beside it. On other pages an element is template if it stands on at least
    ``min_pages`` different pages of its host, however many pages the host has.
    Pages with the same text outside elements named as standing beside it are
    copies and count once, so a page that is copied often keeps its text.
    Nothing in an ``article`` or ``main`` element is taken for template, since
    copied articles recur as well. White space in a block becomes one space and
    blocks are joined by one space. A null or empty page has the text ``''``;
    pages without a host in their URL are read without a template. Returns a row
    per input row with ``page_id`` and ``url``.

    Each page is joined only with those of its own elements that are template, so
    a host may have any number of them. The list of all template elements is
    broadcast up to ``max_broadcast`` (8 MB) and joined by element beyond that.
    """
    send_package(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", F.when(host != "", host).alias("host"), "html")
    parsed = pages.mapInArrow(_parsed, PAGE)

    seen = settle(parsed.where("host is not null").select(
        "page", F.explode(F.flatten("blocks.inside")).alias("element")).distinct())
    templates = settle(seen.groupBy("element").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
                       .select("element"))
    if templates.count() <= max_broadcast:
        templates = F.broadcast(templates)
    held = seen.join(templates, "element").groupBy("page").agg(F.collect_list("element").alias("template"))

    kept = F.filter("blocks", lambda b: ~b["aside"] & ~F.coalesce(F.arrays_overlap(b["inside"], "template"), F.lit(False)))
    return (parsed.join(held, "page", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
