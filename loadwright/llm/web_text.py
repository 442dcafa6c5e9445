"""Main text of web pages by composite text density.

Every element of the page gets a density: characters per tag in its subtree, lowered where
much of its text is links.  The element whose children's densities have the largest sum is
the core of the article.  From there the selection widens to enclosing elements while what
they add is at least as dense as the sparsest element on the way from the body to the core.

Menus, page headers, footers, adverts, cookie notices, scripts and reader comments are left out
by their element names, roles and class names before densities are computed.  Forms and class
names that page builders also put around articles, such as widget, are left out only where they
are mostly links, or where all elements of that name hold less than half of the page's text.

A NULL or empty page, or one with boilerplate only, has the empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd"),
    *("label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"),
}
_SPACED = {"br", "td", "th", "img", "wbr"}
_DROPPED = {
    *("head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "menu"),
    *("select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "audio", "video"),
}
_DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"}
_DROPPED_NAMES = {
    *("ad", "ads", "advert", "adverts", "advertisement", "advertising", "nav", "navbar", "navigation", "breadcrumb"),
    *("breadcrumbs", "cookie", "cookies", "consent", "comment", "comments", "disqus", "pagination"),
}
#: Names of boilerplate and of wrappers around whole articles.
_DOUBTFUL_NAMES = {
    *("sponsor", "sponsored", "promo", "banner", "menu", "sidebar", "footer", "notice", "share", "social", "related"),
    *("newsletter", "subscribe", "popup", "modal", "widget"),
}
_KEPT = {"html", "body", "article", "main"}
_ARTICLE = {"article", "main"}
_NAME = re.compile(r"[A-Za-z][a-z]*")
#: Elements that a new element of the same list ends when it was left open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Page(HTMLParser):
    """Elements in page order with their subtree's text, links and tags, and the text pieces."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.last = ["body"], [-1], [0]
        self.chars, self.link_chars, self.below, self.links = [0], [0], [0], [0]
        self.open = [0]
        #: Depths in ``open`` of each tag's elements, and of all that are not inline.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.block_depths: list[int] = []
        self.dropped: int | None = None
        self.doubtful: dict[int, set[str]] = {}
        self.block = 0
        self.pieces: list[tuple[int, int, str]] = []

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        inside = any(self.depths[x] for x in _ARTICLE)
        if tag in _DROPPED or (tag == "header" and not inside):
            return True
        given = {k: v or "" for k, v in attrs}
        if tag in ("html", "body"):
            return False
        if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", ""):
            return True
        names = {x.lower() for x in _NAME.findall(f"{given.get('class', '')} {given.get('id', '')}")}
        if tag in _KEPT:
            return bool(names & {"comment", "comments"}) and inside
        if given.get("role") in _DROPPED_ROLES or names & _DROPPED_NAMES:
            return True
        doubts = names & _DOUBTFUL_NAMES
        if tag == "form" or given.get("role") == "form":
            doubts.add("form")
        if "header" in names and not inside:
            doubts.add("header")
        if doubts:
            self.doubtful[len(self.tags) - 1] = doubts
        return False

    def _close_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.last[node] = len(self.tags) - 1
            if self.dropped == node:
                self.dropped = None
            if node:
                self.depths[self.tags[node]].pop()
            if self.tags[node] not in _INLINE:
                self.block += 1
                if node:
                    self.block_depths.pop()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in _SPACED:
                self.handle_data(" ")
            elif tag == "hr":
                self.block += 1
            return
        if tag not in _INLINE:
            ends = _CLOSES.get(tag, set()) | {"p"}
            if self.block_depths and self.tags[self.open[self.block_depths[-1]]] in ends:
                self._close_to(self.block_depths[-1])
            self.block += tag not in _SPACED
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        for values in (self.last, self.chars, self.link_chars, self.below, self.links):
            values.append(0)
        self.depths[tag].append(len(self.open))
        if tag not in _INLINE:
            self.block_depths.append(len(self.open))
        self.open.append(node)
        if self.dropped is None:
            if self._boilerplate(tag, attrs):
                self.dropped = node
            else:
                self.below[node] = 0
                self.links[node] = tag == "a"
                self.below[self.parents[node]] += 1
        if tag in _SPACED:
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        depth = self.depths[tag][-1] if self.depths[tag] else 0
        # An inline end tag does not reach out of the block that it stands in.
        if depth and (tag not in _INLINE or not self.block_depths or depth > self.block_depths[-1]):
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.dropped is None:
            node = self.open[-1]
            self.pieces.append((self.block, node, data))
            size = len(data.strip())
            self.chars[node] += size
            if self.depths["a"]:
                self.link_chars[node] += size


    def drop_doubtful(self) -> None:
        """Take out doubtful elements that are mostly links or whose names hold little of the text."""
        chars, link_chars = list(self.chars), list(self.link_chars)
        linked = set()
        for node in range(len(chars) - 1, 0, -1):  # inner elements first, so that wrappers are judged by the rest
            if node in self.doubtful and 2 * link_chars[node] > chars[node]:
                linked.add(node)
            else:
                chars[self.parents[node]] += chars[node]
                link_chars[self.parents[node]] += link_chars[node]
        held: dict[str, int] = {}
        ends: dict[str, int] = {}
        end = -1
        for node, names in self.doubtful.items():
            if node in linked:
                end = max(end, self.last[node])
            for name in names if node > end else ():
                if node > ends.get(name, -1):
                    held[name] = held.get(name, 0) + chars[node]
                    ends[name] = self.last[node]
        gone, end = set(), -1
        for node, names in self.doubtful.items():
            if node > end and (node in linked or any(2 * held[name] < chars[0] for name in names)):
                end, stop = self.last[node], self.last[node] + 1
                gone.update(range(node, stop))
                self.below[self.parents[node]] -= 1
                for values in (self.chars, self.link_chars, self.below, self.links):
                    values[node:stop] = [0] * (stop - node)
        self.pieces = [piece for piece in self.pieces if piece[1] not in gone]


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by empty lines."""
    if not html:
        return ""
    page = _Page()
    page.feed(html if html.rfind("<!--") <= html.rfind("-->") else html + "-->")
    page.close()
    page._close_to(0)
    page.drop_doubtful()
    own = list(page.chars)
    for node in range(len(page.tags) - 1, 0, -1):
        up = page.parents[node]
        for values in (page.chars, page.link_chars, page.links, page.below):
            values[up] += values[node]
    total, linked = max(1, page.chars[0]), page.link_chars[0]

    def density(node: int) -> float:
        chars, links, tags = page.chars[node], page.link_chars[node], max(1, page.below[node])
        if not chars:
            return 0.0
        base = log(chars / max(1, chars - links) * links + linked / total * chars + e)
        ratio = chars / max(1, links) * tags / max(1, page.links[node])
        return chars / tags * (log(max(ratio, 1.0001)) / log(max(base, 1.0001)))

    densities = [density(i) for i in range(len(page.tags))]
    sums = [float(x) for x in own]
    for node in range(1, len(page.tags)):
        sums[page.parents[node]] += densities[node]
    if not page.chars[0]:
        return ""
    core = max(range(len(sums)), key=lambda i: (sums[i], -i))
    path = [core]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    least = min(densities[i] for i in path)
    named = next((i for i in path if page.tags[i] in _ARTICLE), None)
    if named is None:
        named = core
        for up in path[1:]:
            added = page.chars[up] - page.chars[named]
            if added and added / max(1, page.below[up] - page.below[named]) < least:
                break
            named = up
    blocks: dict[int, list[str]] = {}
    for block, node, text in page.pieces:
        if named <= node <= page.last[named]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return source.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extracted_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"))
