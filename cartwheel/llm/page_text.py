"""Main text of web pages with the help of a style tree per site.

Pages of one host are merged into a tree of presentation paths (tags with
their classes). A path whose content repeats from page to page has a low
entropy and is template; one whose content is new on every page is content.
Each page is then read again without the unimportant branches. Menus, asides
and the like that HTML marks as such are left out too. A class or id that names
an element as advert, comment and so on counts unless enough pages show that
its content is new on nearly every page. No element that holds the article is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import shared_table

# Pages that a path must occur on before its entropy counts, and the entropy (0 to 1) below which it is template.
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.3
# Adverts that take turns change from page to page too; a path named as one is content only from this entropy on.
NAMED_IMPORTANCE = 0.9

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
UNREAD = set("head title script style noscript template button select textarea iframe object svg canvas audio video".split())
ASIDE = set("nav header footer aside form dialog menu".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|header|masthead|footer|copyright|comments?|replies|disqus"
    r"|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|tags|pagination|pager|toolbar|skip-link)(?:$|[\s_-])",
    re.I,
)
# Classes that tell what a wrapper holds or lacks, not what it is.
_STATE = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.I)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}


class _Mark(NamedTuple):
    """An element that may stand beside the article; ``named`` if only its class or id says so."""

    number: int
    named: bool


class _Block(NamedTuple):
    path: str
    text: str
    level: int  # of a heading, else 0
    marks: tuple[_Mark, ...]  # the marked elements around it
    article: tuple[_Mark, ...] | None  # those around the article or main element that it is in


class _Element(NamedTuple):
    tag: str
    step: str
    unread: bool
    marks: tuple[_Mark, ...]
    article: tuple[_Mark, ...] | None


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.marked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = [e for e in self.open if e.tag not in INLINE]
            level = int(around[-1].tag[1]) if around and around[-1].tag in HEADINGS else 0
            marks, article = self.open[-1][3:] if self.open else ((), None)
            self.blocks.append(_Block("/".join(e.step for e in around), text, level, marks, article))
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option", *HEADINGS):
                self.end_open({"p"} if tag not in ("li", "tr", "td", "th", "dt", "dd") else {tag, "p"})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        given = dict(attrs)
        kind, name = given.get("class") or "", given.get("id") or ""
        unread, marks, article = self.open[-1][2:] if self.open else (False, (), None)
        aside = (tag in ASIDE and not (tag == "header" and article is not None)) or (given.get("role") or "") in ROLES
        # An id can be made from a heading's words, so only a whole one is a name.
        named = tag not in ("html", "body", "article", "main", "p", *HEADINGS) and bool(
            (kind and BOILERPLATE.search(_STATE.sub("", kind))) or (name and BOILERPLATE.fullmatch(name))
        )
        if tag in ("article", "main") and article is None:
            article = marks
        if aside or named:
            self.marked += 1
            marks = (*marks, _Mark(self.marked, not aside))
        step = ".".join([tag, *sorted(re.sub(r"\d+", "0", f"{kind} {name}").split())]) if kind or name else tag
        self.open.append(_Element(tag, step, unread or tag in UNREAD or "hidden" in given, marks, article))

    def end_open(self, closed: set[str]) -> None:
        """End the innermost of the elements that the new one cannot stand in."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in closed:
                del self.open[at:]
                return
            if self.open[at].tag not in INLINE and self.open[at].tag != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].unread):
            self.text.append(data)


def _all_blocks(html: str) -> list[_Block]:
    parser = _Blocks()
    parser.feed(html)
    HTMLParser.close(parser)
    parser.end_block()
    return parser.blocks


def _main_blocks(blocks: list[_Block], template: Set[str] = frozenset(), content: Set[str] = frozenset()) -> list[_Block]:
    """The blocks of the article, without ``template`` paths; names do not count against ``content`` paths."""
    blocks = [b for b in blocks if b.path not in template]
    size = lambda some: sum(len(b.text) for b in some)
    if any(b.marks for b in blocks):
        inside = [b for b in blocks if b.article is not None]
        title = min((b for b in blocks if b.level), key=lambda b: b.level, default=None)
        held: Counter[_Mark] = Counter()
        for b in inside:
            for m in b.article:
                held[m] += len(b.text)
        half = size(inside) / 2
        holding = {m for m, n in held.items() if n >= half}
        if title:
            holding |= {m for m in title.marks if 2 * size(b for b in blocks if m in b.marks) >= size(blocks)}
        beside = lambda b: [m for m in b.marks if m not in holding]
        unmarked = [b for b in blocks if not beside(b)]
        blocks = [b for b in blocks if all(m.named and b.path in content for m in beside(b))]
    else:
        unmarked = blocks
    # Article and main elements are the article if they hold most of what no mark speaks against.
    inside = [b for b in blocks if b.article is not None]
    return inside if inside and 2 * size(inside) >= size(unmarked) else blocks


def page_blocks(html: str, template: Set[str] = frozenset(), content: Set[str] = frozenset()) -> list[tuple[str, str]]:
    """(path, text) of the article's blocks in page order, given the site's template and content paths."""
    return [(b.path, b.text) for b in _main_blocks(_all_blocks(html), template, content)]


def site_paths(pages: DataFrame) -> DataFrame:
    """(host, template, content): the presentation paths of each host whose content repeats across its pages,
    and those with new content on nearly every page though a class or id names them as something else.

    Pages of a host with the same main text count once, so copies of an
    article do not make it look like template.
    """

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.host, batch.html):
                content: dict[str, list[str]] = {}
                blocks = _all_blocks(html)
                for block in blocks:
                    content.setdefault(block.path, []).append(block.text)
                named = {b.path for b in blocks if any(m.named for m in b.marks)}
                main = "\n".join(b.text for b in _main_blocks(blocks))
                rows += [(host, main, path, path in named, "\n".join(texts)) for path, texts in content.items()]
            frame = pd.DataFrame(rows, columns=["host", "main", "path", "named", "content"])
            for name in ("main", "content"):
                frame[name] = pd.util.hash_array(frame[name].to_numpy(dtype=object), categorize=name == "main").view(np.int64)
            yield frame

    seen = (
        pages.where(F.col("html").isNotNull())
        .select(host_of("url").alias("host"), "html")
        .mapInPandas(nodes, "host string, main bigint, path string, named boolean, content bigint")
    )
    distinct = seen.groupBy("host", "main", "path").agg(F.max("named").alias("named"), F.min("content").alias("content"))
    repeated = distinct.groupBy("host", "path", "content").agg(
        F.max("named").alias("named"), F.count("*").cast("double").alias("n")
    )
    total = F.sum("n")
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (total * F.log(total))
    low, high = F.col("importance") < LEAST_IMPORTANCE, F.col("importance") >= NAMED_IMPORTANCE
    return (
        repeated.groupBy("host", "path")
        .agg(total.alias("pages"), F.max("named").alias("named"), F.when(total > 1, entropy).alias("importance"))
        .where((F.col("pages") >= LEAST_PAGES) & (low | (F.col("named") & high)))
        .groupBy("host")
        .agg(
            F.collect_set(F.when(low, F.col("path"))).alias("template"),
            F.collect_set(F.when(high, F.col("path"))).alias("content"),
        )
    )


def host_of(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; null, empty and template-only pages have an empty text.

    White space inside a block is one space and blocks are lines. A null url
    counts as a host of its own.
    """
    paths = shared_table(site_paths(pages), "site-paths").withColumnRenamed("host", "__host")
    rows = pages.select("page_id", "url", "html").join(paths, host_of("url") == F.col("__host"), "left")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, *paths in zip(batch.html, batch.template, batch.content):
                known = [frozenset() if p is None else frozenset(p) for p in paths]
                texts.append("\n".join(text for _, text in page_blocks(html or "", *known)))
            yield pd.DataFrame({"page_id": batch.page_id.astype("Int64"), "url": batch.url, "text": texts})

    return rows.select("page_id", "url", "html", "template", "content").mapInPandas(read, "page_id bigint, url string, text string")
