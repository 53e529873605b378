"""Main text of web pages, by structure and by comparison with the page next door.

Pages of one host that lie next to each other by URL path share a template.
Their lines of text are aligned by longest common subsequence, and the shared
ones are template, not article.  Elements that say what they are (navigation,
forms, adverts, comments ...) are left out beforehand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package
from simlytics.plans.workspace import materialize

PAGES_PER_CHUNK = 2000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDE = set("head nav footer aside form script style noscript template iframe object svg canvas audio video button "
            "select textarea dialog menu".split())
#: Elements that start a new line of text.
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
             "h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | ASIDE
#: Open elements that the start of another one ends.
ENDED_BY = {"p": BLOCKS - {"td", "th", "tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words in a class, id or role that mark parts around the article.
MARKED = re.compile(
    r"(^|[^a-z])(ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner\w*|cookie\w*|consent|gdpr|notice\w*|alert|popup"
    r"|modal|overlay|newsletter|subscri\w*|signup|login|paywall|side-?_?bar\w*|menu\w*|nav|navbar|navigation"
    r"|breadcrumbs?|masthead|(?:site|page|top)-?_?header|footer\w*|comments?|commentlist|disqus\w*|repl(?:y|ies)"
    r"|respond|shar(?:e|ing)|social|related|recommended|widget\w*|search|complementary|contentinfo|toolbar|pagination"
    r"|skip-?link)([^a-z]|$)")


class _Lines(HTMLParser):
    """Collects (text, inside an article element) per line of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self._open: list[tuple[str, bool, bool]] = []  # element, left out, in article
        self._text: list[str] = []

    def _state(self) -> tuple[bool, bool]:
        return self._open[-1][1:] if self._open else (False, False)

    def flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._state()[1]))
        self._text = []

    def _close(self, tag: str) -> None:
        self.flush()
        while self._open and self._open.pop()[0] != tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "hr":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.flush()
        for element, others in ENDED_BY.items():
            if tag in others and any(x[0] == element for x in self._open[-4:]):
                self._close(element)
        out, article = self._state()
        says = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        marked = tag not in ("html", "body", "main") and bool(says and MARKED.search(says))
        out = out or tag in ASIDE or hidden or marked or (tag == "header" and not article)
        self._open.append((tag, out, article or (tag in ("article", "main") and not out)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(x[0] == tag for x in self._open):
            if tag in BLOCKS:
                self._close(tag)
            else:
                at = max(i for i, x in enumerate(self._open) if x[0] == tag)
                if not any(x[0] in BLOCKS for x in self._open[at:]):
                    if self._open[at][1]:
                        self.flush()
                    del self._open[at]

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self._text.append(data)


def text_lines(html: str | None) -> tuple[list[str], bool]:
    """The page's lines of text in order, without parts that are marked as something else.

    Where the page has article elements with text, only their lines count, and
    the second value is true.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    inside = [text for text, article in parser.lines if article]
    return inside or [text for text, _ in parser.lines], bool(inside)


def shared_positions(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    where: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    ends: list[int] = []  # smallest end in b of a common subsequence, by length
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, [])):
            n = bisect_left(ends, j)
            link = (i, links[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[n], links[n] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: tuple[list[str], bool], neighbour: tuple[list[str], bool]) -> str:
    """The page's lines that the neighbouring page does not share, joined by spaces.

    All lines stay where the page names its article itself, since articles may
    quote each other, and where the two pages share more than half of their
    text: they are copies of one article, which says nothing about the template.
    """
    lines, named = page
    shared = set() if named else shared_positions(lines, neighbour[0])
    if 2 * sum(len(lines[i]) for i in shared) > sum(map(len, lines)):
        shared = set()
    return " ".join(line for i, line in enumerate(lines) if i not in shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    White space within a line becomes one space.  A NULL or empty page, or one
    without an article, has the empty text.  Within a host, pages are compared
    with the one before them by URL path (the first with the one after it); hosts
    with many pages are cut into chunks, so no task holds a whole host.  Pages without URL form a host
    of their own.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    chunks = materialize(rows.groupBy("host").agg(
        F.ceil(F.count("*") / PAGES_PER_CHUNK).alias("chunks")), "hosts")
    rows = (rows.join(chunks, "host").withColumn("chunk", F.pmod(F.xxhash64("path"), "chunks"))
            .select("page_id", "url", "html", "host", "path", "chunk"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, page, first = None, ([], False), None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                before, page = page, text_lines(row.html)
                if (row.host, row.chunk) != group:
                    if first:
                        out.append((*first[:2], main_text(first[2], ([], False))))
                    group, first = (row.host, row.chunk), (row.page_id, row.url, page)
                    continue
                if first:
                    out.append((*first[:2], main_text(first[2], page)))
                    first = None
                out.append((row.page_id, row.url, main_text(page, before)))
            yield pd.DataFrame(out, columns=["page_id", "url", "text"])
        if first:
            yield pd.DataFrame([(*first[:2], main_text(first[2], ([], False)))], columns=["page_id", "url", "text"])

    texts = (rows.repartition("host", "chunk").sortWithinPartitions("host", "chunk", "path", "url", "page_id")
             .mapInPandas(extract, "page_id long, url string, text string"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
