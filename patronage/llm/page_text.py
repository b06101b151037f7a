"""Main text of web pages.

A page is read as lines: one for each block of text, with references decoded
and white space made single spaces.  Elements that are never article text
(menus, forms, scripts, adverts, comments and the like) are left out by their
tag, role or class.

Where a page marks its article, only the article's lines count.  Every page is
then compared with the page nearest to it by URL path on the same host: their
lines are aligned by longest common subsequence and the shared ones, which
belong to the site's template, are deleted; from a marked article only those that
the next pages around have too.  Copies say nothing about the template and are
passed over for the next nearest page.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.positions import with_positions

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var".split()
)
DROPPED = frozenset(
    "nav footer aside script style template noscript iframe object svg canvas button select textarea head dialog".split()
)
ARTICLE = frozenset(["article", "main"])
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|cookies?"
    r"|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|commentlist|respond"
    r"|replies|footer|pagination|pager)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Another page is preferred when the shared lines make up more than this part of either; they may be one text then.
COPY_SHARE = 0.8
#: Names that tell a state of the page, such as has-sidebar or comments-open, and not what an element is.
STATE_NAMES = re.compile(
    r"^(?:has|no|with|without|is)[_-]|[_-](?:open|opened|closed|enabled|disabled|on|off|active|inactive)$", re.IGNORECASE
)
#: Why an element is dropped, from the weakest reason to the strongest.
KEPT, BY_FORM, BY_NAME, BY_KIND = range(4)
#: Up to which reason an element stays if it holds one of these; comments can be articles, but not the main element.
HELD_BY = {"article": BY_FORM, "main": BY_NAME}
#: Pages compared in one task, and how many more on either side they are compared with.
BLOCK_PAGES, PAGES_AROUND = 2048, 128
#: Host, path and lines.
Page = tuple[str, str, list[str]]


def names_template(name: str) -> bool:
    """Whether a class or id names an element that is never article text."""
    return DROPPED_NAMES.search(name) is not None and STATE_NAMES.search(name) is None


class PageLines(HTMLParser):
    """Collects (line, inside an article) for each block of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self._open: list[tuple[str, int, bool]] = []  # tag, why it is dropped, in an article
        self._text: list[str] = []

    def _state(self) -> tuple[int, bool]:
        return self._open[-1][1:] if self._open else (KEPT, False)

    def end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append((line, self._state()[1]))

    def _close(self, tag: str, stop: frozenset[str] | None = None) -> None:
        """Close the nearest open element of this kind; ``stop`` names the tags it may lie under."""
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return
            if stop is not None and self._open[depth][0] not in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_line()
            self._close("p", INLINE)
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                self._close(tag, INLINE)
        if tag in VOID:
            return
        dropped, article = self._state()
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".split()
        if dropped <= HELD_BY.get(tag, KEPT):  # what holds the article is no form or sidebar
            dropped = KEPT
        if (
            tag in DROPPED
            or (tag == "header" and not article)
            or "hidden" in named
            or named.get("role") in DROPPED_ROLES
        ):
            dropped = BY_KIND
        elif tag not in ("html", "body", "main") and any(map(names_template, names)):
            dropped = max(dropped, BY_NAME)
        elif tag == "form":
            dropped = max(dropped, BY_FORM)
        self._open.append((tag, dropped, article or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag != "br":
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self._text.append(data)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The page's lines that may be main text, and whether they are those of marked articles; if there are none, all."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    inside = [line for line, article in parser.lines if article]
    return inside or [line for line, _ in parser.lines], bool(inside)


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of a longest common subsequence of lines with ``other``."""
    places = defaultdict(list)
    for at, line in enumerate(other):
        places[line].append(at)
    ends: list[int] = []  # smallest last place in other of a common subsequence of each length
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(page):
        for at in reversed(places.get(line, ())):
            k = bisect_left(ends, at)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(at)
                links.append(link)
            else:
                ends[k], links[k] = at, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def without_template(page: list[str], others: list[list[str]], marked: bool = False) -> list[str]:
    """The page's lines less those shared with the first of the others that has any in common.

    One that shares nearly everything is used only if no other does better.  From
    a marked article only lines go that all the others have, two unlike ones at
    least: some articles may share a sentence.
    """
    found = None
    for other in others:
        shared = shared_lines(page, other)
        if marked and shared:
            enough = any(is_unlike(set(other), set(lines)) for lines in others)
            shared = {i for i in shared if enough and all(page[i] in lines for lines in others)}
        common = sum(len(page[i]) for i in shared)
        if common:
            own = [line for i, line in enumerate(page) if i not in shared]
            if common <= COPY_SHARE * min(sum(map(len, page)), sum(map(len, other))):
                return own
            found = own if found is None else found
    return page if found is None else found


def same_text(own: set[str], other: set[str]) -> bool:
    """Whether the lines in which two pages differ are versions of one text: most of their words are the same."""
    words, others = set(" ".join(own).split()), set(" ".join(other).split())
    return 2 * len(words & others) > len(words | others)


def is_unlike(mine: set[str], theirs: set[str]) -> bool:
    """Whether two pages have different texts, going by the lines in which they differ."""
    own, other = mine - theirs, theirs - mine
    return own == mine or bool(own and other and not same_text(own, other))


def nearest_unlike(pages: list[Page], order: Iterable[int]) -> list[int]:
    """For each page, the last one of its host before it in this order that is not a copy of it; -1 if none.

    Copies share lines, and one has no lines of its own or their own lines are
    versions of one text.  Past a copy the search goes on from the page that
    the copy itself was found unlike.  A page whose lines all lie in two unlike
    pages is no copy of either: it has template lines only.
    """
    found, latest = [-1] * len(pages), -1
    for i in order:
        host, _, lines = pages[i]
        if not lines:
            continue
        at, inside, mine = latest, False, set(lines)
        while at >= 0 and pages[at][0] == host:
            theirs = set(pages[at][2])
            inner = mine <= theirs
            if is_unlike(mine, theirs) or (inside and inner):
                found[i] = at
                break
            at, inside = found[at], inner
        latest = i
    return found


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the lines of every page in place of its html, and whether it marks its article.

    They are packed because they are sent twice.
    """
    for batch in batches:
        read = [page_lines(html.as_py()) for html in batch.column("html")]
        rows = batch.drop_columns(["html"])
        packed = [zlib.compress("\n".join(lines).encode("utf-8", "replace")) for lines, _ in read]
        rows = rows.append_column("lines", pa.array(packed, pa.binary()))
        yield rows.append_column("marked", pa.array([marked for _, marked in read], pa.bool_()))


def _extract(rows: pa.Table) -> pa.Table:
    """Task: text of the pages of one block, which comes with the nearest pages of the blocks around it."""
    rows = rows.sort_by("_pos")
    hosts, paths, packed = (rows.column(name).to_pylist() for name in ("host", "path", "lines"))
    read = [zlib.decompress(lines).decode().split("\n") for lines in packed]
    pages: list[Page] = [(host, path, lines if lines[0] else []) for host, path, lines in zip(hosts, paths, read, strict=True)]
    before = nearest_unlike(pages, range(len(pages)))
    after = nearest_unlike(pages, range(len(pages) - 1, -1, -1))
    marked, own = rows.column("marked").to_pylist(), np.flatnonzero(rows.column("own").to_numpy())
    texts = []
    for i in own:
        _, path, lines = pages[i]
        near = [k for k in (before[i], after[i]) if k >= 0]
        further = {found[k] for found, k in ((before, before[i]), (after, after[i])) if k >= 0} - {-1, *near}
        near += [k for k in sorted(further) if is_unlike(set(lines), set(pages[k][2]))]
        near.sort(key=lambda k: -len(commonprefix([path, pages[k][1]])))
        texts.append("\n\n".join(without_template(lines, [pages[k][2] for k in near], marked[i])))
    return rows.take(pa.array(own)).select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


def url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the page's main text with blocks two line feeds apart.

    A null or empty page gives an empty text.  Pages with a null URL count as
    one host.  Other columns are left out; repeated rows each give a row.

    Pages are numbered by host and path and compared in blocks of consecutive
    numbers, so hosts of any size are divided and the text depends on the pages
    alone, not on how they are stored.
    """
    host = F.lower(url_part(F.col("url"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"))
    path = url_part(F.col("url"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)")
    key = [F.xxhash64("page_id", "url", "html").alias("a"), F.xxhash64(F.lit(1), "page_id", "url", "html").alias("b")]
    numbers = with_positions(pages.select(host.alias("host"), path.alias("path"), *key).distinct(), ["host", "path", "a", "b"])
    read = pages.select("page_id", "url", "html", *key).mapInArrow(
        _read_pages, "page_id bigint, url string, a bigint, b bigint, lines binary, marked boolean"
    )

    def block(shift: int) -> Column:
        return F.floor((F.col("_pos") + shift) / BLOCK_PAGES)

    near = F.explode(F.array_distinct(F.array(block(0), block(-PAGES_AROUND), block(PAGES_AROUND)))).alias("block")
    placed = read.join(numbers.drop("_n"), ["a", "b"]).select("*", near).withColumn("own", F.col("block") == block(0)).drop("a", "b")
    return placed.groupBy("block").applyInArrow(_extract, "page_id bigint, url string, text string")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
