"""Main text of web pages, found by a vote of all pages of a host.

A container is scored by all running text in it and below it. Each page names the
deepest container that holds its whole article: headings and lead next to a
section belong to it, so the search never goes below text of its own. Containers
are known by their path of tags and classes without numbers, so pages from one
template agree. The path with most text over all pages of a host wins, and every
page is read again from there. A page of another template, which has little or
nothing at the winning path, uses its own container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitchlab.llm.tables import packed, small, table, unpacked
from pitchlab.session import write_and_reload

#: Comments, elements whose content is not text, tags with their attributes, other markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|textarea|svg|title|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
TEXT_BLOCKS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
#: Elements and class words that mark what is around an article.
AROUND = frozenset("aside button footer form head iframe menu nav dialog".split())
AROUND_WORDS = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|replies|sidebar|sponsor\w*|subscribe|toolbar|widget)(?:$|[_-])")
#: Words that mark surroundings on a box, but not on a paragraph or heading.
BOX_WORDS = re.compile(r"(?:^|[_-])(?:related|share|sharing|social)(?:$|[_-])|^(?:(?:global|page|site|top)[_-])?(?:footer|header)$")
#: Classes that tell what a page has or lacks, not what the element is.
LAYOUT_WORDS = re.compile(r"^(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled)$")
COMMENT_WORDS = re.compile(r"^comments?(?:$|[_-])")


class Element(NamedTuple):
    """An open element: its container path, and whether it lies around the article or in a link."""

    tag: str
    path: str
    around: bool
    linked: bool


def is_around(tag: str, names: list[str], path: str) -> bool:
    """Whether an element with these class words is a menu, advert, comment or the like."""
    names = [x for x in names if not LAYOUT_WORDS.search(x)]
    if tag in ("html", "body"):
        return False
    if tag in ("article", "main"):
        return any(COMMENT_WORDS.search(x) for x in names)
    if tag == "header":
        return not re.search(r"/(?:article|main)(?:[./]|$)", path)
    return (tag in AROUND or any(AROUND_WORDS.search(x) for x in names)
            or tag not in TEXT_BLOCKS and any(BOX_WORDS.search(x) for x in names))


def text_parts(page: str) -> Iterator[tuple[str, str, bool]]:
    """Each piece of text outside menus, adverts and the like: container path, text, whether it is a link.

    The end of a block yields a space. A page header counts as surroundings
    unless it is inside an article.
    """
    open_ = [Element("", "", False, False)]
    at = 0
    for m in MARKUP.finditer(page):
        here = open_[-1]
        if m.start() > at and not here.around:
            yield here.path, html.unescape(page[at:m.start()]), here.linked
        at = m.end()
        tag = (m[3] or "").lower()
        if tag and tag not in INLINE and not here.around:
            yield here.path, " ", False
        if not tag or tag in VOID:
            continue
        if m[2]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                del open_[depth:]
                if tag not in INLINE and not open_[-1].around:
                    yield open_[-1].path, " ", False
            continue
        if tag == "p" and here.tag == "p":
            open_.pop()
        _, path, around, linked = open_[-1]
        names = " ".join(x.strip("\"'") for x in ATTRIBUTE.findall(m[4] or "")).lower().split()
        around = around or is_around(tag, names, path)
        if tag in CONTAINERS:
            path += "/" + ".".join([tag, *sorted(re.sub(r"[\d/]+", "", " ".join(names)).split())])
        if not (m[4] or "").endswith("/") or tag not in INLINE:
            open_.append(Element(tag, path, around, linked or tag == "a"))
    if at < len(page) and not open_[-1].around:
        yield open_[-1].path, html.unescape(page[at:]), open_[-1].linked


def article_path(parts: list[tuple[str, str, bool]]) -> tuple[str, int]:
    """The deepest container that holds a page's whole article, and its characters of running text.

    The search starts at the page and enters a container while nothing but links
    stands beside it and it holds nearly all text; half is enough for an element
    that says it is the article or main part. It ends at an article.
    """
    own: dict[str, int] = defaultdict(int)
    below: dict[str, int] = defaultdict(int)
    inner: dict[str, set[str]] = defaultdict(set)
    for path, text, linked in parts:
        own[path] += 0 if linked else len(text.strip())
    for path, n in own.items():
        below[path] += n
        while path:
            outer = path.rpartition("/")[0]
            inner[outer].add(path)
            below[outer] += n
            path = outer
    at = ""
    while not own[at] and inner[at] and not at.rpartition("/")[2].startswith("article"):
        best = max(inner[at], key=lambda p: (below[p], p))
        named = best.rpartition("/")[2].startswith(("article", "main"))
        if below[best] < (0.5 if named else 0.9) * below[at]:
            break
        at = best
    return at, below[at]


def main_text(page: str, path: str | None) -> str:
    """Text of all containers at ``path`` or below, or of the page's own article if that holds twice as much."""
    parts = list(text_parts(page))

    def inside(top: str) -> list[tuple[str, str, bool]]:
        return [x for x in parts if x[0] == top or x[0].startswith(top + "/")]

    own, size = article_path(parts)
    found = inside(path) if path is not None else []
    if 2 * sum(len(t.strip()) for _, t, linked in found if not linked) < size or not found:
        found = inside(own)
    return " ".join("".join(t for _, t, _ in found).split())


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The article paths of a batch's pages with their text, summed per host and path."""
    for pages in batches:
        total: dict[tuple[str, str], int] = defaultdict(int)
        for host, page in zip(pages["host"], pages["html"]):
            path, score = article_path(list(text_parts(page or "")))
            if score:
                total[host, path] += score
        yield pd.DataFrame([(h, p, n) for (h, p), n in total.items()], columns=["host", "path", "score"])


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text of each page; a column of that name is replaced.

    White space within a block becomes one space, blocks are joined by one.
    Null or empty pages, and pages without text, give an empty text. Pages
    without a host in their url form one host.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("row.url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = packed(pages).withColumn("host", host)
    votes = rows.select("host", F.col("row.html").alias("html")).mapInPandas(_votes, "host string, path string, score bigint")
    winners = write_and_reload(
        votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
        .groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")),
        spark, "winning-paths",
    )

    @F.pandas_udf(StringType())
    def extract(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(x or "", p) for x, p in zip(page, path)], dtype=object)

    found = rows.join(small(winners, winners.count(), 300), "host", "left").withColumn("text", extract("row.html", "path"))
    return found.select(*unpacked(found, pages.columns, ["text"]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = with_main_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
