"""Main text of web pages, by differencing pages with their nearest neighbours.

Pages of a host share a template. Sorted by URL path, each page is paired with
the neighbour whose path has more in common with its own; the text lines of the
two are aligned by longest common subsequence, and shared lines are deleted as
template text. What the markup itself tells is used first: text in menus,
footers, forms, adverts or comments goes. If an article element shares more text
than the comparison leaves of the page, the two pages are copies of each other
rather than of a template, and the article stays.

Two articles may also share a headline or a sentence by chance. So a shared line
in an article goes only if its place there (the elements around it, with their
classes) holds shared text on most pages of the host that have this place.

A line is the text of one block element: character references decoded, white
space turned into single spaces. Null and empty pages have an empty text. Pages
with a null URL form a host of their own. Repeated pages are paired like others.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.session import join_small

# Comments, raw-text elements, tags and texts. An element left open runs to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASSES = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that keep running text in one block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside form header menu dialog button select head figcaption".split())
PAGE = frozenset(("html", "body"))
# Names in class, id or role that mark text beside the article.
ASIDE_WORDS = frozenset(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo "
    "related reply replies search share sharing sidebar social sponsor sponsored subscribe widget".split())


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds text beside the article. A header inside the
    article holds its headline; the page and its articles are never beside it."""
    if tag in PAGE or tag in ARTICLE:
        return False
    if tag in ASIDE:
        return not (tag in ("header", "figcaption") and in_article)
    hints = " ".join("".join(m) for m in HINTS.findall(attributes)) if attributes else ""
    return not ASIDE_WORDS.isdisjoint(hints.lower().split())

# A place is template if it holds shared text on this share of the pages that have it.
TEMPLATE_SHARE = 0.9


def element(tag: str, attributes: str) -> str:
    """An element by its tag and classes."""
    classes = CLASSES.search(attributes) if attributes else None
    return ".".join([tag, *"".join(classes.groups("")).lower().split()]) if classes else tag


def text_lines(html: str) -> tuple[list[str], list[str]]:
    """The lines of a page without those the markup rules out, and the place of
    each in its article: the elements around it, empty outside articles.

    An element around the main element is not ruled out, nor one around an
    article if all articles lie in such elements. Other articles in them are
    comments or teasers.
    """
    lines: list[str] = []
    places: list[str] = []
    asides: list[frozenset[int]] = []
    parts: list[str] = []
    # Open elements: tag, numbers of the elements around that are ruled out, place in an article.
    stack = [("", frozenset(), "")]
    number = 0
    wrappers: set[int] = set()  # ruled out, but around the main element
    around: list[frozenset[int]] = []  # the same for each article

    def end_line() -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(line)
            places.append(stack[-1][2])
            asides.append(stack[-1][1])

    for m in TOKEN.finditer(html):
        tag = (m["tag"] or "").lower()
        if m["text"]:
            parts.append(m["text"])
        elif tag in INLINE:
            if tag == "br":
                parts.append(" ")
        elif tag:
            end_line()
            if stack[-1][0] == "p" and tag not in VOID:
                stack.pop()  # the next block ends a paragraph
            if m["end"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in VOID:
                _, out, place = stack[-1]
                if tag == "main":
                    wrappers |= out
                elif tag == "article":
                    around.append(out)
                if is_aside(tag, m["attributes"], bool(place)):
                    number += 1
                    out = out | {number}
                if place or tag in ARTICLE:
                    place = f"{place}/{element(tag, m['attributes'])}"
                stack.append((tag, out, place))
    end_line()
    if around and all(out - wrappers for out in around) and not any(
            place and out <= wrappers for place, out in zip(places, asides)):
        wrappers.update(*around)
    kept = [k for k, out in enumerate(asides) if out <= wrappers]
    return [lines[k] for k in kept], [places[k] for k in kept]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Indices in ``a`` of a longest common subsequence of two lists of lines.

    Common ends are matched first. In between, the subsequence is the longest
    rising run among the places at which lines of ``a`` occur in ``b``.
    """
    low, high_a, high_b = 0, len(a), len(b)
    while low < min(high_a, high_b) and a[low] == b[low]:
        low += 1
    while min(high_a, high_b) > low and a[high_a - 1] == b[high_b - 1]:
        high_a, high_b = high_a - 1, high_b - 1
    places = defaultdict(list)
    for k in range(high_b - 1, low - 1, -1):
        places[b[k]].append(k)
    ends: list[int] = []
    links: list[tuple | None] = []
    for i in range(low, high_a):
        for k in places.get(a[i], ()):
            at = bisect_left(ends, k)
            link = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(k)
                links.append(link)
            else:
                ends[at], links[at] = k, link
    found = set(range(low)) | set(range(high_a, len(a)))
    link = links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def nearest(page, before, after):
    """The neighbour on the same host whose path has more in common with the page's."""
    same = [x for x in (before, after) if x is not None and x.host == page.host]
    return max(same, key=lambda x: len(commonprefix([x.path, page.path])), default=None)


def paired(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Every page with its nearest neighbour, if any, from pages that come sorted
    by host and path. Three pages are held at a time; the first and last page of
    a task have one neighbour."""
    before = page = None
    for batch in batches:
        out = []
        for after in batch.itertuples(index=False):
            after = after._replace(lines=list(after.lines))
            if page is not None:
                out.append((page, nearest(page, before, after)))
            before, page = page, after
        yield out
    if page is not None:
        yield [(page, nearest(page, before, None))]


def compare(page, other, sizes, inside) -> tuple[set[int], bool]:
    """The page's lines that the other page shares, and whether the two are copies."""
    shared = shared_lines(page.lines, other.lines) if other is not None else set()
    left = sum(size for k, size in enumerate(sizes) if k not in shared)
    return shared, sum(sizes[k] for k in shared if inside[k]) > left


def count_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each host and place in articles: pages that have the place, and pages
    on which it holds text shared with a page that is no copy."""
    for pairs in paired(batches):
        counts: Counter = Counter()
        for page, other in pairs:
            shared, copied = compare(page, other, page.sizes, [p != "" for p in page.places])
            counts.update((page.host, p, False) for p in set(page.places) if p)
            if not copied:
                counts.update((page.host, p, True) for p in {page.places[k] for k in shared} if p)
        yield pd.DataFrame([(host, place, n, counts[host, place, True])
                            for (host, place, shared), n in counts.items() if not shared],
                           columns=["host", "place", "pages", "shared"])


def main_text(page, other) -> str:
    """The page's lines without those shared with the other page, as blocks. Of
    copies, the article stays whole; of others, all but its template places."""
    shared, copied = compare(page, other, [len(line) for line in page.lines], page.inside)
    return "\n\n".join(line for k, line in enumerate(page.lines) if k not in shared
                       or page.inside[k] and (copied or not page.template[k]))


def difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The main text of every page."""
    for pairs in paired(batches):
        yield pd.DataFrame([(page.page_id, page.url, main_text(page, other)) for page, other in pairs],
                           columns=["page_id", "url", "text"])


def parse(htmls: pd.Series) -> pd.DataFrame:
    """Columns lines and places for each page."""
    return pd.DataFrame([text_lines(h) if h else ([], []) for h in htmls], columns=["lines", "places"])


def template_places(parsed: DataFrame) -> DataFrame:
    """For each host that has any, the places in its articles that hold template
    text. Only hashes and lengths of the lines are moved."""
    slim = parsed.select("host", "path", "page_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"),
                         F.transform("lines", F.length).alias("sizes"), "places")
    counts = by_url(slim).mapInPandas(count_places, "host string, place string, pages long, shared long")
    return (counts.groupBy("host", "place").agg(F.sum("pages").alias("pages"), F.sum("shared").alias("shared"))
            .where(F.col("shared") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("place").alias("templates")))


def by_url(pages: DataFrame) -> DataFrame:
    """Pages in ranges of host and path, so that a large host spreads over many tasks."""
    order = ["host", "path", "page_id"]
    return pages.repartitionByRange(*order).sortWithinPartitions(*order)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url, html)."""
    def part(k: int) -> Column:
        return F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z]+://)?([^/?#]*)([^?#]*)", k)

    parsed = F.pandas_udf(parse, "lines array<string>, places array<string>")(F.col("html").cast("string"))
    lines = (pages.select("page_id", "url", F.lower(part(1)).alias("host"), part(2).alias("path"),
                          parsed.alias("parsed"))
             .select("page_id", "url", "host", "path", "parsed.lines", "parsed.places"))
    marked = join_small(lines, template_places(lines), on="host", how="left").select(
        "page_id", "url", "host", "path", "lines", F.transform("places", lambda p: p != "").alias("inside"),
        F.transform("places", lambda p: F.coalesce(F.array_contains("templates", p), F.lit(False))).alias("template"))
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return by_url(marked).mapInPandas(
        difference, f"page_id {types['page_id']}, url {types['url']}, text string")
