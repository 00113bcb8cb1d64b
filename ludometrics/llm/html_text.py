"""Main text of web pages: element roles, then differencing against the page with the nearest URL."""

from __future__ import annotations

import html
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from ..operators.ranking import global_row_number
from ..session import checkpoint_root, frees_shuffles

# Elements whose content is text for the browser, never for the reader.
RAW = frozenset("script style noscript iframe textarea title".split())
OPENING = re.compile(r"<(?:(?P<comment>!--)|(?P<other>[!?]|/[^a-z])|(?P<close>/?)(?P<tag>[a-z][^\s/>]*))", re.IGNORECASE)
# Quotes count only after "=".  No part can match in two ways, so a tag without an end is read once.
REST_OF_TAG = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>""")
ATTRIBUTE = re.compile(r"""(?:\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))|(\bhidden\b)""", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav aside footer form menu dialog button search template svg math object select".split())
# Elements that may stay open end where one of these begins, but only inside the innermost element of the last group.
CELLS = ("table", "td", "th", "caption")
LISTS = ("ul", "ol", "menu")
ENDED_BY = {
    "li": (("li",), LISTS + CELLS),
    "dt": (("dt", "dd"), ("dl", *CELLS)),
    "dd": (("dt", "dd"), ("dl", *CELLS)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr", "td", "th", "caption"), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tr", "td", "th", "caption", "tbody", "thead", "tfoot"), ("table",))),
}
TABLE_PARTS = frozenset("table caption tbody thead tfoot tr td th".split())
ROLES = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar aside footer comment comments respond disqus reply replies cookie cookies consent "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup share sharing social related "
    "recommended complementary contentinfo search form pagination pager".split()
)
SPACE = re.compile(r"\s+")


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds menus, adverts, notices, comments and the like."""
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    for value, hidden in ATTRIBUTE.findall(attributes):
        words = re.split(r"[\s_\-\"']+", value.lower())
        if hidden or not ROLES.isdisjoint(words) or (not in_article and "header" in words):
            return True
    return False


class _OpenElements:
    """The elements that are open at a place of a page, with the places of each kind."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.furniture: int | None = None  # place of the outermost unwanted element

    def last(self, tags: tuple[str, ...]) -> int:
        return max(self.places[tag][-1] if self.places.get(tag) else -1 for tag in tags)

    def close_from(self, place: int) -> None:
        while len(self.tags) > place:
            self.places[self.tags.pop()].pop()
        if self.furniture is not None and self.furniture >= place:
            self.furniture = None

    def open(self, tag: str, unwanted: bool) -> None:
        if unwanted and self.furniture is None:
            self.furniture = len(self.tags)
        self.places.setdefault(tag, []).append(len(self.tags))
        self.tags.append(tag)

    def begin(self, tag: str) -> None:
        """Close what the start of ``tag`` ends: an open paragraph, and list items or cells beside it."""
        if tag in BLOCKS and self.last(("p",)) > self.last(CELLS):
            self.close_from(self.last(("p",)))
        ended, inside = ENDED_BY.get(tag, ((), ()))
        while ended and self.last(ended) > self.last(inside):
            self.close_from(self.last(ended))

    def end(self, tag: str) -> None:
        """Close ``tag`` and all that it still holds; an end tag inside a table cell closes nothing around it."""
        place = self.last((tag,))
        if place >= 0 and (tag in TABLE_PARTS or place > self.last(CELLS)):
            self.close_from(place)


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """Text blocks of a page in order, and which of them lie in its article.

    Furniture is left out.  Character references are decoded and white space
    inside a block becomes one space.  An element without end tag ends where
    HTML ends it, at the latest with the element around it.  Time grows in
    proportion to the page, however broken its markup is.
    """
    lines: list[str] = []
    own: list[bool] = []
    text: list[str] = []
    elements = _OpenElements()
    quoted = True

    def in_article() -> bool:
        return elements.last(("article", "main")) >= 0

    def end_block() -> None:
        line = SPACE.sub(" ", "".join(text)).strip()
        text.clear()
        if line:
            lines.append(line)
            own.append(in_article())

    at, last_end = 0, page.rfind(">")
    while at < len(page):
        found = OPENING.search(page, at, last_end + 1)
        until = found.start() if found else page.find("<!--", at)
        if elements.furniture is None:
            text.append(html.unescape(page[at:until] if until >= 0 else page[at:]))
        if not found:
            break
        if found["comment"]:
            end = page.find("-->", found.start() + 2)
            at = end + 3 if end >= 0 else len(page)
            continue
        rest = REST_OF_TAG.match(page, found.end()) if quoted and found["tag"] else None
        if found["tag"] and not rest:
            quoted = False  # a quote is left open, so quotes mean nothing from here on
        end = rest.end() if rest else page.find(">", found.start()) + 1
        at = end
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in RAW and not found["close"]:
            closing = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at, last_end + 1)
            at = page.find(">", closing.end()) + 1 if closing else len(page)
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th") and elements.furniture is None:
            text.append(" ")
        if found["close"]:
            elements.end(tag)
        elif tag not in VOID:
            elements.begin(tag)
            unwanted = elements.furniture is None and _is_furniture(tag, page[found.end() : end - 1], in_article())
            # Phrases matter only where they, or one around them, are unwanted.
            if unwanted or tag in BLOCKS or tag in TABLE_PARTS or elements.places.get(tag):
                elements.open(tag, unwanted)
        else:
            elements.begin(tag)
    end_block()
    return lines, own


def shared_lines(lines: list, other: list) -> set[int]:
    """Positions of ``lines`` in the longest common subsequence with ``other``.

    The n-th occurrence of a line can only match its n-th occurrence in the
    other page, so the work does not grow with the square of repeated lines.
    """

    def numbered(page: list) -> list[tuple]:
        count: dict = {}
        return [(line, count.update({line: count.get(line, 0) + 1}) or count[line]) for line in page]

    place = {line: i for i, line in enumerate(numbered(other))}
    pairs = [(i, place[line]) for i, line in enumerate(numbered(lines)) if line in place]
    tops: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        back.append(last[at - 1] if at else -1)
        tops[at : at + 1] = [j]
        last[at : at + 1] = [k]
    chain, k = set(), last[-1] if last else -1
    while k >= 0:
        chain.add(pairs[k][0])
        k = back[k]
    return chain


@F.arrow_udf(ArrayType(BooleanType()))
def _shared(pages: pa.Array, others: pa.Array) -> pa.Array:
    """Which lines of each page its neighbour has too."""
    out = []
    for lines, other in zip(pages, others, strict=True):
        own = lines.as_py()
        common = shared_lines(own, other.as_py())
        out.append([i in common for i in range(len(own))])
    return pa.array(out, pa.list_(pa.bool_()))


@frees_shuffles
def without_shared_lines(pages: DataFrame) -> DataFrame:
    """Difference ``page_id, url, host, path, lines`` against the nearest page of the host: ``page_id, url, text``.

    Each line has its ``text`` and whether it lies in the page's ``article``;
    such lines stay although the neighbour has them.  Pages of a host with
    equal texts count as one, at the first of their paths, so copies lose the
    same lines and are never their own neighbour.  The neighbour is the page
    before in path order, or the one after for the first page of a host.
    Only hashes of lines are sorted, compared and kept for it; the lines
    themselves are read from ``pages`` again for the result.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.withColumn("version", F.sha2(F.to_json("lines.text"), 256))
    versions = pages.where("host is not null").groupBy("host", "version")
    versions = versions.agg(F.min("path").alias("path"), F.any_value(F.transform("lines", lambda x: F.xxhash64(x["text"]))).alias("keys"))
    numbered = global_row_number(versions, [F.col("host"), F.col("path"), F.col("version")], "place").select("host", "version", "keys", "place")
    near = numbered.select("host", "place", F.col("keys").alias("near"))
    before = near.withColumn("place", F.col("place") + 1).withColumnRenamed("near", "before")
    after = near.withColumn("place", F.col("place") - 1).withColumnRenamed("near", "after")
    compared = numbered.join(before, ["host", "place"], "left").join(after, ["host", "place"], "left")
    compared = compared.withColumn("near", F.coalesce("before", "after")).where("near is not null")
    compared = compared.select("host", "version", _shared("keys", "near").alias("shared")).checkpoint()

    unshared = F.filter("lines", lambda x, i: x["article"] | ~F.get("shared", i))
    article = F.filter("lines", lambda x: x["article"])
    alone = F.when(F.size(article) > 0, article).otherwise(F.col("lines"))
    kept = F.when(F.col("shared").isNotNull(), unshared).otherwise(alone)
    text = F.array_join(F.transform(kept, lambda x: x["text"]), "\n\n")
    return pages.join(compared, ["host", "version"], "left").select("page_id", "url", text.alias("text"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: ``page_id, url, text``, blocks joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles are recognised by element and class names.  Then every
    page is compared with the nearest other page of its host, by URL path:
    the lines of both are aligned, and those of their longest common
    subsequence go.  What a page marks as its article stays whole, repeated
    passages included.

    A null page is empty.  A page without URL, or whose host has no other
    page to compare, keeps its article, or without one all lines outside
    furniture.  Repeated rows give repeated results.
    """
    line = StructType.fromDDL("text string, article boolean")

    @F.arrow_udf(ArrayType(line))
    def all_lines(column: pa.Array) -> pa.Array:
        found = ([{"text": x, "article": own} for x, own in zip(*page_lines(page.as_py() or ""), strict=True)] for page in column)
        return pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("article", pa.bool_())])))

    url = F.col(url_col).cast("string")
    address = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*", 0), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//", "")
    return without_shared_lines(
        pages.select(
            F.col(id_col).alias("page_id"),
            url.alias("url"),
            F.lower(F.regexp_extract(address, r"^([^/]*)", 1)).alias("host"),
            F.regexp_extract(address, r"^[^/]*(.*)$", 1).alias("path"),
            all_lines(F.col(html_col).cast("string")).alias("lines"),
        )
    )
