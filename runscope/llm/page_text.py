"""The main text of web pages.

Pages of one site share their menus, notices and footers.  Each page is compared with
the page of its host whose URL path is nearest, and lines that both have in the same
order are taken for the site's.  The page's own markup then has the last word: what
stands in an article stays though a neighbour quotes it too, and what is marked as a
menu, footer or advert goes though its words change from page to page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.ranges import shuffle_partitions
from runscope.llm.text_bytes import limit_batches

#: Pages whose URLs set the borders of the ranges, for each range.
SAMPLED_PER_RANGE = 50

#: Comments; elements whose content is never text to read; tags; tags with a quote left open or cut off; other markup.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|template|noscript|iframe|textarea|select|button|svg|math|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<(/?)([a-z][^\s/>]*+)[^>]*+(?:>|\Z)
    |<[/!?][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)

#: Elements that do not break a line of text.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements and roles for what surrounds an article.
_SURROUNDINGS = set("nav footer aside form menu dialog".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())

#: Words in an element's class or id that mark it as surroundings.
_MARKS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


class Line(NamedTuple):
    text: str
    in_article: bool
    around: bool


def _is_around(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds what surrounds the main text, by its name, role, class or id."""
    if tag in ("html", "body", "main"):
        return False
    if tag in _SURROUNDINGS or tag == "header" and not in_article:
        return True
    for name, value in _ATTRIBUTE.findall(attributes):
        words = set(_WORD.findall(value.lower()))
        if words & (_ROLES if name.lower() == "role" else {"comment", "comments"} if tag == "article" else _MARKS):
            return True
        if "header" in words and not in_article and name.lower() != "role":
            return True
    return False


def page_lines(html: str) -> list[Line]:
    """The lines of text of a page in order: one for each block, with single spaces and decoded character references.

    An end tag closes everything opened since its start tag; one without a start tag is ignored.
    """
    lines: list[Line] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # tag, whether in an article, whether in its surroundings
    at = 0

    def end_line() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            lines.append(Line(text, *(opened[-1][1:] if opened else (False, False))))

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            parts.append(unescape(html[at : found.start()]))
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_line()
        if found[2] or found[5]:
            if any(o[0] == tag for o in opened):
                while opened.pop()[0] != tag:
                    pass
        elif tag not in _VOID:
            in_article, around = opened[-1][1:] if opened else (False, False)
            around = around or _is_around(tag, found[4] or "", in_article)
            if tag not in _INLINE or around:
                if tag in _INLINE:
                    end_line()
                opened.append((tag, in_article or tag in ("article", "main"), around))
    parts.append(unescape(html[at:]))
    end_line()
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Of lines that stand several times, the first can only meet the first, the
    second the second, and so on, which keeps the cost near that of a sort.
    """
    places: dict[str, list[int]] = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    seen: dict[str, int] = defaultdict(int)
    tails: list[int] = []  # smallest end in ``other`` of a common subsequence of each length
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(own):
        k = seen[line]
        seen[line] += 1
        if k < len(places.get(line, ())):
            j = places[line][k]
            length = bisect_left(tails, j)
            tails[length : length + 1] = [j]
            last[length : length + 1] = [i]
            before[i] = last[length - 1] if length else -1
    shared, i = set(), last[-1] if last else -1
    while i >= 0:
        shared.add(i)
        i = before[i]
    return shared


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """A page's lines without those that it shares with its neighbour, as far as its markup allows, joined by a space."""
    shared = shared_lines([x.text for x in lines], [x.text for x in neighbour])
    inside = [x for x in lines if x.in_article and not x.around]
    if not inside:
        outside = [(i, x) for i, x in enumerate(lines) if not x.around]
        inside = [x for i, x in outside if i not in shared] or [x for _, x in outside]
    return " ".join(x.text for x in inside)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^\s*([A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.lower(host), F.substring(rest, F.char_length(host) + 1, F.char_length(rest))


def _in_url_order(pages: DataFrame) -> DataFrame:
    """Deal pages into ranges of ``place`` and sort each; add copies of the pages just outside each range as guards."""
    ranges = shuffle_partitions(pages)
    sample = pages.select("place").orderBy(F.xxhash64("place")).limit(SAMPLED_PER_RANGE * ranges).toArrow()
    borders = sorted(set(sorted(sample["place"].to_pylist())[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]))
    steps = F.lit([1 << i for i in reversed(range(len(borders).bit_length()))] or [0])
    points = F.lit(borders or [""])
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when((step > 0) & (F.get(points, at + step - 1) <= F.col("place")), at + step).otherwise(at))
    placed = pages.withColumn("part", part)
    ends = placed.groupBy("part").agg(F.min("place").alias("first"), F.max("place").alias("last")).collect()  # one row for each range
    ends.sort(key=lambda r: r["part"])
    guards = [(b["first"], a["part"]) for a, b in zip(ends, ends[1:])] + [(a["last"], b["part"]) for a, b in zip(ends, ends[1:])]
    copies = pages.sparkSession.createDataFrame(guards, "place string, part int")
    beside = pages.join(F.broadcast(copies), "place").withColumn("guard", F.lit(True))
    both = placed.withColumn("guard", F.lit(False)).unionByName(beside)
    return both.repartition(ranges, "part").sortWithinPartitions("part", "place")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col, url_col, text``.

    Lines are blocks of text with single spaces, in page order.  An article's (or
    main element's) lines are the text.  On a page without one, it is the lines
    that the page does not share with the page of its host whose URL path has the
    longest common start with its own.  Menus, headers, footers, sidebars,
    notices, adverts, forms and reader comments go wherever they are marked as
    such.  A null or empty page has an empty text, and a page without a URL no
    neighbour.  A copy of its neighbour keeps the lines they share.

    Pages are dealt out in order of their URLs, so one large host spreads over
    many tasks and a task holds three pages at a time.
    """
    limit_batches(pages.sparkSession)
    host, path = _host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"), path.alias("path"))
    place = F.concat_ws("\x01", "host", "path", F.lpad(F.col("id").cast("string"), 20, "0"))
    ordered = _in_url_order(rows.withColumn("place", place))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []

        def finish(before, page, after) -> None:
            if page is None or page["guard"]:
                return
            near = [p for p in (before, after) if p and page["host"] and (p["part"], p["host"]) == (page["part"], page["host"])]
            nearest = max(near, key=lambda p: len(commonprefix([p["path"], page["path"]])), default=None)
            done.append((page["id"], page["url"], main_text(page["lines"], nearest["lines"] if nearest else [])))

        def result() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 3
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], ["id", "url", "text"])

        fields: list[pa.Field] = []
        before = page = None
        for batch in batches:
            fields = [batch.schema.field("id"), batch.schema.field("url"), pa.field("text", pa.string())]
            for row in range(len(batch)):
                after = {c: batch.column(c)[row].as_py() for c in ("id", "url", "host", "path", "part", "guard")}
                after["lines"] = page_lines(batch.column("html")[row].as_py())
                finish(before, page, after)
                before, page = page, after
            yield result()
        finish(before, page, None)
        if done:
            yield result()

    kind = pages.schema[id_col].dataType.simpleString()
    found = ordered.select("id", "url", "html", "host", "path", "part", "guard").mapInArrow(extract, f"id {kind}, url string, text string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
