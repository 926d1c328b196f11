"""Extract the main text of web pages.

Pages of one site share their frame: menus, notices, footers. Each page is compared with the page whose URL
is nearest on the same host, and lines that both have in the same order are deleted. Where markup settles
the matter it decides first: elements such as ``nav`` or ``aside`` are never text, and text inside an
``article`` or ``main`` element stays even if another page repeats it, as copies of an article do.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

TAG = re.compile(r"""<(?:(/?)([a-zA-Z][\w:-]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|(!--)|[!?/][^>]*>)""")
NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Pages returned at once.
BATCH = 500
#: Elements whose content is not text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object"}
#: Elements that frame a page.
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "header"}
MAIN = {"article", "main"}
#: Elements inside a line of text; all others end the line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that have no end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements of the frame that can also hold a whole page.
WRAPPERS = {"form", "header"}
_NAMED = (r"ads?|advert\w*|sponsor\w*|promo\w*|breadcrumbs?|sidebar|navbar|navigation|comments?|comments-area|comment-list|replies"
          r"|respond|share|sharing|share-buttons|social-(?:share|links)|related-(?:posts|articles)|newsletter|subscribe|signup")
#: Whole class names, ids and roles that mark adverts, comments and the like inside an article.
ARTICLE_FRAME_NAMES = re.compile(_NAMED, re.IGNORECASE)
#: Those that mark the frame elsewhere.
FRAME_NAMES = re.compile(
    _NAMED + r"|banner|cookies?|consent|cookie-(?:banner|notice|consent)|notices?|alert|popup|modal|dialog|menu|main-(?:menu|nav)"
    r"|nav|complementary|footer|site-(?:header|footer|nav|navigation)|contentinfo|masthead|social|related|recommended|login"
    r"|search|search-form", re.IGNORECASE)


def _is_named(attributes: str, names: re.Pattern) -> bool:
    return any(names.fullmatch(word) for a, b, c in NAMES.findall(attributes) for word in (a or b or c).split())


def page_lines(html: str) -> tuple[list[str], bool]:
    """The lines of a page outside its frame; True if they come from an ``article`` or ``main`` element.

    An element whose name marks it as frame may still wrap the page, so an article in it is read. Such an article
    settles the matter only if the page has none elsewhere and less text outside it.
    """
    lines: list[tuple[str, int]] = []
    part: list[str] = []
    # ``level`` is 2 in an article or main element, 1 if that article lies in the frame, else 0.
    main, level, skipped, depth, inner, at = 0, 0, "", 0, 0, 0
    around: tuple[str, int, int] | None = None  # the skipped element around an article that is read

    def end_line() -> None:
        if line := " ".join(unescape("".join(part)).split()):
            lines.append((line, level))
        part.clear()

    while tag := TAG.search(html, at):
        if not skipped:
            part.append(html[at:tag.start()])
        at = tag.end()
        if tag[4]:  # a comment
            at = html.find("-->", at - 2) + 3
            if at == 2:
                at = len(html)
            continue
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipped == "p" and name not in INLINE:  # the next block ends a paragraph
            skipped = ""
        if skipped and name in MAIN and not closing and not main and (name == "main" or skipped not in FRAME - WRAPPERS):
            around, skipped = (skipped, depth, inner), ""
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                if depth == 0:
                    skipped = ""
                    continue
            if name in MAIN:
                inner += -1 if closing else 1
            if inner >= 0 and not (closing and name == "body"):  # an element left open ends with its page or article
                continue
            skipped = ""
        if name in INLINE:
            if name == "br":
                part.append(" ")
            if closing or name in EMPTY or not tag[3]:
                continue
        else:
            end_line()
        named = not closing and name not in HEADINGS and _is_named(tag[3], ARTICLE_FRAME_NAMES if main else FRAME_NAMES)
        if closing:
            main = max(0, main - (name in MAIN))
            if not main:
                level = 0
                if around:
                    (skipped, depth, inner), around = around, None
        elif name in MAIN and not main:
            main, level = 1, 1 if name == "article" and (named or around) else 2
        elif name not in EMPTY | {"html", "body", "main"} and (name in FRAME and not (name == "header" and main) or named):
            skipped, depth, inner = name, 1, 0
        else:
            main += name in MAIN
    if not skipped:
        part.append(html[at:])
    end_line()
    sure, framed, rest = ([line for line, of in lines if of == n] for n in (2, 1, 0))
    if sure or sum(map(len, framed)) > sum(map(len, rest)):
        return sure or framed, True
    return [line for line, _ in lines], False


def without_shared_lines(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without the longest sequence of them that ``other`` has in the same order.

    The n-th occurrence of a line is aligned only with the n-th in the other page, which keeps the work near
    the number of lines even if one line fills both pages.
    """
    def numbered(own: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        out = []
        for line in own:
            seen[line] += 1
            out.append((line, seen[line]))
        return out

    places = {line: at for at, line in enumerate(numbered(other))}
    ends: list[int] = []  # smallest end, in the other page, of a common sequence of each length
    at_end: list[int] = []
    before: dict[int, int | None] = {}
    for at, line in enumerate(numbered(lines)):
        if (place := places.get(line)) is not None:
            n = bisect_left(ends, place)
            before[at] = at_end[n - 1] if n else None
            ends[n:n + 1], at_end[n:n + 1] = [place], [at]
    shared, at = set(), at_end[-1] if at_end else None
    while at is not None:
        shared.add(at)
        at = before[at]
    return [line for at, line in enumerate(lines) if at not in shared]


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: the id, ``url`` and ``text``, its lines in page order.

    Pages are sorted by host, path and query string over the whole cluster, so a host of any size is spread over many
    tasks; a page is compared with the page before or after it, whichever URL begins alike for longer. A page
    at the edge of a task has one such neighbour, and a page alone on its host none.

    Null or empty pages have an empty text. Pages without a URL are compared with nothing. Repeated rows
    are pages of their own, but pages with one URL or with equal lines are not compared with each other, since
    they may be copies. Other columns are ignored.
    """
    url = F.lower(F.regexp_replace(F.coalesce(url_col, F.lit("")), r"^[^:/]*:?//|#.*$", ""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.regexp_extract(url, "^[^/?]*", 0).alias("host"),
                        url.alias("place"), F.col(html_col).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(html.as_py() or "") for html in batch.column(4)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([lines for lines, _ in found], pa.list_(pa.string())),
                 pa.array([settled for _, settled in found], pa.bool_())],
                ["id", "url", "host", "place", "lines", "settled"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, page, done = None, None, []
        for row in chain((row for batch in batches for row in batch.to_pylist()), (None,)):
            if page:
                lines = page["lines"]
                if not page["settled"]:
                    near = [other for other in (before, row) if other and page["host"] and other["host"] == page["host"]
                            and other["place"] != page["place"] and other["lines"] != lines]
                    if near:
                        other = max(near, key=lambda o: _common_start(o["place"], page["place"]))
                        lines = without_shared_lines(lines, other["lines"])
                done.append({"id": page["id"], "url": page["url"], "text": "\n".join(lines)})
            if len(done) == BATCH or row is None:
                yield pa.RecordBatch.from_pylist(done, out)
                done = []
            before, page = page, row

    out = to_arrow_schema(StructType([StructField("id", rows.schema["id"].dataType), StructField("url", StringType()),
                                      StructField("text", StringType())]))
    return (rows.mapInArrow(read, f"id {id_type}, url string, host string, place string, lines array<string>, settled boolean")
            .repartitionByRange("host", "place", "id").sortWithinPartitions("host", "place", "id")
            .mapInArrow(compare, f"id {id_type}, url string, text string").withColumnRenamed("id", id_col))
