"""The main text of web pages, found by composite text density.

A page becomes a tree of elements.  An element's density is its characters per tag, lowered for
text inside links.  Of all elements, the one whose children's densities sum to the most holds
the article.  It is then widened to the elements around it, up to the body, while what they add
is as dense as the sparsest element on that path.  Menus, page headers and footers, sidebars,
adverts, notices, forms and comments that the page itself marks as such are left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A comment, an element whose content is no markup, or one tag.  Quoted values may hold ">".
_TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)
    |<(?P<raw>script|style|template|noscript|iframe|object|svg|math|textarea|title|select|button|canvas|audio|video)
      \b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\b[^>]*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/][^>]*(?:>|\Z)
    |<[a-z][^>]*\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a block of text; every other one begins and ends a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "td", "th", "rp", "rt", "ruby",
}
_WORD_BREAKS = {"br", "td", "th"}
# A start tag that ends an open element of these kinds, within the nearest of the given borders.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BORDERS = {"article", "aside", "body", "div", "dl", "footer", "header", "main", "nav", "ol", "section", "table", "ul"}
_LEFT_OUT = {"nav", "aside", "footer", "form", "head", "menu", "dialog", "fieldset"}
_LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu", "menubar"}
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|comments?|disqus|replies|respond|sidebar|side-bar|widget\w*|related|recommend\w*|share|sharing|social|breadcrumbs?"
    r"|nav|navbar|navigation|menu|footer|masthead|pagination|skip-link)(?:$|[\s_-])",
    re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_MARKED = {"article", "main"}


class _Page:
    """Elements in page order: parent, tag, last descendant, and whether its text counts.

    ``text`` holds (element, text) in page order; a line feed ends a block.
    """

    def __init__(self) -> None:
        self.parent, self.tag, self.last, self.kept = [-1], ["body"], [0], [True]
        self.text: list[tuple[int, str]] = []


def _is_left_out(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not inside_article):
        return True
    if not attributes or tag in _MARKED | {"html", "body"}:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "role":
            found = value.lower() in _LEFT_OUT_ROLES
        elif name == "hidden":
            found = True
        elif name == "aria-hidden":
            found = value.lower() == "true"
        else:
            found = bool(_LEFT_OUT_NAMES.search(value))
        if found:
            return True
    return False


def _read_page(html: str) -> _Page:
    """The page's element tree.  Missing end tags are implied as browsers do for paragraphs, items and cells."""
    page, open_elements, at = _Page(), [0], 0
    open_tags: Counter[str] = Counter()
    in_article = [False]

    def close(count: int) -> None:
        for _ in range(count):
            i = open_elements.pop()
            page.last[i] = len(page.tag) - 1
            open_tags[page.tag[i]] -= 1

    def close_nearest(kinds: set[str], borders: set[str]) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            tag = page.tag[open_elements[depth]]
            if tag in kinds:
                close(len(open_elements) - depth)
            if tag in kinds or tag in borders:
                return

    def add_text(text: str) -> None:
        if text and page.kept[open_elements[-1]]:
            page.text.append((open_elements[-1], text))

    for token in _TOKEN.finditer(html):
        add_text(unescape(html[at : token.start()]).replace("\n", " "))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        block = "\n" if tag not in _INLINE and tag != "br" else " " if tag in _WORD_BREAKS else ""
        if token["end"]:
            add_text(block)
            if open_tags[tag] > 0:
                close_nearest({tag}, set())
            add_text(block)
            continue
        if tag in _CLOSES:
            close_nearest(_CLOSES[tag], _BORDERS)
        elif block == "\n":
            close_nearest({"p"}, _BORDERS)
        add_text(block)
        if tag in _EMPTY:
            continue
        parent = open_elements[-1]
        inside = in_article[parent] or page.tag[parent] in _MARKED
        in_article.append(inside)
        open_tags[tag] += 1
        page.parent.append(parent)
        page.tag.append(tag)
        page.last.append(0)
        page.kept.append(page.kept[parent] and not _is_left_out(tag, token["attributes"], inside))
        open_elements.append(len(page.tag) - 1)
        add_text(block)
    add_text(unescape(html[at:]).replace("\n", " "))
    close(len(open_elements))
    return page


def density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Composite text density: characters per tag, adjusted for links.

    With C characters and T tags, LC and LT of them in links, and the share of link text in the
    body, it is C/T times the logarithm of (C/LC)(T/LT) to the base
    ln(C*LC/(C-LC) + C*share + e), with 1 for a zero divisor.  On a page without link text
    that base is undefined, and the density is C/T.
    """
    plain = chars / max(tags, 1)
    if not link_share or not chars:
        return plain
    base = log(chars / max(chars - link_chars, 1) * link_chars + link_share * chars + e)
    return plain * log(max(chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1), 1.0)) / log(base)


def _counts(page: _Page) -> list[list[int]]:
    """Characters, tags, characters in links and tags in links of every element's whole content."""
    counts = [[0, 0, 0, 0] for _ in page.tag]
    in_link = [False] * len(counts)
    for i in range(1, len(counts)):
        in_link[i] = page.tag[i] == "a" or in_link[page.parent[i]]
    for i, text in page.text:
        length = sum(map(len, text.split()))
        counts[i][0] += length
        counts[i][2] += length * in_link[i]
    for i in range(len(counts) - 1, 0, -1):
        up = counts[page.parent[i]]
        if page.kept[i]:
            up[1] += 1
            up[3] += in_link[i]
        for k, n in enumerate(counts[i]):
            up[k] += n
    return counts


def _article(page: _Page) -> int:
    """The element that holds the main text."""
    counts = _counts(page)
    share = counts[0][2] / max(counts[0][0], 1)
    densities = [density(*c, share) for c in counts]
    sums = [0.0] * len(densities)
    for i in range(1, len(densities)):
        sums[page.parent[i]] += densities[i]

    # Where a page marks its article, the main text is in there, however short it is.
    marked: list[int] = []
    for tag in ("article", "main"):
        marked = marked or [i for i, t in enumerate(page.tag) if t == tag and page.kept[i] and counts[i][0]]
    inside = [i for m in marked for i in range(m, page.last[m] + 1)] or range(len(sums))
    best = max(inside, key=lambda i: (sums[i], counts[i][0], -i))
    if marked:
        return min(m for m in marked if m <= best <= page.last[m])

    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    threshold = min(densities[i] for i in path)
    for around in path[1:]:
        added = [n - own for n, own in zip(counts[around], counts[best])]
        if added[0] and density(*added, share) < threshold:
            break
        best = around
    return best


def main_text(html: str | None) -> str:
    """The article's blocks, one a line, each with single spaces; empty for a page without text."""
    page = _read_page(html or "")
    if not page.text:
        return ""
    first = _article(page)
    text = "".join(text for i, text in page.text if first <= i <= page.last[first])
    return "\n".join(filter(None, (" ".join(block.split()) for block in text.split("\n"))))


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``output``; a NULL page has an empty one."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(output, extract(html))


def main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))
