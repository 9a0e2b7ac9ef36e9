"""Main text of web pages by line-block distribution.

Markup is stripped to lines of text, the text lengths are summed over a sliding
window of lines, and the text between the points where that sum surges and where
it dives to nothing is kept.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.tables import read_corpus

#: Lines per window.
WINDOW_LINES = 3
#: Characters in a window from which text can be an article.
SURGE_CHARS = 80

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>""",
    re.DOTALL,
)
#: Elements whose content is not markup.
_RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "select", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold no part of an article.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
#: Elements that start and end a line.
_LINE = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *_ASIDE,
}
#: A new element of these closes an open one of the same kind.
_CLOSES_ITSELF = {"li", "dt", "dd", "tr", "td", "th", "option"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Names of page furniture: a whole class, id or role, or its first part.
_FURNITURE = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-?bar|menu|nav\w*|breadcrumbs?|header|footer|masthead"
    r"|comments?|disqus|respond|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|share|sharing"
    r"|social|related|widgets?|complementary|contentinfo|search)(?:[-_]\S*)?(?=\s|$)",
    re.IGNORECASE,
)


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in _ASIDE:
        return tag != "head"
    if tag in {"html", "body", "main", "article"}:
        return False
    return any(_FURNITURE.search("".join(names)) for names in _NAMES.findall(attributes))


def page_lines(page: str) -> list[tuple[str, int]]:
    """The page as lines: text, and its characters outside links.  Page furniture
    leaves empty lines, except inside an article element, which goes on after it."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = 0
    # Open elements: name, and how many of them and those around them are
    # furniture, articles and links.
    stack: list[tuple[str, int, int, int]] = []
    counts = (0, 0, 0)

    def end_line():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    def add(raw: str):
        nonlocal linked
        if raw and not counts[0]:
            text = html.unescape(raw)
            parts.append(text)
            if counts[2]:
                linked += len(text)

    def close(name: str, within: tuple[str, ...] = ()):
        nonlocal counts
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == name:
                was_furniture = counts[0]
                del stack[depth:]
                counts = stack[-1][1:] if stack else (0, 0, 0)
                if was_furniture and not any(counts[:2]):
                    lines.extend([("", 0)] * WINDOW_LINES)
                return
            if stack[depth][0] in within:
                return

    at = 0
    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in _LINE:
            end_line()
        elif tag == "br":
            add(" ")
        if found["end"]:
            close(tag)
        elif tag in _RAW:
            last = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = last.end() if last else len(page)
        elif tag not in _VOID:
            if tag in _LINE:
                close("p", ("table", "article", "div", "section", "li", "td"))
            if tag in _CLOSES_ITSELF:
                close(tag, ("ul", "ol", "dl", "table", "select"))
            furniture, article, link = counts
            counts = (
                furniture + _is_furniture(tag, found["attributes"]), article + (tag in {"article", "main"}), link + (tag == "a")
            )
            stack.append((tag, *counts))
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page: its lines joined by line feeds.

    A run of lines is kept if some window in it reaches ``SURGE_CHARS``, or half of the
    page's fullest window when that is less.  A run ends where a whole window is empty.
    """
    lines = page_lines(page or "")
    windows = [sum(plain for _, plain in lines[i : i + WINDOW_LINES]) for i in range(len(lines))]
    surge = max(1, min(SURGE_CHARS, max(windows, default=0) / 2))
    kept: list[str] = []
    first = 0
    while first < len(lines):
        if not windows[first]:
            first += 1
            continue
        dive = first
        while dive < len(lines) and windows[dive]:
            dive += 1
        if max(windows[first:dive]) >= surge:
            kept += [text for text, _ in lines[first:dive] if text]
        first = dive
    return "\n".join(kept)


def with_main_text(pages: DataFrame, column: str = "main_text") -> DataFrame:
    """Adds the main text of every page.  Null, empty and text-free pages have
    an empty text; equal pages have equal texts."""

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in htmls], pa.string())

    return pages.withColumn(column, extract.asNondeterministic()("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, "text").select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
