"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element.  Lines of menus,
notices, adverts and the like weigh nothing, the others as much as their text
outside links.  A page that names its article with an element keeps all of it,
whatever the classes around it say.  On other pages the text lengths are summed
over a sliding window of lines: a stretch of the article begins where the sum
surges and ends where it dives; an article may have several stretches.
Class names are a hint only: a page that they would empty is read without them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Lines in a sliding window: a stretch of text ends where a whole window has no weight.
WINDOW = 6
# A stretch belongs to the article when its fullest window has this share of the page's fullest one.
SURGE = 0.2
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|title|noscript|template|iframe|svg|textarea|select|math|object)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>[^<>\"'=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|[\"'=])*+)>|<[!?/][^>]*>", re.I | re.S)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_OPTIONAL_END = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody"}
_NEVER = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert|menu|form)\b", re.I)
_VALUES = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"']+)")
_HIDDEN = re.compile(r"aria-hidden\s*=\s*[\"']?true|display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo(?:tion)?|banner|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|side-bar|footer|masthead|site-header|page-header|topbar|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"overlay|newsletter|subscribe|subscription|signup|login|comments?|commentlist|disqus|replies|respond|related|recommended|"
    r"share|sharing|social|widget|pagination|pager|toolbar|search|copyright|legal|disclaimer|tags|skip-link)(?:$|[\s_-]|\d)", re.I)
# Names of layouts, such as "no-sidebar", which say nothing about the element itself.
_LAYOUT = re.compile(r"\b(?:no|has|with|without)[-_][\w-]+", re.I)
# What makes an article element no article of its own.
_ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|sponsor(?:ed)?|promo|comments?|replies|related|recommended|teaser)(?:$|[\s_-]|\d)", re.I)
_MAIN = re.compile(r"\brole\s*=\s*[\"']?main\b|\bitemprop\s*=\s*[\"']?articleBody\b", re.I)


class _Line:
    """Text of one block: its pieces, characters inside links, and where it stands."""

    __slots__ = ("pieces", "linked", "clutter", "article")

    def __init__(self, clutter: bool, article: int):
        self.pieces, self.linked, self.clutter, self.article = [], 0, clutter, article

    def text(self) -> str:
        return " ".join(unescape("".join(self.pieces)).split())


def _is_clutter(name: str, attributes: str, article: bool, inside: bool, hints: bool) -> bool:
    """Whether an element holds something other than the article; ``article``: it claims to be one, ``inside``: it is in one."""
    if (name in _NEVER or (name == "header" and not inside) or _ROLES.search(attributes) or _HIDDEN.search(attributes)
            or re.search(r"\bhidden\b", _VALUES.sub(" ", attributes), re.I)):
        return True
    if not hints or name in ("html", "body"):
        return False
    names = _LAYOUT.sub(" ", " ".join(x for found in _NAMES.findall(attributes) for x in found if x))
    return bool((_ASIDE if article else _CLUTTER).search(names))


def _lines(html: str, hints: bool) -> tuple[list[_Line], set[int]]:
    """The page's blocks in order, and the articles that stand inside clutter.

    ``article`` numbers the outermost article or main element around a block,
    0 outside; ``hints``: class names and ids tell clutter.
    """
    stack: list[tuple[str, bool, int]] = []  # open elements: name, clutter, article
    opened: Counter[str] = Counter()
    clutter, article, articles, link, doubtful = False, 0, 0, False, set()
    lines, at = [_Line(False, 0)], 0

    def text(piece: str) -> None:
        lines[-1].pieces.append(piece)
        if link:
            lines[-1].linked += len(piece.strip())

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        closing, attributes = m[2] == "/", m[4] or ""
        if name == "a":
            link = not closing
        if name in ("br", "hr", "img"):
            text(" ")
            continue
        if name in _VOID:
            continue
        if closing:
            if opened[name]:
                first = next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name)
                if not (name in _INLINE and any(x[0] not in _INLINE for x in stack[first + 1:])):
                    opened.subtract(x[0] for x in stack[first:])
                    del stack[first:]
        else:
            if name in _OPTIONAL_END and stack and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1
            around, inside = stack[-1][1:] if stack else (False, 0)
            main = name in ("article", "main") or bool(_MAIN.search(attributes))
            own = _is_clutter(name, attributes, main, inside > 0, hints)
            if main and not inside:
                articles += 1
                inside = articles
                if around:
                    doubtful.add(inside)
                around = False
            stack.append((name, around or own, inside))
            opened[name] += 1
        clutter, article = stack[-1][1:] if stack else (False, 0)
        if name not in _INLINE or clutter != lines[-1].clutter:
            lines.append(_Line(clutter, article))
    text(html[at:] if not html[at:].startswith("<") else "")
    return lines, doubtful


def _stretches(weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first line, last line + 1) between each surge and dive of the windows' sums."""
    heavy = np.flatnonzero(weights)
    if len(heavy):
        sums = np.convolve(weights, np.ones(WINDOW, np.int64))  # place k: the lines up to k
        dives = np.flatnonzero(np.diff(heavy) > WINDOW)
        for surge, dive in zip(heavy[np.r_[0, dives + 1]], heavy[np.r_[dives, len(heavy) - 1]] + 1):
            if sums[surge:dive].max() >= SURGE * sums.max():
                yield surge, dive


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by one space."""
    return _article(html, True) or _article(html, False)


def _article(html: str, hints: bool) -> str:
    found, doubtful = _lines(html, hints)
    lines = [(line, text) for line in found if (text := line.text())]
    weights = np.array([0 if line.clutter or 2 * line.linked > len(text) else len(text) for line, text in lines], np.int64)
    owners = np.array([line.article for line, _ in lines], np.int64)
    sure = (owners > 0) & ~np.isin(owners, list(doubtful))
    if not weights[sure].sum():  # an article inside clutter counts when it outweighs the text around it
        sure = (owners > 0) & (weights[owners > 0].sum() > weights[owners == 0].sum())
    if weights[sure].sum():  # the page names its articles: the one with most text counts, whole
        chosen = np.bincount(owners[sure], weights[sure]).argmax()
        return " ".join(text for line, text in lines if line.article == chosen and not line.clutter)
    return " ".join(text for surge, dive in _stretches(np.where(owners > 0, 0, weights))
                    for line, text in lines[surge:dive] if not line.clutter and not line.article)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (the article, empty if there is none) and n_chars (its code points).

    A NULL html counts as empty.  Repeated rows give equal results; other
    columns are ignored.  Nothing is shuffled.
    """
    pages = pages.select("page_id", "url", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
