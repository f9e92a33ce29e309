"""Main text of web pages by their line-block distribution.

The markup is stripped to lines, one per block element. Over a sliding window of lines the
lengths of text are summed: the sums surge where an article begins and dive to nothing where
it ends, and the lines between these points are kept. Links count nothing, so menus stay low.
Elements that say themselves that they are no article (menus, adverts, forms, reader comments
and so on) leave a gap as wide as the window. Where a page marks its article, its lines alone
count, each of them enough for a surge, so that articles of a few words stay whole.

Every step passes over a page once, also over broken markup.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.batches import per_slice

#: Lines that are summed, and the characters in them that make a surge.
WINDOW, SURGE = 3, 80

#: Elements that start and end a line.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
    optgroup option p pre section summary table tbody td tfoot th thead tr ul""".split()
)

#: Elements that never belong to an article.
NO_ARTICLE = frozenset(
    """aside button datalist dialog footer form head iframe menu nav noscript object select svg
    template""".split()
)

#: Words in a class, id or role that say the same of any element.
NO_ARTICLE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies discussion disqus footer menu
    menubar modal nav navbar navigation newsletter notice notices notification popup promo promoted
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget widgets""".split()
)

#: Elements and names of a page's head line, which is an article's title when inside one.
HEADERS = frozenset({"header", "masthead", "topbar"})

#: Names of reader comments, which may be articles of their own.
COMMENTS = frozenset({"comment", "comments", "replies", "reply"})

#: Elements whose end tag may be left out; the next block ends them.
END_OPTIONAL = frozenset("dd dt li option p td th tr".split())

#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TAG = re.compile(
    r"<!--(?:>|->|.*?--!?>|.*)"
    r"|<(script|style|textarea|title|xmp)(?=[\s/>])[^>]*>(?:.*?</\1(?=[\s/>])[^>]*>|.*)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    values = (a or b or c for a, b, c in _NAMES.findall(attributes))
    return {word.lower() for value in values for word in _WORD.findall(value)}


class _Page:
    """Tags of a page in order, with the text before each and the tag that closes it."""

    def __init__(self, html: str) -> None:
        html += ">"  # so that every tag ends somewhere
        self.texts: list[str] = []
        self.tags: list[tuple[bool, str, str]] = []  # closes, name, attributes
        at = 0
        for tag in _TAG.finditer(html):
            if tag[3]:
                self.texts.append(html[at : tag.start()])
                self.tags.append((bool(tag[2]), tag[3].lower(), tag[4]))
            elif at < tag.start():  # comments and scripts part no words
                self.texts.append(html[at : tag.start()])
                self.tags.append((False, "", ""))
            at = tag.end()
        self.texts.append(html[at:-1])
        self.tags.append((True, "html", ""))
        self._match()

    def _match(self) -> None:
        """Find where every element ends; one that is never closed ends before the next landmark."""
        opened: dict[str, list[int]] = {}
        self.closing: dict[int, int] = {}
        for i, (closes, name, _) in enumerate(self.tags):
            if not closes:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                self.closing[opened[name].pop()] = i
        is_article = [name in ("article", "main") and not closes for closes, name, _ in self.tags]
        self.first_article = is_article.index(True) if True in is_article else -1
        self.landmarks = [
            i for i, (closes, name, _) in enumerate(self.tags)
            if is_article[i] or (name == "h1" and not closes) or (name in ("body", "html") and closes)
        ]
        self.blocks = [i for i, (_, name, _) in enumerate(self.tags) if name in BLOCKS]

    def end(self, i: int) -> int:
        """Index of the tag that ends the element opened by tag ``i``."""
        name, closing = self.tags[i][1], self.closing.get(i)
        if name in EMPTY:
            return i
        if closing is not None and name != "p":
            return closing
        stops = self.blocks if name in END_OPTIONAL else self.landmarks
        following = stops[at] if (at := bisect_left(stops, i + 1)) < len(stops) else len(self.tags) - 1
        return following if closing is None else min(following, closing)

    def is_boilerplate(self, i: int, in_article: bool) -> bool:
        """Whether the element opened by tag ``i`` says that it is no part of an article."""
        _, name, attributes = self.tags[i]
        if name in NO_ARTICLE or name in HEADERS and not in_article:
            return True
        if not attributes or name in ("html", "body") or i <= self.first_article <= self.closing.get(i, i):
            return False
        words = _named(attributes)
        if name in ("article", "main"):
            return bool(words & COMMENTS)
        return bool(words & NO_ARTICLE_NAMES or words & HEADERS and not in_article or _HIDDEN.search(attributes))


def page_lines(html: str) -> tuple[list[str], list[int], list[bool]]:
    """Lines of a page, the length of each outside links, and whether its article is around it.

    Boilerplate leaves :data:`WINDOW` empty lines, as do the ends of an article.
    """
    page = _Page(html)
    marked = "article" if any(name == "article" for _, name, _ in page.tags) else "main"
    lines: list[str] = []
    lengths: list[int] = []
    inside: list[bool] = []
    parts: list[str] = []
    linked = 0
    article_end = link_end = -1
    skip_to = -1

    def end_line(gap: bool = False) -> None:
        nonlocal linked
        line = " ".join("".join(parts).split())
        if line:
            lines.append(line)
            lengths.append(max(len(line) - linked, 0))
            inside.append(article_end >= 0)
        if gap:
            lines.extend([""] * WINDOW)
            lengths.extend([0] * WINDOW)
            inside.extend([False] * WINDOW)
        parts.clear()
        linked = 0

    for i, (text, (closes, name, attributes)) in enumerate(zip(page.texts, page.tags)):
        if i > skip_to and text:
            text = unescape(text)
            parts.append(text)
            linked += len(text) if i <= link_end else 0
        if i == article_end:
            end_line(gap=True)
            article_end = -1
        if i < skip_to:
            continue
        if not closes and name and page.is_boilerplate(i, article_end >= 0):
            end_line(gap=True)
            skip_to = page.end(i)
        elif not closes and article_end < 0 and (name == marked or marked == "main" and "main" in _named(attributes)):
            end_line(gap=True)
            article_end = page.closing.get(i, len(page.tags) - 1)
        elif name in BLOCKS:
            end_line()
        elif name == "br":
            parts.append(" ")
        elif name == "a" and not closes and i > link_end:
            link_end = page.closing.get(i, i)
    end_line()
    return lines, lengths, inside


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Without a marked article, every stretch of lines that reaches a surge counts, or the longest
    one where none does.
    """
    lines, lengths, inside = page_lines(html or "")
    if not lines:
        return ""
    amount = np.array(lengths)
    has_text = np.array([bool(line) for line in lines])
    declared = np.array(inside)
    if declared.any():
        amount = np.where(declared & has_text, SURGE, 0)
        has_text &= declared
    sums = np.convolve(amount, np.ones(WINDOW, int))[WINDOW - 1 :]  # of each line and those after it
    filled = np.convolve(has_text, np.ones(WINDOW, int))[WINDOW - 1 :] > 0
    edges = np.flatnonzero(np.diff(filled, prepend=False, append=False))
    surges, dives = edges[::2], edges[1::2]
    if not surges.size:
        return ""
    peaks = np.maximum.reduceat(np.append(sums, 0), np.ravel([surges, dives], "F"))[::2]
    totals = np.add.reduceat(np.append(amount, 0), np.ravel([surges, dives], "F"))[::2]
    chosen = peaks >= SURGE if (peaks >= SURGE).any() else np.arange(len(surges)) == totals.argmax()
    kept = [
        line
        for start, end in zip(surges[chosen], dives[chosen])
        for line, own in zip(lines[start:end], has_text[start:end])
        if own
    ]
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    ``text`` is the page's article (see :func:`main_text`) and ``n_chars`` its length. A null or
    empty page has an empty text; repeated rows and null ids stay; other columns do not matter.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(per_slice(run), f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
