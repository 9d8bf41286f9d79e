"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element gives one line. Page furniture
(menus, adverts, forms, comments, ...) can be told by its element or class name, unless
it holds most of the page; its lines count as empty. Summing text lengths over a window
that slides across the lines shows where text surges and where it dives to nothing. The
lines between each surge and its dive are the article, with all others that stand in the
same element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines per window, and the text a window needs for a surge on pages where any has as much.
WINDOW = 3
SURGE = 80

#: Elements whose content is never shown as text.
HIDDEN = "script style template noscript iframe object svg canvas title audio video".split()
#: Elements that hold page furniture; ``header`` does so outside an article only.
FURNITURE = frozenset("nav footer aside form button select textarea dialog menu header".split())
#: Words in class, id or role attributes that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(?<!with-)(?<!has-)(?<!no-)(?<!tag-)(?<!category-)(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navbar|"
    r"navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|recommended|share|social|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|signup|login|search|comments?|commentlist|disqus|replies|"
    r"contentinfo|complementary)(?![a-z])",
    re.IGNORECASE,
)
#: Elements that hold the article itself, whatever their class.
ARTICLE = frozenset(["article", "main"])
#: Elements inside a line; every other tag ends the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may lack an end tag: the next of their kind ends them, unless one of these stands between.
OPEN_ENDED = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"),
}
#: Names of furniture that an article has too, and those of reader comments, which may outweigh it.
ARTICLE_PARTS = frozenset(["header"])
COMMENTS = frozenset("comment comments commentlist disqus replies".split())
#: Elements in which a line counts as text even if all of it is a link.
TEXT_ELEMENTS = frozenset("h1 h2 p".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>" + "|".join(HIDDEN) + r")\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


class Page:
    """Elements of a page, by number in page order, and its text with the element of each piece.

    Element 0 is the page. A piece without text ends a line.
    """

    def __init__(self, page: str):
        self.names, self.parents, self.marks, self.sizes = [""], [0], [frozenset()], [0]
        self.pieces: list[tuple[int, str]] = []
        self.open, self.opened = [0], Counter([""])
        at = 0
        for token in _TOKEN.finditer(page):
            self._add(page[at : token.start()])
            at = token.end()
            if token["name"]:
                self._tag(token["name"].lower(), token["attributes"], bool(token["end"]))
        self._add(page[at:])
        self.cores = [name in ARTICLE or name == "h1" for name in self.names]
        for number in range(len(self.names) - 1, 0, -1):
            self.sizes[self.parents[number]] += self.sizes[number]
            self.cores[self.parents[number]] |= self.cores[number]
        self._decide()

    def _add(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], text))
            self.sizes[self.open[-1]] += len(text.strip())

    def _close(self, names: list[str], within: tuple[str, ...] | frozenset = ()) -> None:
        """End the innermost open element with one of the names, and those inside it, unless one of ``within`` is further in."""
        if not any(self.opened[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[depth]]
            if name in names:
                self.opened.subtract(self.names[number] for number in self.open[depth:])
                del self.open[depth:]
                return
            if name in within:
                return

    def _tag(self, name: str, attributes: str, ends: bool) -> None:
        if name == "br":
            self._add(" ")
            return
        if name not in INLINE:
            self.pieces.append((self.open[-1], ""))
        if ends:
            self._close([name], ("table",) if name != "table" else ())
        elif name not in VOID:
            if name in OPEN_ENDED:
                kind, between = OPEN_ENDED[name]
                self._close(kind.split(), tuple(between.split()))
            elif name not in INLINE and self.opened["p"] and self.names[self.open[-1]] in INLINE | {"p"}:
                self._close(["p"], ("table", "div"))
            self.parents.append(self.open[-1])
            self.names.append(name)
            self.marks.append(frozenset(
                word.lower() for value in _NAMED.findall(attributes) for word in FURNITURE_NAMES.findall(value)))
            self.sizes.append(0)
            self.open.append(len(self.names) - 1)
            self.opened[name] += 1

    def _decide(self) -> None:
        """Find for each element the outermost piece of furniture and the outermost article it lies in, 0 for none."""
        self.furniture, self.article = [0], [0]
        for number in range(1, len(self.names)):
            parent, name, marks = self.parents[number], self.names[number], self.marks[number]
            inside = self.article[parent]
            most = 2 * self.sizes[number] > self.sizes[0]
            if inside:
                marks = marks - ARTICLE_PARTS
            named = marks and not (most and (self.cores[number] or not marks & COMMENTS))
            tagged = name in FURNITURE and not (name == "header" and inside) and not (name == "form" and most)
            is_furniture = name not in ("html", "body", "main") and (named or tagged)
            self.furniture.append(self.furniture[parent] or (number if is_furniture else 0))
            self.article.append(inside or (number if name in ARTICLE else 0))


@dataclass
class Line:
    """A line of text, how much it counts for, and the element whose lines belong together; no text for furniture."""

    text: str = ""
    weight: int = 0
    home: int = 0
    is_link: bool = False


def lines_of(source: str) -> tuple[list[Line], Page]:
    """The text lines of a page without markup.

    Furniture leaves an empty line, or none inside an article. Lines that are links
    altogether count for nothing, but for headings and paragraphs. An article has a gap as
    long as the window before and after it, which keeps text around it out; whether it is
    the main text is for the text lengths to decide.
    """
    page = Page(source)
    lines: list[Line] = []
    buffer: list[str] = []
    linked = block = skipped = article = 0
    anchored = [False] * len(page.names)
    blocks = [0] * len(page.names)
    for number, name in enumerate(page.names[1:], 1):
        parent = page.parents[number]
        anchored[number] = name == "a" or anchored[parent] and name in INLINE
        blocks[number] = blocks[parent] if name in INLINE else number

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(buffer)).split())
        if text:
            is_link = linked >= len("".join(buffer).strip())
            around = page.parents[block]
            home = page.article[block] or (around if page.names[around] not in ("", "html", "body") else 0)
            weight = 0 if is_link and page.names[block] not in TEXT_ELEMENTS else len(text)
            lines.append(Line(text, weight, home, is_link))
        buffer.clear()
        linked = 0

    for number, text in page.pieces:
        if page.furniture[number]:
            root = page.furniture[number]
            if root != skipped and page.names[root] not in INLINE:
                end_line()
                lines.extend([Line()] if not page.article[root] else [])
            skipped = root
            continue
        if page.article[number] != article:
            end_line()
            lines.extend([Line()] * WINDOW)
            article = page.article[number]
        if not text:
            end_line()
            continue
        if not "".join(buffer).strip():
            block = blocks[number]
        buffer.append(text)
        linked += len(text.strip()) if anchored[number] else 0
    end_line()
    return lines, page


def main_text(source: str) -> str:
    """The lines between every surge and its dive, and those in the same elements, in page order.

    Short lines less than a window before a surge, such as a heading, belong to it. Lines
    that are links altogether neither make a surge nor a dive: those between lines of text
    belong to the text. With one article go all others of the page, but for teasers, which
    are short and begin with a link.
    """
    lines, page = lines_of(source)
    texts = [at for at, line in enumerate(lines) if line.weight or not line.text]
    if not texts:
        return ""
    total = np.concatenate([[0], np.cumsum([line.weight for line in lines])])
    within = np.concatenate([[0], np.cumsum([lines[at].weight for at in texts])])
    starts = np.arange(len(texts))
    ahead = within[np.minimum(starts + WINDOW, len(texts))] - within[starts]
    least = 1 if ahead.max() < SURGE else SURGE
    dives = np.append(np.flatnonzero(ahead == 0), len(texts))
    kept = np.zeros(len(lines), bool)
    at = end = 0
    while at < len(texts):
        if lines[texts[at]].weight and ahead[at] >= least:
            surge = texts[at]
            while surge > end and total[surge] > total[max(end, surge - WINDOW)]:
                surge -= 1
            at = int(dives[np.searchsorted(dives, at)])
            end = texts[at - 1] + 1
            kept[surge:end] = True
        at += 1
    homes = {line.home for line, chosen in zip(lines, kept) if chosen and line.weight} - {0}
    if any(page.names[home] in ARTICLE for home in homes):
        first = {line.home: line for line in reversed(lines) if line.text}
        homes |= {home for home, line in first.items() if page.names[home] in ARTICLE and not line.is_link}
    return " ".join(line.text for line, chosen in zip(lines, kept) if line.text and (chosen or line.home in homes))


def extract(page: str | Column) -> Column:
    """Main text of each whole page and its length, as a struct ``(text, n_chars)``.

    Character references are decoded, white space within a line becomes one space and
    lines are joined by one. A null or empty page, or one without an article, gives an
    empty text.
    """

    @F.pandas_udf("text string, n_chars long")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            texts = [main_text(page or "") for page in pages]
            yield pd.DataFrame({"text": texts, "n_chars": [len(text) for text in texts]})

    return extracted(page)
