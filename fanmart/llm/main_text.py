"""Main text of web pages by composite text density.

A page becomes a tree of its block elements and links.  The density of a node
is the number of its characters outside links per tag below it; a node's
score is the sum of its children's densities, so the element that directly
holds the paragraphs of an article scores highest.  Its neighbours on the way
up to the body belong to the article too if they are at least as dense as the
thinnest element on that way, or if they share its <article> and are mostly
text outside links.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose content is never page text, read up to their end tag.
RAW = frozenset("iframe noframes noscript script style svg template textarea title".split())
#: Elements that never belong to an article; a header does if it stands inside one.
OUTSIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in a class, id or role that mark page furniture, adverts, notices and reader comments outside an article.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay popup
    promo recommended related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
COMMENTS = frozenset("comment commentlist comments disqus replies respond".split())
#: An element on the left ends an open one on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
VOID = frozenset(["hr"])

#: What markup starts with: a comment, a tag with its name, or a declaration.
_MARKUP = re.compile(r"<(?:!--|(/?)([A-Za-z][^\s/>]*)|[!?/])")
#: The rest of a tag, whose quoted values may hold a ">".
_REST_OF_TAG = re.compile(r"""((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
#: Tags with quotes left open that a page may have; behind them, every tag ends at the next ">".  Looking for the
#: missing quotes takes a pass over the rest of the page each time.
OPEN_QUOTES = 20
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)""", re.IGNORECASE)


def _is_outside(tag: str, attributes: str, below_article: bool, below_main: bool) -> bool | None:
    """Whether an element never belongs to an article; None if its links have to tell.

    Inside an article, words such as "search" or "social" also name its
    sections, so only whole classes and roles count there.
    """
    in_article = tag == "article" or below_article or below_main
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    named = [(kind.lower(), value.lower().strip("\"'")) for kind, value in _NAMES.findall(attributes)]
    marks = COMMENTS if tag == "article" else COMMENTS | FURNITURE
    suspect = any(word in marks for _, value in named for word in re.findall("[a-z]+", value))
    if not suspect or not in_article:
        return suspect
    if any(name in marks for kind, value in named if kind != "id" for name in value.split()):
        return True
    # reader comments below an article have few links
    if tag != "article" and not below_article and any(kind == "id" and value in COMMENTS for kind, value in named):
        return True
    return False if tag == "a" or tag in HEADINGS else None


class _Page:
    """The tree of a page: parallel lists over nodes, parents first, and the pieces of text in page order."""

    def __init__(self, html: str):
        self.parent, self.tag, self.outside = [-1], ["html"], [False]
        self.in_article, self.in_main = [False], [False]  # the element itself or one above it
        self.open: Counter[str] = Counter()  # elements on the stack by tag
        self.doubtful: set[int] = set()  # nodes left out if most of their text is in links
        self.pieces: list[tuple[int, int, str]] = []  # node, block number, text
        self.block, self.open_quotes, stack, at = 0, 0, [0], 0
        while at < len(html):
            found = _MARKUP.search(html, at)
            attributes, end = self._rest_of_markup(html, found) if found else ("", len(html))
            if end < 0:  # no tag ends any more, but a comment may still start
                comment = html.find("<!--", at)
                self._text(stack[-1], html[at:comment if comment >= 0 else len(html)])
                break
            self._text(stack[-1], html[at:found.start() if found else len(html)])
            if not found:
                break
            at, tag = end, (found[2] or "").lower()
            if tag in RAW and not found[1] and not attributes.endswith("/"):
                end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            elif tag == "br":
                self._text(stack[-1], " ")
            elif tag in BLOCKS or tag in ("a", "button", "select"):
                self._turn(stack, tag, attributes, bool(found[1]))

    def _rest_of_markup(self, html: str, found: re.Match) -> tuple[str, int]:
        """The attributes of a tag, and where it or other markup ends; -1 if it never does."""
        start = found.end()
        if found[0] == "<!--":
            end = html.find("-->", start)
            return "", end + 3 if end >= 0 else len(html)
        end = html.find(">", start)
        if found[2] and end >= 0 and self.open_quotes < OPEN_QUOTES:
            rest = _REST_OF_TAG.match(html, start)
            if rest:
                return rest[1], rest.end()
            self.open_quotes += 1
        return html[start:end] if end >= 0 else "", end + 1 if end >= 0 else -1

    def _text(self, node: int, text: str) -> None:
        if text and not self.outside[node]:
            self.pieces.append((node, self.block, text))

    def _turn(self, stack: list[int], tag: str, attributes: str, closes: bool) -> None:
        """Open or close an element, ending the elements that the page left open."""
        self.block += tag in BLOCKS
        if not closes:
            ended = ENDS.get(tag, set()) | ({"p", *(HEADINGS if tag in HEADINGS else ())} if tag in BLOCKS else {tag})
            while len(stack) > 1 and self.tag[stack[-1]] in ended | {"a"}:
                self._leave(stack, len(stack) - 1)
            above = stack[-1]
            outside = self.outside[above] or _is_outside(
                tag, attributes, self.in_article[above], self.in_main[above])
            if outside is None:
                self.doubtful.add(len(self.parent))
            self.parent.append(above)
            self.tag.append(tag)
            self.outside.append(bool(outside))
            self.in_article.append(self.in_article[above] or tag == "article")
            self.in_main.append(self.in_main[above] or tag == "main")
            if tag not in VOID:
                self.open[tag] += 1
                stack.append(len(self.parent) - 1)
            return
        if not self.open[tag]:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if self.tag[stack[depth]] == tag:
                self._leave(stack, depth)
                return
            if tag == "a" and self.tag[stack[depth]] in BLOCKS:
                return

    def _leave(self, stack: list[int], depth: int) -> None:
        """End the elements on the stack from a depth on."""
        for node in stack[depth:]:
            self.open[self.tag[node]] -= 1
        del stack[depth:]

    def article(self) -> list[bool]:
        """Whether each node belongs to the main text."""
        size = len(self.parent)
        chars, linked, tags, score = [0] * size, [0] * size, [0] * size, [0.0] * size
        for node, _, text in self.pieces:
            length = len(text.strip())
            chars[node] += length
            score[node] += length * (self.tag[node] != "a")
        density = [0.0] * size
        for node in range(size - 1, -1, -1):
            if self.tag[node] == "a":
                linked[node] = chars[node]
            if node in self.doubtful and 2 * linked[node] > chars[node]:
                self.outside[node] = True
            density[node] = (chars[node] - linked[node]) / max(tags[node], 1)
            above = self.parent[node]
            if above >= 0 and not self.outside[node]:
                chars[above] += chars[node]
                linked[above] += linked[node]
                tags[above] += tags[node] + 1
                score[above] += density[node]
        for node in range(1, size):
            self.outside[node] = self.outside[node] or self.outside[self.parent[node]]
        best = max(range(size), key=lambda node: (score[node] * (not self.outside[node]), -node))
        path = [best]
        while self.parent[path[-1]] >= 0:
            path.append(self.parent[path[-1]])
        kept = [False] * size
        kept[best] = True
        thinnest, on_path = min(density[node] for node in path), set(path)
        # in an <article> around the best element, thinner neighbours such as short paragraphs belong to the text too
        tagged = max((at for at, node in enumerate(path) if self.tag[node] == "article"), default=-1)
        in_article = set(path[:tagged + 1])
        running = in_article & {node for node, _, text in self.pieces if text.strip()}  # with text of their own
        for node in range(size):
            above = self.parent[node]
            if node not in on_path and above in on_path and (
                    density[node] >= thinnest or self.tag[node] in HEADINGS
                    or (above in in_article and 2 * linked[node] < chars[node])
                    or (above in running and self.tag[node] == "a")):
                kept[node] = True
        for node in range(1, size):
            kept[node] = (kept[node] or (kept[self.parent[node]])) and not self.outside[node]
        for node in running:
            kept[node] = not self.outside[node]
        return kept


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by line feeds; empty for null and for pages without text."""
    page = _Page(html or "")
    kept = page.article()
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extracted_text(html: Column | str) -> Column:
    """Main text of a column of pages.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, character references are
    decoded, and white space inside a block becomes one space.  Null and
    empty pages give an empty text.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
