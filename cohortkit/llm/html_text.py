"""The main text of web pages, found by scoring the page's element tree.

Each paragraph earns points for its length and its commas and passes them to
the elements around it, in full to the nearest and less to those further out.
An element's points are discounted by the share of its text that is links.  The
element with the most points holds the article; siblings with enough points of
their own belong to it.  Where no element is marked as the article, so do
siblings with sentences, however short, and the headings before them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.row_maps import fields, map_rows

# Elements without text for readers; the text around them goes on.
SILENT = frozenset(
    "script style noscript template button select option textarea iframe object svg canvas audio video annotation".split()
)
# Elements without text for readers, or outside of any article.
DROPPED = SILENT | frozenset("title nav footer aside dialog menu".split())
# Elements that start a new block of text.  All other elements are part of the text around them.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption tr blockquote pre "
    "figure figcaption address header hgroup details summary fieldset center hr form".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACING = frozenset("br td th img".split())
# Open elements that a start tag of the same group ends, up to the next element that holds such groups.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("ul ol dl table".split())
# Elements that hold the innermost cell or list item.
NESTING = HOLDERS | frozenset(ENDS)
# Words in class, id or role that may mark menus, notices, adverts and readers' comments.
UNWANTED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social comment comments commentlist disqus reply replies "
    "respond related recommended pagination pager widget toolbar contentinfo complementary search hidden".split()
)
# Words beside these that say no more than what kind of thing a name is for.
PLAIN = frozenset(
    "area bar block body bottom box btn container content group holder inner item items left links list main outer page "
    "panel post posts right section site slot text top unit widget widgets wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup caption figcaption summary".split())
# A tag or comment that the end of the page cuts off.
CUT_OFF = re.compile(r"<[!/a-zA-Z][^<>]*\Z")
ARTICLE = frozenset(("article", "main"))
CELLS = frozenset(("td", "th"))
# A marked element or form is part of the page's text if it has so many times the points of all text outside of such.
MARKED_FACTOR = 3
COMMENTS = frozenset("comment comments commentlist disqus reply replies respond".split())
SENTENCE = re.compile(r"(?:\w+\W+){3,}?\w+[^\w\s]*[.!?…]|[。！？]")
LEVELS = 5


def hidden(attributes: dict[str, str | None]) -> bool:
    """Whether an element's attributes hide it from readers."""
    style = attributes.get("style") or ""
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", style))


@dataclass
class Mark:
    """What an element's names say against it."""

    comments: bool  # it is named after readers' comments
    sure: bool  # a name says nothing but that; else it may as well be named after what it is about


def mark_of(attributes: dict[str, str | None]) -> Mark | None:
    """Whether an element is named like something that isn't part of an article.

    ``related-posts`` surely is, while ``related-work`` may be a chapter.
    """
    found, sure = set(), False
    for name in " ".join(attributes.get(kind) or "" for kind in ("class", "id", "role")).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        found |= words & UNWANTED
        sure |= bool(words & UNWANTED) and words <= UNWANTED | PLAIN
    return Mark(not COMMENTS.isdisjoint(found), sure) if found else None


class PageBlocks(HTMLParser):
    """Reads a page into its block elements (parent and tag of each) and their blocks of text.

    ``texts`` has the element, the text and the characters within links of
    each block, in page order.  Elements always come after their parents.
    ``marked`` has the forms and the elements that may not be part of an
    article; ``unseen`` has hidden elements and page headers.  A name of an
    element within a block says nothing against words in mid-sentence: only
    blocks that lie wholly within such elements, and have no sentence, go.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags = [-1], ["html"]
        self.texts: list[tuple[int, str, int]] = []
        self.marked: dict[int, Mark] = {}
        self.unseen: set[int] = set()
        self._at, self._parts, self._linked, self._in_link = 0, [], 0, False
        self._open = Counter()  # open elements by tag
        self._nesting: list[int] = []  # open lists, tables, items and cells
        self._asides: list[tuple[str, int]] = []  # open marked elements within blocks, with the element around each
        self._plain = False  # whether the block has text outside of these
        self._dropped: list[str] = []  # open elements from the outermost dropped one inwards
        self.feed(page)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self._dropped and self._dropped[0] not in DROPPED and tag in BLOCKS and self.tags[self._at] == "p":
            self._dropped = []  # a block ends the paragraph, and with it what is open there
        if self._dropped:
            if tag == self._dropped[0] or self._dropped[0] not in DROPPED and tag in BLOCKS and tag not in VOID:
                self._dropped.append(tag)
            return
        if tag in SPACING:
            self._parts.append(" ")
        named = dict(attributes)
        free = tag in ("html", "body", *ARTICLE)
        mark = None if free or tag in HEADINGS else mark_of(named)
        unseen = not free and hidden(named) or tag == "header" and not any(self._open[name] for name in ARTICLE)
        block = tag in BLOCKS or tag in CELLS and (unseen or mark is not None)
        if tag in DROPPED or not block and unseen:
            if tag in DROPPED and tag not in SILENT:
                self._end_block()
            if tag not in VOID:
                self._dropped.append(tag)
        elif block:
            self._end_block()
            self._close_implied(tag)
            if tag not in VOID:
                self.parents.append(self._at)
                self.tags.append(tag)
                self._at = len(self.tags) - 1
                self._open[tag] += 1
                if tag in NESTING:
                    self._nesting.append(self._at)
                if unseen:
                    self.unseen.add(self._at)
                elif mark or tag == "form":
                    self.marked[self._at] = mark or Mark(comments=False, sure=True)
        elif tag in CELLS and self._open_cell():
            self._end_block()
            self._close_implied(tag)
        else:
            self._in_link |= tag == "a"
            if mark and mark.sure and tag not in VOID and not self._open["pre"]:
                self._asides.append((tag, self._at))

    def handle_endtag(self, tag: str) -> None:
        if self._dropped:
            if self._dropped[0] in DROPPED or tag not in BLOCKS or tag in self._dropped:
                if self._dropped[-1] == tag:
                    self._dropped.pop()
                elif self._dropped[0] not in DROPPED and tag in self._dropped:
                    while self._dropped.pop() != tag:
                        pass
                return
            self._dropped = []  # the end of the element around it also ends a dropped one that was left open
        if tag == "a":
            self._in_link = False
        if tag in BLOCKS or tag in CELLS and self._open_cell():
            self._end_block()
            if self._open[tag]:
                at = self._at
                while self.tags[at] != tag:
                    at = self.parents[at]
                self._close(at)
        elif self._asides and self._asides[-1][0] == tag:
            self._asides.pop()

    def handle_data(self, data: str) -> None:
        if not self._dropped:
            self._parts.append(data)
            self._plain |= not self._asides and not data.isspace()
            self._linked += len(data.strip()) if self._in_link else 0

    def _close(self, element: int) -> None:
        """Close an open element and all that is open in it."""
        while self._at != self.parents[element]:
            self._open[self.tags[self._at]] -= 1
            self._at = self.parents[self._at]
        while self._nesting and self._nesting[-1] >= element:
            self._nesting.pop()
        while self._asides and self._asides[-1][1] >= element:
            self._asides.pop()

    def _open_cell(self) -> bool:
        return bool(self._nesting) and self.tags[self._nesting[-1]] in CELLS

    def _close_implied(self, tag: str) -> None:
        if self.tags[self._at] == "p":
            self._close(self._at)
        for element in reversed(self._nesting if tag in ENDS else []):
            if self.tags[element] in HOLDERS:
                break
            if self.tags[element] in ENDS[tag]:
                self._close(element)
                break

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text and (self._plain or SENTENCE.search(text)):
            self.texts.append((self._at, text, min(self._linked, len(text))))
        self._parts, self._linked, self._plain = [], 0, False


def is_heading(tag: str) -> bool:
    return tag[0] == "h" and tag[1:].isdigit()


def text_points(tag: str, text: str, in_links: int) -> float:
    """What a block of text earns; headings earn nothing."""
    return 0.0 if is_heading(tag) else (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))


def innermost_marked(page: PageBlocks) -> list[int]:
    """For each element, the innermost marked one that it is or lies in; 0 for none."""
    inner = [0] * len(page.tags)
    for element in range(1, len(inner)):
        inner[element] = element if element in page.marked else inner[page.parents[element]]
    return inner


def has_prose(texts: list[tuple[int, str, int]]) -> bool:
    """Whether texts have a sentence, and few links."""
    few_links = 4 * sum(linked for _, _, linked in texts) < sum(len(text) for _, text, _ in texts)
    return few_links and any(SENTENCE.search(text) for _, text, _ in texts)


def drop_marked(page: PageBlocks) -> None:
    """Take out hidden texts and those of forms and marked elements that don't hold the page's text.

    A text counts for the innermost such element around it, so a thread of
    comments is many small ones, and a wrapper named after its sidebar is
    judged without the sidebar.  An element whose name may mean something else
    is not marked if it has prose.  Readers' comments are looked at last.
    """
    for element in range(1, len(page.tags)):
        if page.parents[element] in page.unseen:
            page.unseen.add(element)
    page.texts = [found for found in page.texts if found[0] not in page.unseen]
    inner, doubtful = innermost_marked(page), {}
    for found in page.texts:
        mark = page.marked.get(inner[found[0]])
        if mark and not mark.sure:
            doubtful.setdefault(inner[found[0]], []).append(found)
    for element, texts in doubtful.items():
        if has_prose(texts):
            del page.marked[element]
    inner = innermost_marked(page)
    points = dict.fromkeys((0, *page.marked), 0.0)
    for element, text, in_links in page.texts:
        points[inner[element]] += text_points(page.tags[element], text, in_links)
    kept, total = {0}, points[0]
    for element in sorted(page.marked, key=lambda e: (page.marked[e].comments, -points[e])):
        if points[element] > MARKED_FACTOR * total:
            while element not in kept:
                kept.add(element)
                total += points[element]
                element = inner[page.parents[element]]
    page.texts = [found for found in page.texts if inner[found[0]] in kept]


def container_scores(page: PageBlocks) -> list[float]:
    """Each element's points, discounted by the share of links in its text."""
    n = len(page.tags)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for element, text, in_links in page.texts:
        length[element] += len(text)
        linked[element] += in_links
        earned = text_points(page.tags[element], text, in_links)
        own = page.tags[element] in ("p", "li", "pre", "blockquote", "dd", "tr")
        at = page.parents[element] if own and element else element
        for level in range(LEVELS):
            points[at] += earned / (1, 2, 6, 9, 12)[level]
            at = page.parents[at]
            if at < 0:
                break
    for element in range(n - 1, 0, -1):
        length[page.parents[element]] += length[element]
        linked[page.parents[element]] += linked[element]
    return [p * (1 - k / max(1, m)) for p, k, m in zip(points, linked, length)]


def belonging_siblings(page: PageBlocks, best: int) -> set[int]:
    """Elements beside the best container with sentences of their own, and headings directly before any of these."""
    beside: dict[int, list[tuple[int, str, int]]] = {}
    around = [-1] * len(page.tags)  # the child of the common parent that holds the element
    for element in range(1, len(around)):
        parent = page.parents[element]
        around[element] = element if parent == page.parents[best] else around[parent]
    for found in page.texts:
        if around[found[0]] > 0:
            beside.setdefault(around[found[0]], []).append(found)
    belonging, follows = set(), False
    for element in sorted(beside, reverse=True):
        texts = beside[element]
        if all(is_heading(page.tags[at]) for at, _, _ in texts):
            belongs = follows
        else:
            belongs = element == best or has_prose(texts)
        if belongs:
            belonging.add(element)
        follows = belongs
    return belonging


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = PageBlocks(CUT_OFF.sub("", page or ""))
    drop_marked(blocks)
    if not blocks.texts:
        return ""
    scores = container_scores(blocks)
    best = max(range(len(scores)), key=scores.__getitem__)
    at = best
    while at > 0:  # an article element that surrounds the best container also has its heading
        best = at if blocks.tags[at] in ARTICLE else best
        at = blocks.parents[at]
    enough = max(10.0, scores[best] / 5)
    belonging = set() if blocks.tags[best] in ARTICLE or best == 0 else belonging_siblings(blocks, best)
    kept = [False] * len(scores)
    for element, parent in enumerate(blocks.parents):
        sibling = parent == blocks.parents[best] and parent >= 0 and scores[element] >= enough
        kept[element] = element == best or sibling or element in belonging or parent >= 0 and kept[parent]
    return "\n".join(text for element, text, _ in blocks.texts if kept[element])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The id column and ``text``, the main text of each page.

    White space within a block becomes one space; blocks are joined by line
    ends in page order.  A page that is null, empty or without an article has
    an empty text.  Repeated rows and null ids give a row each.  Broken markup
    is read as far as it goes.  An empty table gives none.
    """
    narrow = pages.select(F.col(id_column), F.col(html_column))
    schema = fields((id_column, narrow.schema[0].dataType), ("text", T.StringType()))
    return map_rows(narrow, lambda rows: ((key, main_text(page)) for key, page in rows), schema)
