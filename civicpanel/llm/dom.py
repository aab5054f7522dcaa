"""A page as arrays of elements, with what each element looks like beside its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("head script style template noscript svg canvas iframe object textarea select button".split())
#: a slash at the end of their start tag closes these; in other elements it means nothing
CLOSE_THEMSELVES = frozenset(("svg", "math"))
#: a start tag of any other kind ends an open head, as its end tag may be left out
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
CELLS = frozenset(("td", "th"))
#: an element that these open ends an open one of the second kind, unless one of the third lies between
CLOSES = ({t: ("p", ()) for t in "address article aside blockquote details div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
           "header hr main menu nav ol p pre section table ul".split()}
          | {"li": ("li", ("ul", "ol", "menu")), "dt": ("dd", ("dl",)), "dd": ("dt", ("dl",)), "tr": ("tr", ("table",)),
             "td": ("td", ("tr", "table")), "th": ("th", ("tr", "table")), "option": ("option", ("select",))})
CONTENT_WORDS = frozenset("article main content post entry story body text blog".split())
OTHER_WORDS = frozenset(
    "nav navbar navigation menu header footer sidebar aside side ad ads advert advertisement banner sponsor sponsored "
    "promo promotion cookie cookies consent notice alert popup modal newsletter subscribe signup login search comment "
    "comments reply replies respond discussion share social related recommended breadcrumb breadcrumbs pagination pager "
    "widget form copyright toolbar tags meta masthead teaser".split())
FEATURES = ("depth", "text", "share of links", "text per element", "share of page", "share of parent", "place",
            "neighbours", "content words", "other words", "content words above", "other words above", "fields",
            "share of list items", "sentence marks", "paragraph", "heading")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """Elements in page order; ``end`` is one past an element's last descendant, ``blocks`` number the text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends, self.depths, self.words = ["html"], [-1], [0], [0], [(0, 0)]
        self.keeps = [False]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self.open, self.block, self.silent = [0], 0, 0
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.feed(html)
        self.close()
        self._leave(0)

    def _leave(self, place: int) -> None:
        """Close the open elements from ``place`` in the stack on."""
        for node in self.open[place:]:
            self.ends[node] = len(self.tags)
            self.counts[self.tags[node]] -= 1
            self.silent -= self.tags[node] in SILENT
            if self.tags[node] not in INLINE:
                self.block += self.tags[node] not in CELLS
        del self.open[place:]

    def _find(self, tag: str, until: tuple[str, ...]) -> int:
        if self.counts[tag] <= 0:
            return 0
        for place in range(len(self.open) - 1, 0, -1):
            here = self.tags[self.open[place]]
            if here == tag:
                return place
            if here in until:
                break
        return 0

    def _end_head(self) -> None:
        if self.tags[self.open[-1]] == "head":
            self._leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ("br", "td", "th"):
            self.pieces.append((self.open[-1], self.block, " "))
        elif tag not in INLINE:
            self.block += 1
        if tag in CLOSES and (place := self._find(*CLOSES[tag])):
            self._leave(place)
        named = {tag}
        for name, value in attrs:
            if value and name in ("class", "id", "role", "itemprop"):
                named.update(w.lower() for w in _WORD.findall(value))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.depths.append(len(self.open))
        self.ends.append(len(self.tags))
        self.words.append((len(named & CONTENT_WORDS), len(named & OTHER_WORDS)))
        self.keeps.append(any(name == "data-keep" for name, _ in attrs))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.counts[tag] += 1
            self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in CLOSE_THEMSELVES:
            self._leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag != "html" and (place := self._find(tag, ())):
            self._leave(place)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.silent:
            self.pieces.append((self.open[-1], self.block, data))


def node_features(pages: list[PageTree]) -> np.ndarray:
    """One row of ``FEATURES`` per element of all pages, in order."""
    starts = np.cumsum([0] + [len(p.tags) for p in pages])
    n = starts[-1]

    def gather(name: str) -> np.ndarray:
        return np.concatenate([np.asarray(getattr(p, name)) for p in pages])

    page = np.repeat(np.arange(len(pages)), np.diff(starts))
    first = starts[page]
    ends, parents = gather("ends") + first, np.maximum(gather("parents"), 0) + first
    tags = np.concatenate([np.array(p.tags, dtype=object) for p in pages])
    words = gather("words")
    owner = np.array([starts[k] + node for k, p in enumerate(pages) for node, *_ in p.pieces], dtype=np.int64)
    length = np.array([len(text.strip()) for p in pages for *_, text in p.pieces], dtype=float)
    marks = np.array([text.count(". ") + text.count(", ") + text.endswith(".") for p in pages for *_, text in p.pieces],
                     dtype=float)

    def within(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values)])
        return total[ends] - total[np.arange(n)]

    def above(flags: np.ndarray) -> np.ndarray:
        steps = np.zeros(n + 1)
        np.add.at(steps, np.arange(n) + 1, flags)
        np.add.at(steps, np.maximum(ends, np.arange(n) + 1), -flags)
        return np.cumsum(steps)[:n]

    own = np.bincount(owner, weights=length, minlength=n) if len(owner) else np.zeros(n)
    links = above((tags == "a").astype(float)) + (tags == "a") > 0
    text, elements = within(own), np.maximum(ends - np.arange(n), 1)
    order = np.argsort(parents, kind="stable")
    place = np.empty(n)
    place[order] = np.arange(n) - np.searchsorted(parents[order], parents[order])
    siblings = np.bincount(parents, minlength=n)[parents]
    sentence = within(np.bincount(owner, weights=marks, minlength=n)) if len(owner) else np.zeros(n)
    return np.column_stack([
        gather("depths"), np.log1p(text), within(own * links) / np.maximum(text, 1), np.log1p(text / elements),
        text / np.maximum(text[first], 1), text / np.maximum(text[parents], 1), place / np.maximum(siblings, 1),
        np.log1p(siblings), words[:, 0], words[:, 1], above((words[:, 0] > 0).astype(float)),
        above((words[:, 1] > 0).astype(float)), within(np.isin(tags, ("input", "button", "select", "textarea"))),
        within(tags == "li") / elements, 100 * sentence / np.maximum(text, 1),
        np.isin(tags, ("p", "pre", "blockquote")), np.isin(tags, ("h1", "h2", "h3", "h4", "h5", "h6"))]).astype(float)
