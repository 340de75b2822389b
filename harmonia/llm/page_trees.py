"""Web pages as trees of blocks: elements that make blocks, and the runs of text in them."""

from __future__ import annotations

import re
from html import unescape

_ATTRIBUTES = r"""((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)"""
# A comment; an element whose content is no text of the page, with all of it; a tag; any other markup.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|title|template|noscript|iframe|svg|math|object)\b" + _ATTRIBUTES
    + r"(?<!/>).*?(?:</\1\b[^>]*(?:>|\Z)|\Z)|<(/?)([a-z][^\s/>]*)" + _ATTRIBUTES + r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LABEL = re.compile(r"\bdata-main=.?([01])")

# Elements within a line of text; every other element makes a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr img area base link meta input col source track param embed picture".split())
VOID = frozenset(["hr"])
# Tags told apart by the model, in three kinds: parts of a page, blocks of text, and controls.
PARTS = "html body div section article main nav header footer aside form ul ol dl table tr tbody figure details".split()
TEXTS = "p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption caption address summary".split()
CONTROLS = "button label select option textarea fieldset dialog".split()
TAG_CODE = {name: k for k, name in enumerate([*PARTS, *TEXTS, *CONTROLS])}
OTHER_TAG, TEXT_RUN = len(TAG_CODE), len(TAG_CODE) + 1

# Words by which pages name their parts in class, id and role, by part.
PART_WORDS = [
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager tabs toc",
    "header masthead banner topbar logo branding",
    "footer copyright colophon contentinfo legal imprint",
    "sidebar aside rail widget widgets complementary",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted commercial",
    "cookie cookies consent gdpr notice alert modal popup overlay toast",
    "comment comments discussion disqus respond reply replies thread reviews",
    "form search login signup subscribe newsletter contact",
    "share sharing social follow related recommended more trending popular tags tag meta byline author",
    "article post entry story content main body text prose news blog",
]
_PART_OF = {word: k for k, words in enumerate(PART_WORDS) for word in words.split()}

# A start tag of the first closes an open one of the second within the nearest element of the third.
_CLOSES = {"li": (("li",), ("ul", "ol")), "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")),
           "th": (("td", "th"), ("tr", "table")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
           "option": (("option",), ("select",))}


class Forest:
    """The trees of many pages, node by node in page order; a parent always comes before its children.

    ``parent`` is -1 for the root of a page; ``names`` has a bit for every part that a node is named after;
    ``text`` is None but for runs of text, whose linked characters ``linked`` counts; ``label`` is 1 or 0 where
    ``data-main`` attributes mark main text, inherited from the parent, else -1.
    """

    def __init__(self) -> None:
        self.page, self.parent, self.tag, self.names, self.text, self.linked, self.label = [], [], [], [], [], [], []
        self._named: dict[str, int] = {}

    def _parts(self, attributes: str) -> int:
        found = 0
        for value in _NAMES.findall(attributes):
            if value not in self._named:
                words = {w.lower() for w in _WORD.findall(value)}
                self._named[value] = sum(1 << k for k in {_PART_OF[w] for w in words if w in _PART_OF})
            found |= self._named[value]
        return found

    def _add(self, page: int, parent: int, tag: int, names: int, text: str | None, linked: int, label: int) -> int:
        self.page.append(page)
        self.parent.append(parent)
        self.tag.append(tag)
        self.names.append(names)
        self.text.append(text)
        self.linked.append(linked)
        self.label.append(label)
        return len(self.parent) - 1

    def add_page(self, page: int, html: str) -> None:
        """Read a page as browsers do in the main: end tags may be missing or have no start."""
        root = self._add(page, -1, OTHER_TAG, 0, None, 0, -1)
        open_names, open_nodes = [""], [root]
        run: list[str] = []
        linked, link_depth, at = 0, 0, 0

        def flush() -> None:
            nonlocal linked
            if run:
                text = "".join(run)
                words = (unescape(text) if "&" in text else text).split()
                if words:
                    parent = open_nodes[-1]
                    self._add(page, parent, TEXT_RUN, 0, " ".join(words), linked, self.label[parent])
                run.clear()
            linked = 0

        def close(position: int) -> None:
            nonlocal link_depth
            del open_names[position:], open_nodes[position:]
            if link_depth > position:
                link_depth = 0

        for mark in _MARKUP.finditer(html):
            if mark.start() > at:
                run.append(html[at:mark.start()])
                linked += (mark.start() - at) if link_depth else 0
            at = mark.end()
            name = mark[4]
            if name is None:
                continue
            name, ends = name.lower(), mark[3] == "/"
            if name in INLINE:
                if name == "a":
                    link_depth = 0 if ends else len(open_nodes)
                continue
            if name == "br":
                run.append(" ")
                continue
            flush()
            if ends:
                if name in open_names:
                    close(len(open_names) - 1 - open_names[::-1].index(name))
                continue
            if open_names[-1] == "p" and name not in CONTROLS:
                close(len(open_names) - 1)
            elif name in _CLOSES:
                closed, within = _CLOSES[name]
                for k in range(len(open_names) - 1, 0, -1):
                    if open_names[k] in within:
                        break
                    if open_names[k] in closed:
                        close(k)
            if name in VOID:
                continue
            parent = open_nodes[-1]
            marked = _LABEL.search(mark[5]) if "data-main" in mark[5] else None
            node = self._add(page, parent, TAG_CODE.get(name, OTHER_TAG), self._parts(mark[5]) if "=" in mark[5] else 0, None, 0,
                             int(marked[1]) if marked else self.label[parent])
            open_names.append(name)
            open_nodes.append(node)
        if at < len(html):
            run.append(html[at:])
            linked += (len(html) - at) if link_depth else 0
        flush()
