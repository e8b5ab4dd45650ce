"""Extracts the main text of web pages by scoring the tree of their elements."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text; all others start a block of their own.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr math maction menclose merror mfrac mi mmultiscripts mn mo mover
    mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover
    semantics""".split())
#: Elements that never hold main text; annotations repeat a formula in another notation.
_DROPPED = frozenset("""annotation annotation-xml aside audio button canvas dialog embed fieldset footer form head header
    iframe input label menu nav noscript object script select style svg template textarea title video""".split())
#: Names of classes, ids and roles that mark other than main text, as whole parts of a name.
_OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?<!no-)(?<!with-)(?<!has-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|"
    r"modal|sidebar|widget|nav|navigation|navbar|menu|breadcrumbs?|footer|header|masthead|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|signup|login|pagination|pager|complementary|contentinfo|search)"
    r"(?:$|[\s_-])", re.IGNORECASE)
#: Names that mark what readers wrote, which may be longer than the page's own text.
_READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
#: Elements whose ids are often made from a title, beside sections, so that a word in them marks nothing.
_TITLED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_MARK = re.compile("<[!/?a-zA-Z]")
#: Elements whose text earns points for their ancestors.
_PARAGRAPHS = frozenset("p pre td li blockquote dd".split())
#: Elements that close an open paragraph when they start.
_ENDS_PARAGRAPH = frozenset("""address article blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5
    h6 header hr main nav ol p pre section table ul""".split())
#: Elements that close an open one of the same group when they start.
_ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("table ul ol dl article section main body div".split())


class _Node:
    __slots__ = ("tag", "parent", "children", "dropped", "marked", "score", "size", "linked", "flat", "inside")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped, False
        self.children: list[_Node | str] = []
        self.score, self.size, self.linked = 0.0, 0, 0
        #: Whether the element runs on within a line, with all it holds; a link does in any case.
        self.flat = tag in _INLINE
        #: Whether the element is an article or main element or in one.
        self.inside = tag in ("article", "main") or parent is not None and parent.inside


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = _Node("html", None, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"})
        if tag in _ENDS_LIKE:
            self._close(_ENDS_LIKE[tag])
        hidden = any(k == "hidden" for k, _ in attrs)
        names = self._names(tag, attrs) if tag not in ("html", "body", "article", "main") else ""
        node = _Node(tag, self.node, tag in _DROPPED or hidden or bool(_READERS.search(names)))
        # A heading's or paragraph's names say how it looks rather than what it is.
        node.marked = tag not in _TITLED and bool(_OTHER_PARTS.search(names))
        self.node.children.append(node)
        if tag not in _VOID:
            self.node = node

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """The classes, role and id that may name other than main text.

        Ids made from titles do not count; a section's does outside an article if it is a mark as a whole.
        """
        names = " ".join(v for k, v in attrs if k in ("class", "role") and v)
        name = next((v for k, v in attrs if k == "id" and v), "")
        section = tag == "section" or "section" in names.split()
        if not section and tag not in _TITLED or section and not self.node.inside and name.isalpha():
            names += " " + name
        return names

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.node.tag == tag and tag in ("svg", "path", "math"):
            self.node = self.node.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.node
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.node = node.parent

    def handle_data(self, data: str) -> None:
        self.node.children.append(data)

    def _close(self, tags: set[str]) -> None:
        node = self.node
        while node.parent is not None and node.tag not in _SCOPES:
            if node.tag in tags:
                self.node = node.parent
                return
            node = node.parent


def _drop_marked(root: _Node) -> None:
    """Drop the marked elements, but not one around the page's text.

    That is one with titles or paragraphs, few links, and four times the text
    that stands outside all marks; the marked elements in it are judged anew.
    """
    def looked_at(top: _Node) -> tuple[int, list[_Node], int, int, int]:
        """The text of an element outside marks, the marked ones in it, and its text, links and structure in all."""
        free, marked, size, linked, parts, stack = 0, [], 0, 0, 0, [(top, False, False)]
        while stack:
            node, inside, link = stack.pop()
            if node.marked and node is not top and not inside:
                marked.append(node)
                inside = True
            link |= node.tag == "a"
            own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
            size, linked, free = size + own, linked + own * link, free + own * (not inside)
            parts += 3 * (node.tag in ("h1", "h2", "article", "main")) + (node.tag == "p")
            stack += [(c, inside, link) for c in node.children if isinstance(c, _Node) and not c.dropped]
        return free, marked, size, linked, parts

    free, marked, *_ = looked_at(root)
    while marked:
        looks = [looked_at(node) for node in marked]
        around = [(look[2], i) for i, look in enumerate(looks) if look[2] > 4 * free and 2 * look[3] < look[2] and look[4] >= 3]
        kept = max(around)[1] if around else None
        for i, node in enumerate(marked):
            node.dropped = i != kept
        free, marked = (free + looks[kept][0], looks[kept][1]) if around else (free, [])


def _measure(root: _Node) -> list[_Node]:
    """Set each kept element's size, linked characters and points; return the kept elements in page order."""
    kept, stack = [], [root]
    while stack:
        node = stack.pop()
        kept.append(node)
        stack += [c for c in reversed(node.children) if isinstance(c, _Node) and not c.dropped]
    commas = {}
    for node in reversed(kept):
        own = [c for c in node.children if isinstance(c, str)]
        node.size += sum(len(c.strip()) for c in own)
        commas[node] = commas.get(node, 0) + sum(c.count(",") for c in own)
        if node.tag == "a":
            node.linked = node.size
        if node.parent is not None:
            node.parent.size += node.size
            node.parent.linked += node.linked
            commas[node.parent] = commas.get(node.parent, 0) + commas[node]
            node.parent.flat &= node.flat or node.parent.tag == "a"
    for node in kept:
        loose = node.tag not in _INLINE and any(isinstance(c, str) and c.strip() for c in node.children)
        if node.size and (node.tag in _PARAGRAPHS or loose):
            points = (1 + commas[node] + min(node.size / 100, 3)) * (1 - node.linked / node.size)
            holder, share = (node if loose and node.tag not in _PARAGRAPHS else node.parent), 1.0
            while holder is not None and share >= 0.25:
                holder.score += points * share
                holder, share = holder.parent, share / 2
    for node in kept:
        node.score *= 1 - node.linked / max(1, node.size)
        if node.tag in ("article", "main"):
            node.score = 2 * node.score + 25
    return kept


def _leave_out_links(top: _Node, best: _Node) -> None:
    """Take lines that are links for a quarter or more out of the parts of ``top`` beside ``best``.

    A part with fewer links stays as it is.
    """
    around, node = {top}, best.parent
    while node is not None:
        around.add(node)
        node = node.parent
    stack = [top]
    while stack:
        node = stack.pop()
        if node is best or node.dropped or node not in around and node.linked < 0.25 * node.size:
            continue
        left, line = [], []
        for child in [*node.children, None]:
            if isinstance(child, str) or child is not None and child.flat:
                line.append(child)
                continue
            inner = [c for c in line if isinstance(c, _Node) and not c.dropped]
            size = sum(c.size for c in inner) + sum(len(c.strip()) for c in line if isinstance(c, str))
            if not size or sum(c.linked for c in inner) < 0.25 * size:
                left += line
            line = []
            if child is not None:
                left.append(child)
                stack.append(child)
        node.children = left


def _blocks(top: _Node) -> list[str]:
    """The text of an element, split where an element that is not inline starts or ends."""
    blocks, run = [], []
    stack: list[_Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            run.append(item)
        elif item is None or not item.dropped:
            if item is None or item.tag not in _INLINE:
                blocks.append(" ".join("".join(run).split()))
                run = []
            if item is not None:
                stack += ([None] if item.tag not in _INLINE else []) + item.children[::-1]
                if item.tag == "br":
                    run.append(" ")
    blocks.append(" ".join("".join(run).split()))
    return [b for b in blocks if b]


def extract_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line; empty for NULL or a page without text.

    Paragraphs earn points for length and commas, which pass to their
    ancestors, halved at each step and discounted by the share of linked text.
    The container with most points is kept, with all blocks inside it, and so is
    everything around it but lines of links, up to the page's only article or
    main element if it is in one.  Menus, adverts, forms and other marked parts
    are left out beforehand, but not a part around the page's text.  The first container wins a tie.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    # What is left starts with a mark if the page breaks off inside a tag or comment, else it is text.
    if not _MARK.match(builder.rawdata):
        builder.close()
    _drop_marked(builder.root)
    kept = _measure(builder.root)
    best = max((n for n in kept if n.tag not in _INLINE and n.tag not in _PARAGRAPHS), key=lambda n: n.score)
    tags = [n.tag for n in kept]
    top, node = builder.root, best
    while node is not None:
        if node.tag in ("article", "main") and tags.count(node.tag) == 1:
            top = node
        node = node.parent
    if best.tag == "body" or best.tag in ("article", "main") and tags.count(best.tag) == 1:
        top = best
    _leave_out_links(top, best)
    return "\n\n".join(_blocks(top))


def main_text(html: Column) -> Column:
    """:func:`extract_text` as a column."""
    @arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(page.as_py()) for page in pages], pa.string())

    return extracted(html)
