"""A small element tree for well-formed pages, for jobs that need an element's place among others."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

# elements that never hold others
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Element:
    """An element with its attributes and its children, which are elements and pieces of text in page order."""

    def __init__(self, name: str, attrs: dict[str, str | None]):
        self.name, self.attrs, self.children = name, attrs, []

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def elements(self, name: str | None = None) -> list[Element]:
        """Child elements, all or those of one name."""
        return [c for c in self.children if isinstance(c, Element) and name in (None, c.name)]

    def inside(self) -> Iterator[tuple[Element, Element]]:
        """Every element inside this one with its parent, in page order."""
        pending = [(c, self) for c in reversed(self.elements())]
        while pending:
            element, parent = pending.pop()
            yield element, parent
            pending += [(c, element) for c in reversed(element.elements())]

    def text(self) -> str:
        """All text inside, each run of white space as one space, trimmed."""
        pieces, pending = [], [self]
        while pending:
            node = pending.pop()
            if isinstance(node, str):
                pieces.append(node)
            else:
                pending += reversed(node.children)
        return " ".join("".join(pieces).split())


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)))  # the first of repeated attributes counts
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(reversed(attrs))))

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page(html: str | None) -> Element:
    """The page's root; comments leave no trace in it."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
