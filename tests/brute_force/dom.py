"""A minimal DOM built on the standard library's HTML parser, independent of the parser under test."""

from html.parser import HTMLParser

_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
    "option": {"option"},
}
_CONTAINERS = {"ul", "table", "select"}


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    @property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, tag, classes="", key=None):
        return [
            node
            for node in self.descendants()
            if node.tag == tag
            and set(classes.split()) <= set(node.attributes.get("class", "").split())
            and key in (None, node.attributes.get("id"))
        ]

    def first(self, tag, classes="", key=None):
        return next(iter(self.all(tag, classes, key)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attributes):
        for node in reversed(self.open):
            if node.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(node.tag)
            if node.tag in _CONTAINERS | _IMPLICITLY_CLOSED_BY.get(tag, set()):
                break
        self.open[-1].children.append(Node(tag, attributes))
        if tag not in ("br", "meta"):
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
