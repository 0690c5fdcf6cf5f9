"""A minimal DOM built on Python's HTML parser, used as an independent reference for page parsing."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def find(self, *tags):
        """Return all descendants matching any of the given tags, in document order."""
        matches = []
        for child in self.content:
            if isinstance(child, Element):
                matches += [child] * (child.tag in tags) + child.find(*tags)
        return matches

    def has(self, attribute, token):
        return token in (self.attributes.get(attribute) or "").split()

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.content
        )

    @property
    def cell(self):
        return self.text.strip() or None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].content.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].content.append(data)


def parse_html(text):
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return builder.open[0]
