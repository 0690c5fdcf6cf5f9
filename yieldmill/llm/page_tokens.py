"""Parse a web page into a balanced stream of block tags and text tokens for page alignment."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from yieldmill.functions.markup import decode_entities

TEXT, CLOSE = "#", "/"

# Block-level elements. Any other tag, known or not, is treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside audio blockquote button canvas caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav object ol optgroup "
    "option p pre search section select summary table td tfoot th thead tr ul video".split()
)
# Void or optional tags that only end the current block.
_BREAK_TAGS = frozenset("body col colgroup frame frameset head hr html tbody".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_LABEL_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden(?:=["']?\w*["']?)?(?=\s+[\w-]+=|\s*$)|display\s*:\s*none""",
    re.IGNORECASE,
)


def remembered(function: Callable, size: int = 4096) -> Callable:
    """Memoize with a bounded cache. Unlike `lru_cache`, it can be serialized to executors that lack this package."""
    cache = {}

    def wrapper(*args):
        if args not in cache:
            if len(cache) >= size:
                cache.clear()
            cache[args] = function(*args)
        return cache[args]

    return wrapper


class TextBlock(NamedTuple):
    text: str
    n_linked: int


class Page(NamedTuple):
    """A parsed page. Each token is a start-tag label, `CLOSE` or `TEXT`; `TEXT` tokens map to `blocks` in order."""

    tokens: tuple[str, ...]
    blocks: list[TextBlock]


def parse_page(html: str | None) -> Page:
    """Parse HTML, dropping scripts, styles, comments and elements without text, and closing unclosed elements."""
    parser = _PageParser()
    parts = _MARKUP_RE.split(html or "")
    for text, slash, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if name:
            parser.add_tag(name.lower(), attributes, bool(slash))
    parser.add_text(parts[-1])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.tokens: list[str] = []
        self.blocks: list[TextBlock] = []
        self.parts: list[str] = []
        self.names: list[str] = []
        self.labels: list[str] = []
        self.n_open: Counter[str] = Counter()
        # Number of open elements already emitted. An element is only emitted once it contains text.
        self.n_announced = 0
        self.n_linked = 0
        self.link_depth = None
        self.line_is_empty = True

    def add_text(self, text: str) -> None:
        self.parts.append(decode_entities(text))
        self.n_linked += len(text) * (self.link_depth is not None)
        self.line_is_empty &= text.isspace()

    def add_tag(self, name: str, attributes: str, is_end_tag: bool) -> None:
        if name == "a":
            self.link_depth = (
                None
                if is_end_tag or "href" not in attributes.lower()
                else len(self.names)
            )
        elif name == "br":
            self._break_line()
        elif name in _BLOCK_TAGS or name in _BREAK_TAGS:
            self._end_block()
            if is_end_tag and self.n_open[name]:
                self._close_down_to(
                    next(
                        i
                        for i in reversed(range(len(self.names)))
                        if self.names[i] == name
                    )
                )
            elif not is_end_tag and name in _BLOCK_TAGS:
                while self.names and (
                    self.names[-1] == "p"
                    or self.names[-1] in _IMPLIED_END_TAGS.get(name, ())
                ):
                    self._close_down_to(len(self.names) - 1)
                self.names.append(name)
                self.n_open[name] += 1
                self.labels.append(_build_element_label(name, attributes))

    def finish(self) -> Page:
        self._end_block()
        self._close_down_to(0)
        return Page(tuple(self.tokens), self.blocks)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph break."""
        if self.line_is_empty:
            self._end_block()
        self.parts.append(" ")
        self.line_is_empty = True

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.tokens += [*self.labels[self.n_announced :], TEXT]
            self.n_announced = len(self.labels)
            self.blocks.append(TextBlock(text, min(self.n_linked, len(text))))
        self.parts, self.n_linked = [], 0

    def _close_down_to(self, depth: int) -> None:
        for name in self.names[depth:]:
            self.n_open[name] -= 1
        del self.names[depth:], self.labels[depth:]
        if depth < (self.link_depth or 0):
            self.link_depth = None
        if self.n_announced > depth:
            self.tokens += [CLOSE] * (self.n_announced - depth)
            self.n_announced = depth


@remembered
def _build_element_label(name: str, attributes: str) -> str:
    """Build a label from the tag name, classes, id and role. Digits in attributes tend to vary by page and are removed."""
    names = " ".join(
        "".join(values) for values in _LABEL_ATTRIBUTE_RE.findall(attributes)
    )
    names = re.sub(r"\d+", "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names)).lower()
    return " ".join(
        [
            name,
            *sorted(
                {
                    *names.split(),
                    *["hidden"] * bool(_HIDDEN_ATTRIBUTE_RE.search(attributes)),
                }
            ),
        ]
    )
