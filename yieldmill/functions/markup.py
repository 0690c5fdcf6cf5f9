"""Lenient HTML parser for extracting elements and text from fetched pages, which are not well-formed XML.

Tag names are case-insensitive, attributes may use any quoting style, end tags may be missing, and tags inside
comments and scripts are ignored. Each page is scanned once for only the tags the caller requests, and a stack
tracks their nesting to any depth.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from yieldmill.functions.text import WHITE_SPACE
from yieldmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags with optional end tags, mapped to (sibling tags that implicitly close them, enclosing tags).
_CELL_CLOSE_RULE = ("td", "th"), ("table",)
_IMPLICIT_CLOSE_RULES = {
    "td": _CELL_CLOSE_RULE,
    "th": _CELL_CLOSE_RULE,
    "tr": (("tr",), ("table",)),
    "li": (("li",), ("ul", "ol")),
}
_IMPLICIT_CLOSE_RULES["option"] = ("option",), ("select",)

# These patterns behave the same in Python and Java. They use possessive quantifiers to prevent backtracking.
_NAME_END = r"(?![^\s/>])"
_IN_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = rf"<(?>!--.*?(?:-->|$)|script\b.*?(?:</script\s*>|$)|style\b.*?(?:</style\s*>|$)|[/!?]?[a-z]{_IN_TAG}>?)"
_ANY_MARKUP = re.compile(f"(?is){_MARKUP}")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


class Element:
    """An HTML element. Its content is a slice of `pieces`, the page fragments between the parsed tags."""

    def __init__(self, name: str, attributes: str, pieces: list[str]):
        self.name = name
        self.attributes = attributes
        self.children = []
        self.pieces = pieces
        self.start = len(pieces)
        self.stop = None

    def find(
        self, *names: str, having: tuple[str, str] | None = None, nested: bool = True
    ) -> Iterator[Element]:
        """Yield matching descendants in document order; if `nested` is false, yield only the outermost matches.

        With `having=(attribute, token)`, an element matches only if that attribute contains the whole token.
        """
        stack = self.children[::-1]
        while stack:
            element = stack.pop()
            if is_match := element.name in names and (
                not having or element._lists(*having)
            ):
                yield element
            if nested or not is_match:
                stack += element.children[::-1]

    def first(
        self, name: str, index: int = 0, having: tuple[str, str] | None = None
    ) -> Element | None:
        return next(islice(self.find(name, having=having), index, None), None)

    def text(self) -> str:
        """Return the text content with tags removed, entities decoded and whitespace preserved."""
        content = "<i>".join(self.pieces[self.start : self.stop])
        return (
            "".join(map(decode_entities, _ANY_MARKUP.split(content)))
            if "<" in content
            else decode_entities(content)
        )

    def cell(self) -> str | None:
        return self.text().strip(WHITE_SPACE) or None

    def _lists(self, attribute: str, token: str) -> bool:
        values = (
            "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.attributes)
            if name.lower() == attribute
        )
        return token in next(values, "").split()


def parse(page: str, *names: str) -> Element:
    """Parse a page into a tree of the elements with the given tag names; all other tags are treated as content."""
    pieces: list[str] = []
    stack = [Element("", "", pieces)]
    depths_by_tag = {name: [0] for name in names}

    def close_to_depth(depth: int) -> None:
        while depth and len(stack) > depth:
            stack[-1].stop = len(pieces)
            depths_by_tag[stack.pop().name].pop()

    tag_pattern = f"</?(?:{'|'.join(names)}){_NAME_END}"
    for preceding_content, tag_prefix, attributes in re.findall(
        f"(?is)({_until(tag_pattern)})(?:({tag_pattern})({_IN_TAG})>?)?", page, re.ASCII
    ):
        pieces.append(preceding_content)
        name, is_end_tag = tag_prefix.lstrip("</").lower(), tag_prefix.startswith("</")
        if name in _IMPLICIT_CLOSE_RULES:
            sibling_depth, parent_depth = [
                max([depths_by_tag[tag][-1] for tag in tags])
                for tags in _IMPLICIT_CLOSE_RULES[name]
            ]
            close_to_depth(sibling_depth if sibling_depth > parent_depth else 0)
        elif is_end_tag:
            close_to_depth(depths_by_tag[name][-1])
        if name and not is_end_tag:
            depths_by_tag[name].append(len(stack))
            stack.append(Element(name, attributes, pieces))
            stack[-2].children.append(stack[-1])
    return stack[0]


def table_rows(
    page: str, index: int = 0, having: tuple[str, str] | None = None
) -> list[list[Element]] | None:
    """Return the cells of each row of the matching table at `index` in document order, or None if there is none."""
    table = parse(page, "table", "tr", "td", "th").first("table", index, having)
    return table and [
        list(row.find("td", "th", nested=False))
        for row in table.find("tr", nested=False)
    ]


def decode_entities(text: str) -> str:
    """Decode HTML5 entities. Overlong numeric references are truncated first to avoid Python's integer digit limit."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def map_pages(pages: Column, parser: Callable[[str], object], sql_type: str) -> Column:
    """Apply `parser` to each page using an Arrow UDF; return null for a null page."""
    spark_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def read_html(batch: pa.Array) -> pa.Array:
        chunks = (
            pa.array([parser(page.as_py()) if page.is_valid else None], arrow_type)
            for page in batch
        )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic to prevent filter pushdown, which would parse every page twice.
    return read_html.asNondeterministic()(pages)


def has_table(pages: Column, index: int) -> Column:
    """Check whether `table_rows` would find a table at `index`. Only counts start tags, and runs in the JVM."""
    start_tag_pattern = f"<table{_NAME_END}"
    return pages.rlike(
        rf"(?is)\A(?>{_until(start_tag_pattern)}{start_tag_pattern}{_IN_TAG}){{{index + 1}}}"
    )


def _until(stop_pattern: str) -> str:
    """Build a regex that consumes text and complete tags up to the first match of `stop_pattern`."""
    return f"(?:[^<]++|(?!{stop_pattern})(?:{_MARKUP}|<))*+"
