"""Identify the slots of a site's wrapper that contain a page's article.

The wrapper is the primary signal: the *body* is the element whose own paragraphs contain the most non-template,
non-link text across the site's pages. Element names only weight that score and never prune the body's ancestors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from yieldmill.llm.furniture import BoilerplateMatch, naming_of
from yieldmill.llm.page_tokens import TEXT
from yieldmill.llm.wrappers import Term, Wrapper

# Elements that make up prose. Any other element is a *container*.
_PROSE_TAGS = frozenset(
    [TEXT, *"blockquote dd dl dt h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()]
)

# Weights for scoring a container as the body, based on where its text appears. The last applies only when there was
# no other page to compare against, which leaves the markup as the only signal.
_IN_TEMPLATE = 1 / 1024
_IN_FURNITURE = 1 / 64
_IN_RECORD = 1 / 8
_WITH_HEADLINE = 4
_MARKED_UP = 64


@dataclass(eq=False, slots=True)
class _Node:
    """A wrapper term and its context in the tree. `box` is the nearest container, which may be the node itself."""

    term: Term
    parent: _Node | None
    tag: str = ""
    naming: BoilerplateMatch = BoilerplateMatch.PLAIN
    box: _Node | None = None
    # Inherited from ancestors. A *record* is a repeated container; a *post* is a multi-part record, e.g. a comment.
    article: _Node | None = None
    is_marked_up: bool = False
    in_repeat: bool = False
    in_record: bool = False
    in_post: bool = False
    in_margin: bool = False
    headline: _Node | None = None
    trust: float = 1
    is_dropped: bool = False
    # Aggregated from descendants. `n_fresh` counts characters that are neither template nor link text.
    n_chars: int = 0
    n_varying: int = 0
    n_fresh: int = 0
    has_headline: bool = False
    has_main: bool = False
    # Statistics for a container's own prose, excluding nested containers.
    evidence: float = 0
    n_blocks: int = 0
    has_paragraphs: bool = False

    def upwards(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent


def article_blocks(wrapper: Wrapper) -> list[int]:
    """Return the article's block ids, given the site's wrapper after one `filled` page has been merged into it.

    The article is the `article` element enclosing the body or, failing that, the range from the headline to the end
    of the body. Boilerplate and containers that are identical across pages are excluded. All of the article's prose
    is kept, including headings that appear on every page and lists of links.
    """
    nodes = _collect_nodes(wrapper)
    if not (body := _find_body(nodes)):
        return []
    body_path = set(body.upwards())
    for node in nodes[1:]:
        node.is_dropped = node not in body_path and (
            node.parent.is_dropped or _is_boilerplate(node, body)
        )
        if (
            node.headline is node
            and "header" in node.box.term.label
            and (node.is_marked_up or node.has_headline)
        ):
            node.is_dropped = node.box.parent.is_dropped
    slots = [node for node in nodes if node.term.slot and not node.is_dropped]
    if body.article:
        content_nodes = _collect_subtrees(nodes, {body.article})
        return _collect_block_ids(node for node in slots if node in content_nodes)

    # The body may continue in sibling containers, such as a sequence of sections.
    siblings = {
        node
        for node in nodes
        if node.parent is body.parent and node.has_paragraphs and _are_alike(node, body)
    }
    content_nodes = _collect_subtrees(nodes, {body, *siblings})
    body_slots = [
        node
        for node in slots
        if node in content_nodes and (body.in_post or not node.in_post)
    ]
    if not (
        body_ids := _collect_block_ids(
            node for node in body_slots if node.n_varying or node.is_marked_up
        )
        or _collect_block_ids(body_slots)
    ):
        return []
    headline_ids = _collect_block_ids(
        node
        for node in slots
        if node.headline and (node.n_varying or node in content_nodes)
    )
    body_start = min(
        _collect_block_ids(node for node in body_slots if node.n_fresh),
        default=body_ids[0],
    )
    first = max(
        (block_id for block_id in headline_ids if block_id <= body_start),
        default=body_ids[0],
    )
    last = body_ids[-1]
    return [
        n
        for n in _collect_block_ids(
            node for node in slots if node in content_nodes or node.n_fresh
        )
        if first <= n <= last
    ]


def _collect_nodes(wrapper: Wrapper) -> list[_Node]:
    """Return the containers with text on this page, plus their prose nodes from any page. Parents precede children."""
    nodes = [root := _Node(Term("html", wrapper), None)]
    root.box = root
    for parent in nodes:
        children = (_create_child(parent, term) for term in parent.term.inner)
        nodes += [node for node in children if node.term.filled or node.box is not node]
    for node in nodes[:0:-1]:
        if node.term.slot:
            _update_text_stats(node)
        node.parent.n_chars += node.n_chars
        node.parent.n_varying += node.n_varying
        node.parent.n_fresh += node.n_fresh
        node.parent.has_headline |= node.has_headline
        node.parent.has_main |= node.has_main
    return nodes


def _create_child(parent: _Node, term: Term) -> _Node:
    tag, boilerplate_match = (
        ("", BoilerplateMatch.PLAIN)
        if term.is_group
        else (term.label.partition(" ")[0], naming_of(term.label))
    )
    node = _Node(term, parent, tag, boilerplate_match, has_main=tag == "main")
    node.box = parent.box if term.is_group or tag in _PROSE_TAGS else node
    node.article = node if tag == "article" else parent.article
    node.headline = node if tag == "h1" else parent.headline
    node.is_marked_up = parent.is_marked_up or tag in ("article", "main")
    node.in_margin = parent.in_margin or tag in ("aside", "footer", "nav")
    node.in_repeat = term.repeated or parent.in_repeat and parent.box is not parent
    node.in_record = parent.in_record or node.in_repeat and tag in ("article", "div")
    node.in_post = (
        parent.in_post or node.in_record and node.box is node and len(term.inner) > 1
    )
    return node


def _update_text_stats(node: _Node) -> None:
    slot, container = node.term.slot, node.box
    weight = (
        _IN_TEMPLATE
        if slot.is_template
        else _MARKED_UP if node.is_marked_up and not slot.is_compared else 1
    )
    container.evidence += weight * slot.n_unlinked
    container.n_blocks += len(slot.blocks)
    node.n_chars = slot.n_chars * node.term.filled
    if node.term.filled and not slot.is_template:
        node.n_varying, node.n_fresh, node.has_headline = (
            slot.n_chars,
            slot.n_unlinked,
            bool(node.headline),
        )
        container.has_paragraphs |= node.parent.tag == "p" and slot.n_unlinked > 0


def _find_body(nodes: list[_Node]) -> _Node | None:
    def score(container: _Node) -> float:
        is_low_confidence = container.trust < 1 or not container.n_fresh
        if (
            is_low_confidence
            and not container.is_marked_up
            and (container.n_blocks < 2 or container.in_margin)
        ):
            return 0
        return (
            container.evidence
            * container.trust
            * _IN_RECORD**container.in_record
            * _WITH_HEADLINE**container.has_headline
        )

    for node in nodes[1:]:
        # An element enclosing `main` or the headline is part of the page layout, even if it is named like boilerplate.
        is_layout = (
            node.has_main or node.has_headline and "header" not in node.term.label
        )
        node.trust = node.parent.trust * (
            _IN_FURNITURE
            if node.naming == BoilerplateMatch.FURNITURE and not is_layout
            else 1
        )
    body = max(
        (node for node in nodes if node.evidence and score(node)),
        key=score,
        default=None,
    )
    # A container among paragraphs, such as a long quotation or one of several sections, is part of a larger body.
    while (
        body
        and body.parent
        and (outer := body.parent.box).parent
        and outer.has_paragraphs
        and body.tag != "article"
    ):
        body = outer
    return body


def _is_boilerplate(node: _Node, body: _Node) -> bool:
    """Return whether the node is boilerplate. A definite name match suffices; a partial one needs wrapper evidence."""
    if node.naming == BoilerplateMatch.FURNITURE:
        return True
    if node.tag not in ("div", "section"):
        return False
    is_low_content = 5 * node.n_fresh < node.n_chars
    if body.article:
        return (
            is_low_content
            and node.naming == BoilerplateMatch.SUSPECT
            or not node.n_varying
            and node.term.inner[0].slot is not None
        )
    return is_low_content and (
        node.naming == BoilerplateMatch.SUSPECT or 5 * node.n_fresh <= node.n_varying
    )


def _are_alike(node: _Node, body: _Node) -> bool:
    return (
        node.tag == body.tag == "section"
        or node.term.label == body.term.label != body.tag
    )


def _collect_subtrees(nodes: list[_Node], roots: set[_Node]) -> set[_Node]:
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _collect_block_ids(slots: Iterable[_Node]) -> list[int]:
    return sorted(block_id for node in slots for block_id in node.term.slot.blocks)
