"""Infer a union-free regular expression that matches all of a site's pages (Crescenzi, Mecca and Merialdo, 2001).

A *wrapper* is a sequence of terms, each a text slot, an element containing a sequence, or a group of terms. A term
may be optional, repeated or both; there is no alternation. The first page gives the initial wrapper, and every other
page is aligned with it: text mismatches turn a slot into a field, and tag mismatches make terms repeated or optional.
Wrappers align with one another in the same way, so parts of a site can be learned independently and merged.

Pages may be nested arbitrarily deep, so tree traversals use explicit stacks to avoid Python's recursion limit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from yieldmill.llm.page_tokens import CLOSE, TEXT
from yieldmill.llm.sequences import find_longest_common_subsequence, find_tandem_repeats

# A group's label lists its terms' labels in parentheses. This special label marks an unordered group.
_ANY_ORDER = "(*)"


class Slot(NamedTuple):
    """Statistics for a text slot. Observing the same page again does not change them.

    `n_chars` and `n_unlinked` are maxima across pages. `text`, `address` and `page` are hashes of the slot's text,
    the page's URL and the page's full text; each becomes None once two observations differ. `blocks` holds the
    indices of the slot's text blocks in the current page.
    """

    n_chars: int = 0
    n_unlinked: int = 0
    text: int | None = None
    address: int | None = None
    page: int | None = None
    blocks: tuple[int, ...] = ()

    @property
    def is_compared(self) -> bool:
        """Whether the slot was seen on distinct pages. Duplicate pages and refetches of one URL do not count."""
        return self.address is None and self.page is None

    @property
    def is_template(self) -> bool:
        return self.text is not None and self.is_compared

    def joined(self, other: Slot) -> Slot:
        hashes = (
            left if left == right else None
            for left, right in zip(self[2:5], other[2:5])
        )
        return Slot(*map(max, self[:2], other[:2]), *hashes, self.blocks + other.blocks)


class Term(NamedTuple):
    """A node in a wrapper. `filled` is true if the current page has text in this term."""

    label: str
    inner: tuple[Term, ...] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False
    filled: bool = False

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("


Wrapper = tuple[Term, ...]

# A wrapper without its slots: (label, child count, optional, repeated) for each term, in preorder.
Shape = tuple[tuple[str, int, bool, bool], ...]

# A trampolined generator, which yields its recursive calls and is sent their results.
_Descent = Generator["_Descent", object, object]


def induce_wrapper(tokens: Iterable[str]) -> Wrapper:
    """Build a wrapper from one token stream, collapsing tandem repeats. Only `blocks` is populated in its slots."""
    labels, sequences, n_blocks = [], [[]], 0
    for token in tokens:
        if token == TEXT:
            sequences[-1].append(Term(TEXT, slot=Slot(blocks=(n_blocks,))))
            n_blocks += 1
        elif token == CLOSE:
            element = Term(labels.pop(), _fold_repeats(sequences.pop()))
            sequences[-1].append(element)
        else:
            labels.append(token)
            sequences.append([])
    return _fold_repeats(sequences[0])


def merge(left: Wrapper, right: Wrapper) -> Wrapper:
    """Return a wrapper that matches every page matched by either input."""
    return _run_trampoline(_merge(left, right))


def disassemble(wrapper: Wrapper) -> tuple[Shape, list[Slot]]:
    shape = []
    slots = []
    stack = list(reversed(wrapper))
    while stack:
        term = stack.pop()
        shape.append((term.label, len(term.inner), term.optional, term.repeated))
        slots += [term.slot] if term.slot else []
        stack += reversed(term.inner)
    return tuple(shape), slots


def assemble(shape: Shape, slots: Sequence[Slot], filled: bool = False) -> Wrapper:
    stack, slots = [], reversed(slots)
    for label, n_children, optional, repeated in reversed(shape):
        children = tuple(stack.pop() for _ in range(n_children))
        stack.append(
            Term(
                label,
                children,
                None if children else next(slots),
                optional,
                repeated,
                filled,
            )
        )
    return tuple(reversed(stack))


def dumps(wrapper: Wrapper) -> str:
    return json.dumps(disassemble(wrapper), separators=(",", ":"))


def loads(text: str) -> Wrapper:
    shape, slots = json.loads(text)
    return assemble(shape, [Slot(*slot[:5]) for slot in slots])


def render(wrapper: Wrapper) -> str:
    """Render the wrapper as an expression, such as `<h1>#field</h1>(<p>#field</p>)+`."""
    parts, stack = [], list(reversed(wrapper))
    while stack:
        if isinstance(term := stack.pop(), str):
            parts.append(term)
            continue
        pieces = (
            ["#field" if term.slot.text is None else "#constant"]
            if term.slot
            else term.inner
        )
        if term.inner and not term.is_group:
            pieces = [f"<{term.label}>", *pieces, f"</{term.label.split()[0]}>"]
        if quantifier := ("", "?", "+", "*")[term.optional + 2 * term.repeated]:
            pieces = ["(", *pieces, ")", quantifier]
        stack += reversed(pieces)
    return "".join(parts)


def _run_trampoline(generator: _Descent):
    call_stack, result = [generator], None
    while call_stack:
        try:
            call_stack.append(call_stack[-1].send(result))
            result = None
        except StopIteration as exc:
            call_stack.pop()
            result = exc.value
    return result


def _merge(left: Wrapper, right: Wrapper) -> _Descent:
    if labels_match := _labels(left) == _labels(right):
        pairs = zip(left, right)
    else:
        pairs = _align(
            _group_single_occurrences(left, right),
            _group_single_occurrences(right, left),
            (_opening_key, _label),
        )
    merged = []
    for a, b in pairs:
        merged.append(
            (yield from _unify(a, b)) if a and b else (a or b)._replace(optional=True)
        )
    return tuple(merged) if labels_match else (yield _generalize_optional_runs(merged))


def _unify(a: Term, b: Term) -> _Descent:
    children, slot = (
        ((), a.slot.joined(b.slot))
        if a.slot
        else ((yield _merge(a.inner, b.inner)), None)
    )
    return Term(
        a.label,
        children,
        slot,
        a.optional or b.optional,
        a.repeated or b.repeated,
        a.filled or b.filled,
    )


def _unify_all(terms: Sequence[Term]) -> _Descent:
    if not (middle := len(terms) // 2):
        return terms[0]
    return (
        yield _unify(
            (yield _unify_all(terms[:middle])), (yield _unify_all(terms[middle:]))
        )
    )


def _generalize_optional_runs(terms: list[Term]) -> _Descent:
    """Collapse a long run of optional terms with few distinct labels into `(a?b?c?)*`.

    Headings, paragraphs and lists can appear in any order, so listing every order would grow the wrapper without bound.
    """
    result = []
    for optional, run in groupby(terms, lambda term: term.optional):
        run, terms_by_label = list(run), {}
        stack = list(reversed(run)) if optional else []
        while stack:
            if (term := stack.pop()).is_group:
                stack += reversed(term.inner)
            else:
                terms_by_label.setdefault(term.label, []).append(term)
        if optional and (
            len(run) > 2 * len(terms_by_label)
            or len(run) > 1
            and _ANY_ORDER in _labels(run)
        ):
            children = []
            for label in sorted(terms_by_label):
                children.append(
                    (yield _unify_all(terms_by_label[label]))._replace(optional=True)
                )
            run = [
                Term(
                    _ANY_ORDER,
                    tuple(children),
                    None,
                    True,
                    True,
                    any(term.filled for term in children),
                )
            ]
        result += run
    return tuple(result)


def _label(term: Term) -> str:
    return term.label


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _opening_key(term: Term) -> Hashable:
    """Return a term's matching key. Unnamed `div` and `td` elements are distinguished by their first child's label."""
    return (
        (term.label, term.inner[0].label) if term.label in ("div", "td") else term.label
    )


def _fold_repeats(terms: list[Term]) -> Wrapper:
    """Collapse tandem repeats, shortest period first, since collapsing those can expose longer repeats."""
    keys, period = list(map(_opening_key, terms)), 1
    while 2 * period <= len(terms):
        repeats = list(find_tandem_repeats(keys, period))
        for start, stop in reversed(repeats):
            pattern = [
                _run_trampoline(_unify_all(terms[start + offset : stop : period]))
                for offset in range(period)
            ]
            terms[start:stop] = [
                (_make_group(pattern) if period > 1 else pattern[0])._replace(
                    repeated=True
                )
            ]
        keys, period = (
            (list(map(_opening_key, terms)), 1) if repeats else (keys, period + 1)
        )
    return tuple(terms)


def _make_group(terms: Sequence[Term]) -> Term:
    return Term(
        f"({','.join(_labels(terms))})",
        tuple(terms),
        filled=any(term.filled for term in terms),
    )


def _group_single_occurrences(terms: Wrapper, other: Wrapper) -> Wrapper:
    """Group the runs of terms that match a repeated group in `other`."""
    patterns = dict.fromkeys(
        tuple(_labels(term.inner))
        for term in other
        if term.is_group and term.label != _ANY_ORDER
    )
    labels, grouped, start = tuple(_labels(terms)), [], 0
    sizes = sorted({len(pattern) for pattern in patterns}, reverse=True)
    while start < len(terms):
        size = next(
            (size for size in sizes if labels[start : start + size] in patterns), 0
        )
        grouped.append(
            _make_group(terms[start : start + size]) if size else terms[start]
        )
        start += size or 1
    return tuple(grouped)


def _align(
    left: Wrapper, right: Wrapper, key_funcs: Sequence[Callable]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align terms in order by the first key function, then the gaps by the next. Unmatched terms pair with None."""
    if not (key_funcs and left and right):
        yield from [*((term, None) for term in left), *((None, term) for term in right)]
        return
    left_start = right_start = 0
    for i, j in find_longest_common_subsequence(
        list(map(key_funcs[0], left)), list(map(key_funcs[0], right))
    ):
        yield from _align(left[left_start:i], right[right_start:j], key_funcs[1:])
        yield left[i], right[j]
        left_start, right_start = i + 1, j + 1
    yield from _align(left[left_start:], right[right_start:], key_funcs[1:])
