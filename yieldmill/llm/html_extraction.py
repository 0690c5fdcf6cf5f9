"""Extract the main text of web pages with inferred wrappers, one per template.

Pages from the same host are assumed to share a *template*. A wrapper many times larger than any single page shows
that they don't, in which case they are grouped by layout and each group gets a wrapper. Wrappers are never truncated.

Every page contributes to its wrapper without being shuffled: each task aligns its input pages into partial wrappers,
which are then merged in two stages. This makes inference robust to skew across hosts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest as digest

from yieldmill.llm import wrappers
from yieldmill.llm.article import article_blocks
from yieldmill.llm.frames import unique_column_name
from yieldmill.llm.page_tokens import CLOSE, TEXT, Page, parse_page, remembered
from yieldmill.llm.words import chunk_texts
from yieldmill.llm.wrappers import Shape, Slot, Wrapper
from yieldmill.session import materialize_as_table

_PARTIAL_WRAPPER_SCHEMA = "template string, wrapper string, largest_page long"
_MERGE_BATCH_SIZE = 256

# A host has no common template if its wrapper's term count exceeds this multiple of its largest page's.
_NO_TEMPLATE_THRESHOLD = 16


class _InferredWrapper(NamedTuple):
    """A wrapper (None if the pages share no template) and the term count of the largest page."""

    wrapper: Wrapper | None
    largest_page: int


def extract_main_text(
    pages: DataFrame, site_wrappers: DataFrame | None = None
) -> DataFrame:
    """Replace each page's `html` with its article `text`. `site_wrappers` defaults to `infer_wrappers(pages)`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line. Pages are parsed in full, regardless of length or nesting depth.

    All rows and other columns are preserved, and null or empty `html` produces an empty string. If the host has no
    wrapper, or `url` is null or has no host, the wrapper is inferred from that page alone. Duplicate rows get the
    same text and do not affect the result for any page. Empty input produces empty output.
    """
    wrappers_df = (
        infer_wrappers(pages) if site_wrappers is None else site_wrappers
    ).select("template", "wrapper")
    host_col, wrapper_col, layout_col, layout_wrapper_col = (
        unique_column_name(pages, name)
        for name in ("host", "wrapper", "layout", "own_wrapper")
    )
    html = col("html").cast("string")
    joined = pages.join(
        wrappers_df.toDF(host_col, wrapper_col), _host() == col(host_col), "left"
    )
    if not wrappers_df.where("wrapper IS NULL").isEmpty():
        layout_key = _layout_key(
            col(host_col), when(isnotnull(host_col) & isnull(wrapper_col), html)
        )
        joined = joined.withColumn(host_col, layout_key).join(
            wrappers_df.toDF(layout_col, layout_wrapper_col),
            col(host_col) == col(layout_col),
            "left",
        )
        joined = joined.withColumn(
            wrapper_col, coalesce(wrapper_col, layout_wrapper_col)
        )
    text = arrow_udf(_extract, "string")(html, _url_hash(), wrapper_col)
    return joined.withColumn("text", text).drop(
        "html", host_col, wrapper_col, layout_col, layout_wrapper_col
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a `wrapper` for each `template`, serialized for `wrappers.loads`.

    A template is identified by its host. A host with a null wrapper has additional rows keyed by `<host>/<layout>`.
    The result is materialized, so Spark broadcasts it only if it is small.
    """
    columns = (
        _host().alias("template"),
        _url_hash().alias("address"),
        col("html").cast("string").alias("text"),
    )
    pages_with_host = pages.select(*columns).where("template != ''")
    host_wrappers = _build_wrappers(pages_with_host)
    mixed_layout_hosts = host_wrappers.where("wrapper IS NULL")
    if mixed_layout_hosts.isEmpty():
        return host_wrappers
    layout_key = _layout_key(col("template"), col("text"))
    return host_wrappers.union(
        _build_wrappers(
            pages_with_host.join(
                mixed_layout_hosts, "template", "left_semi"
            ).withColumn("template", layout_key)
        )
    )


def _host() -> Column:
    return lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )


def _url_hash() -> Column:
    return xxhash64(substring_index("url", "#", 1))


def _layout_key(host: Column, html: Column) -> Column:
    @arrow_udf("string")
    def hash_layouts(markups: pa.Array) -> pa.Array:
        return pa.array(
            [_layout(parse_page(x.as_py())) if x.is_valid else None for x in markups],
            pa.string(),
        )

    return concat(host, lit("/"), hash_layouts(html))


def _layout(page: Page) -> str:
    """Return a hash of the page's distinct root-to-element paths."""
    stack, path_hashes = [0], set()
    for token in page.tokens:
        if token == CLOSE:
            path_hashes.add(stack.pop())
        elif token != TEXT:
            stack.append(digest(token.encode(), stack[-1]))
    return f"{sum(path_hashes):x}"


def _build_wrappers(pages: DataFrame) -> DataFrame:
    partial_wrappers = pages.mapInArrow(
        _infer_partial_wrappers, _PARTIAL_WRAPPER_SCHEMA
    ).withColumn("part", floor(spark_partition_id() / _MERGE_BATCH_SIZE))
    merged_partials = partial_wrappers.groupBy("template", "part").applyInArrow(
        _merge_group, _PARTIAL_WRAPPER_SCHEMA
    )
    return materialize_as_table(
        merged_partials.groupBy("template")
        .applyInArrow(_merge_group, _PARTIAL_WRAPPER_SCHEMA)
        .select("template", "wrapper")
    )


_fold_cached = remembered(
    lambda tokens: wrappers.disassemble(wrappers.induce_wrapper(tokens)), 1024
)


def _build_page_wrapper(page: Page, url_hash: int) -> tuple[Shape, list[Slot]]:
    """Return the shape and slots of a wrapper inferred from a single page."""
    shape, base_slots = _fold_cached(page.tokens)
    page_hash = digest("\n".join([block.text for block in page.blocks]).encode())
    slots = []
    for base_slot in base_slots:
        texts, n_linked = zip(*[page.blocks[index] for index in base_slot.blocks])
        n_chars = sum(map(len, texts))
        slots.append(
            Slot(
                n_chars,
                n_chars - sum(n_linked),
                digest("\n".join(texts).encode()),
                url_hash,
                page_hash,
                base_slot.blocks,
            )
        )
    return shape, slots


def _infer_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partial wrapper per template for each chunk of pages.

    Pages with the same shape differ only in their slots, so each shape is aligned once.
    """
    for chunk in chunk_texts(batches, 32 << 20):
        shapes_by_template: dict[str, dict[Shape, list[Slot]]] = {}
        for template, url_hash, html in zip(
            chunk["template"].to_pylist(), chunk["address"], chunk["text"]
        ):
            shape, slots = _build_page_wrapper(
                parse_page(html.as_py()), url_hash.as_py()
            )
            shapes, slots = shapes_by_template.setdefault(template, {}), [
                Slot(*slot[:-1]) for slot in slots
            ]
            shapes[shape] = list(map(Slot.joined, shapes.get(shape, slots), slots))
        yield pa.concat_batches(
            _merge_partial_wrappers(
                name,
                (
                    _InferredWrapper(
                        wrappers.assemble(shape, shapes[shape]), len(shape)
                    )
                    for shape in sorted(shapes)
                ),
            )
            for name, shapes in shapes_by_template.items()
        )


def _merge_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.sort_by("wrapper").to_pylist())
    partial_wrappers = (
        _InferredWrapper(
            row["wrapper"] and wrappers.loads(row["wrapper"]), row["largest_page"]
        )
        for row in rows
    )
    yield _merge_partial_wrappers(key[0].as_py(), partial_wrappers)


def _merge_partial_wrappers(
    template: str, partial_wrappers: Iterable[_InferredWrapper]
) -> pa.RecordBatch:
    def merge_pair(acc: _InferredWrapper, other: _InferredWrapper) -> _InferredWrapper:
        max_page_terms = max(acc.largest_page, other.largest_page)
        if acc.wrapper is None or other.wrapper is None:
            return _InferredWrapper(None, max_page_terms)
        merged = wrappers.merge(acc.wrapper, other.wrapper)
        shares_template = (
            "/" in template
            or len(wrappers.disassemble(merged)[0])
            <= _NO_TEMPLATE_THRESHOLD * max_page_terms
        )
        return _InferredWrapper(merged if shares_template else None, max_page_terms)

    wrapper, max_page_terms = reduce(merge_pair, partial_wrappers)
    serialized = pa.array(
        [None if wrapper is None else wrappers.dumps(wrapper)], pa.string()
    )
    return pa.record_batch(
        {
            "template": [template],
            "wrapper": serialized,
            "largest_page": [max_page_terms],
        }
    )


def _extract(
    markups: pa.Array, addresses: pa.Array, site_wrappers: pa.Array
) -> pa.Array:
    cached_loads = remembered(wrappers.loads, 256)
    texts = []
    for html, url_hash, wrapper in zip(markups, addresses.to_pylist(), site_wrappers):
        page = parse_page(html.as_py())
        page_wrapper = wrappers.assemble(
            *_build_page_wrapper(page, url_hash), filled=True
        )
        aligned = (
            wrappers.merge(cached_loads(wrapper.as_py()), page_wrapper)
            if wrapper.is_valid
            else page_wrapper
        )
        texts.append(
            "\n\n".join(page.blocks[index].text for index in article_blocks(aligned))
        )
    return pa.array(texts, pa.string())
