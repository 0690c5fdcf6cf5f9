"""Exact Jaccard self-join of word shingles, as a blocked product of the incidence matrix with its transpose.

`incidence` reduces the matrix and names the *anchors* under which rows can link. The rows of an anchor are dealt
into *strips* of bounded size, and a task multiplies two strips, a *tile*. It keeps the overlaps that reach what the
two sizes call for, and emits one edge per row, never the pairs. Strips follow the sizes of the sets, so a row is not
even sent to a strip whose sets are all too small or too large to link with it.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    ln,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from yieldmill.llm.arrays import RaggedArray
from yieldmill.llm.frames import select_id_and_text, exclude_doc_ids
from yieldmill.llm.incidence import build_incidence_rows
from yieldmill.llm.memory import release_memory
from yieldmill.llm.overlap import find_min_reachable_nodes, compute_weighted_overlaps
from yieldmill.operators.components import connected_components
from yieldmill.operators.joins import join_summary
from yieldmill.schemas import ddl
from yieldmill.session import materialize_as_table

# A row of this many bytes takes the room of one more row in a tile.
_ROW_BYTES = 8 << 10
_LARGE_TILE_ROWS = 32

_TILE_RESULT_TYPES = {
    "anchor": "long",
    "pattern": "binary",
    "node": "long",
    "root": "long",
    "n_links": "long",
}


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
    block_bytes: int = 4 << 20,
    tile_rows: int = 1024,
) -> DataFrame:
    """Per document: `doc_id`, `n_shingles` and `component_id`, the least id that its links lead to.

    Words are what lies between ASCII white space, with A-Z in lower case. A document's set holds its distinct runs
    of `width` words, or all its words as one if it has fewer. Two documents link if their sets have a Jaccard
    similarity of `threshold` or more; shingles are told apart by 52-bit hashes. `block_bytes` and `tile_rows` bound
    what a task holds at once. `count_links` adds `n_links`. That takes every tile of a group of near copies, which
    is quadratic in its size, whereas the components alone need no tile of rows that are already connected.

    A null or blank text has an empty set and links with nothing. Rows without an id are left out. Rows that repeat
    an id are compared and returned as separate documents. Texts are shingled whole, however long. Other columns are
    ignored, and an empty table gives an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be 1 or more, and the threshold above 0 and at most 1."
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    rows = build_incidence_rows(
        select_id_and_text(docs).where("doc_id IS NOT NULL"), width, bound, block_bytes
    )

    # Equal rows that link with one another, such as exact copies, are multiplied once, as one *pattern*.
    mutual = _meets_threshold(
        col("n_shared"), col("n_shingles"), col("n_shingles"), bound
    )
    own = concat_ws(":", "n_shingles", when(~mutual, col("row_id")), md5("columns"))
    rows = materialize_as_table(
        rows.withColumn("pattern", when(F.size("anchors") > 0, unhex(md5(own))))
    )
    active = rows.where("pattern IS NOT NULL")
    alike = active.groupBy("pattern", "n_shingles", "columns", "weights", "anchors")
    patterns = materialize_as_table(
        alike.agg(F.min("doc_id").alias("node"), count("*").alias("n_copies"))
    )

    members = patterns.withColumn("anchor", explode("anchors"))
    if count_links:
        found = _multiply_strips(
            assign_strips_by_size(
                members.withColumn("is_open", lit(True)), tile_rows, bound
            ),
            bound,
        )
    else:
        found = _build_component_edges(members, tile_rows, bound)
    roots = connected_components(found.selectExpr("node AS a", "root AS b"))
    grouped = patterns.join(roots, "node", "left").withColumn(
        "component_id", coalesce("root", "node")
    )
    added = ["component_id"]
    if count_links:
        links = found.groupBy("pattern").agg(F.sum("n_links").alias("n_links"))
        with_copies = expr("zeroifnull(n_links) + n_copies - 1")
        grouped = grouped.join(links, "pattern", "left").withColumn(
            "n_links", with_copies
        )
        added.append("n_links")
    linked = join_summary(active, grouped.select("pattern", *added), ["pattern"])
    alone = rows.where("pattern IS NULL").withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    return linked.select("doc_id", "n_shingles", *added).union(
        alone.select("doc_id", "n_shingles", *added)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the least `doc_id` of each component of `jaccard_join`. Rows go by their id; those without one stay."""
    return exclude_doc_ids(
        docs, jaccard_join(docs, width, threshold).where("doc_id != component_id")
    )


def assign_strips_by_size(
    members: DataFrame, tile_rows: int, bound: Fraction
) -> DataFrame:
    """Give each row a `strip` of its anchor, in the order of size, and as `partners` the strips that it must meet.

    Those are the strips with a set whose size allows a link. Rows for which `is_open` is false have strips of their
    own, which don't meet one another. A row that is alone within its range of sizes is left out.
    """
    kinds = {"open": col("is_open"), "settled": ~col("is_open")}
    rooms = (
        F.sum(chosen.cast("long") * _row_weight()).alias(kind)
        for kind, chosen in kinds.items()
    )
    sizes = members.groupBy("anchor", "n_shingles").agg(
        count("*").alias("n_rows"), *rooms
    )

    # An anchor has one row here per size. A frame needs constant bounds, so it runs over logarithms, rounded outwards.
    anchor = Window.partitionBy("anchor")
    reach = math.ceil(-1e6 * math.log(bound)) + 1
    by_ratio = anchor.orderBy(floor(1e6 * ln("n_shingles")))
    too_small, small_enough = (
        by_ratio.rangeBetween(Window.unboundedPreceding, end)
        for end in (-reach - 1, reach)
    )

    def in_range(name: str) -> tuple[Column, Column]:
        return zeroifnull(F.sum(name).over(too_small)), F.sum(name).over(small_enough)

    def layout(kind: str, base: Column) -> Column:
        low, high = (base + place for place in in_range(kind))
        strips = when(
            low < high, sequence(floor(low / tile_rows), floor((high - 1) / tile_rows))
        )
        start = base + F.sum(kind).over(anchor.orderBy("n_shingles")) - col(kind)
        return struct(
            start.alias("start"),
            col(kind).alias("room"),
            strips.otherwise(array()).alias("strips"),
        )

    bases = {
        "open": lit(0),
        "settled": ceil(F.sum("open").over(anchor) / tile_rows) * tile_rows,
    }
    n_below, n_up_to = in_range("n_rows")
    layouts = (
        layout(kind, base).alias(f"{kind}_layout") for kind, base in bases.items()
    )
    plans = sizes.select(
        "anchor", "n_shingles", (n_up_to - n_below).alias("n_near"), *layouts
    ).where("n_near > 1")

    own = expr("if(is_open, open_layout, settled_layout)")
    strip = floor((own["start"] + pmod(xxhash64("pattern"), own["room"])) / tile_rows)
    partners = expr(
        "concat(open_layout.strips, if(is_open, settled_layout.strips, array()))"
    )
    placed = join_summary(members, plans, ["anchor", "n_shingles"])
    return placed.select(
        *members.columns, strip.alias("strip"), partners.alias("partners")
    )


def _row_weight() -> Column:
    return expr(f"1 + octet_length(columns) DIV {_ROW_BYTES}")


def _meets_threshold(overlap, size, other_size, bound: Fraction):
    """Whether an overlap reaches what the two sizes call for; of columns or of arrays."""
    return (
        overlap * (bound.numerator + bound.denominator)
        >= (size + other_size) * bound.numerator
    )


def _build_component_edges(
    members: DataFrame, tile_rows: int, bound: Fraction
) -> DataFrame:
    """Edges that connect the rows just as all their links would.

    Every row first meets one strip of rows drawn from all over its anchor, which attaches most of a large group to one
    root. Those rows are *settled* among themselves, and only the others, which are *open*, have to meet all.
    """
    counts = members.groupBy("anchor").agg(
        count("*").alias("n_rows"), F.sum(_row_weight()).alias("room")
    )
    strips = join_summary(members, counts.where("n_rows > 1"), ["anchor"])
    n_strips = ceil(col("room") / tile_rows)
    strips = strips.withColumn("strip", pmod(F.hash("pattern"), n_strips))
    partners = sequence(lit(0), when(col("strip") == 0, n_strips - 1).otherwise(0))
    first = _multiply_strips(strips.withColumn("partners", partners), bound)
    sizes = first.groupBy("anchor", "root").count()
    largest = sizes.groupBy("anchor").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    settled = first.join(largest, ["anchor", "root"]).select(
        "anchor", "pattern", lit(True).alias("settled")
    )
    rest = (
        strips.where("strip > 0")
        .select(*members.columns)
        .join(settled, ["anchor", "pattern"], "left")
    )
    rest = materialize_as_table(
        rest.withColumn("is_open", isnull("settled")).drop("settled")
    )
    return first.union(
        _multiply_strips(assign_strips_by_size(rest, tile_rows, bound), bound)
    )


def _multiply_strips(strips: DataFrame, bound: Fraction) -> DataFrame:
    """Multiply each strip with its partners; a tile is named by its two strips, `low` and `high`."""
    tiles = strips.withColumn("other", explode("partners")).select(
        "anchor",
        least("strip", "other").alias("low"),
        greatest("strip", "other").alias("high"),
        F.filter("anchors", lambda anchor: anchor < col("anchor")).alias(
            "earlier_anchors"
        ),
        *("strip", "pattern", "node", "n_copies", "n_shingles", "columns", "weights"),
    )

    def multiply(tile: pa.Table) -> pa.Table:
        found = _multiply_tile(tile, bound)
        if len(tile) >= _LARGE_TILE_ROWS:
            release_memory()
        return found

    return materialize_as_table(
        tiles.groupBy("anchor", "low", "high").applyInArrow(
            multiply, ddl(_TILE_RESULT_TYPES)
        )
    )


def _multiply_tile(tile: pa.Table, bound: Fraction) -> pa.Table:
    """For each row with links in the tile: their number, and as `root` the least node of the low strip they lead to."""
    strips = tile["strip"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sides = tile.filter(strips == low), tile.filter(strips == high)
    sizes, nodes, copies = (
        [side[name].to_numpy() for side in sides]
        for name in ("n_shingles", "node", "n_copies")
    )
    weights = RaggedArray.from_binary(sides[0]["weights"], np.uint32).values.astype(
        np.float64
    )
    shared = compute_weighted_overlaps(
        *(RaggedArray.from_binary(side["columns"], np.uint64) for side in sides),
        weights,
    )
    linked = _meets_threshold(shared, sizes[0][:, None], sizes[1], bound)
    if low == high:
        np.fill_diagonal(linked, True)
    roots = find_min_reachable_nodes(linked, nodes[0])
    if low == high:
        np.fill_diagonal(linked, False)
    # A pair with several anchors in common counts under the first of them.
    counted = linked & (
        compute_weighted_overlaps(
            *(RaggedArray.from_lists(side["earlier_anchors"]) for side in sides)
        )
        == 0
    )
    results = zip(
        sides,
        roots,
        (counted @ copies[1], copies[0] @ counted),
        (linked.any(axis=1), linked.any(axis=0)),
    )
    tables = [
        pa.table(
            [side["anchor"], side["pattern"], side["node"], root, n],
            names=list(_TILE_RESULT_TYPES),
        ).filter(kept)
        for side, root, n, kept in results
    ]
    return tables[0] if low == high else pa.concat_tables(tables)
