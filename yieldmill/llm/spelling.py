"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

One edit changes a word's letter counts by an L1 distance of at most two, and its length by at most one. Words of each
length are therefore indexed in a k-d tree over their letter counts, which is queried with words of the same length
and words one letter longer. Candidate pairs are then verified letter by letter.

The top levels of each tree partition the words into *cells*. A word is indexed in one cell (as a *resident*) and
queries the few cells whose bounding boxes are in range (as a *visitor*). Each task builds and searches the subtree
for one cell. A skewed cell with too many residents or visitors, e.g. from a large set of anagrams, is split into
tiles, so the work per task does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from yieldmill.llm.arrays import run_offsets
from yieldmill.llm.letter_tree import (
    LetterTree,
    count_vectors,
    encode_letter_occurrences,
)
from yieldmill.llm.one_edit import OneEditIndex
from yieldmill.operators.joins import join_summary
from yieldmill.session import materialize_as_table

# ASCII letters plus the Latin-1 range that contains the accented letters.
LETTERS = "A-Za-zÀ-ÿ"

_LINK_SCHEMA = "word string, n long, near string, near_n long"
_TILE_KEYS = ["length", "cell", "resident_part", "visitor_part"]

# Approximate sample size, in letters, for building the routing trees. Affects load balancing only, not results.
_SAMPLED_LETTERS = 1 << 20


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Uses the much faster `lower` for pure ASCII, the only input for which it is correct."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` `LETTERS`, with A-Z lowercased.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all(
        col("text").cast("string"), lit(f"[{LETTERS}]{{{min_length:d},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, dominance: int = 5, cell_letters: int = 1 << 18
) -> DataFrame:
    """Group spelling variants, returning each `word` with its count `n`, `form`, `root`, `n_near` and `form_n`.

    `n_near` is the number of neighbors at edit distance 1 (see `find_one_edit_pairs`). `form` is the most frequent
    neighbor, with ties broken by code-point order, and `form_n` is its count. Both are null unless `form_n` is at
    least `dominance` times `n`. `root` is the last word in the chain of `form` links and identifies the group.

    Counts of duplicate words are summed. Null words, empty words and words without a positive count are dropped,
    and other columns are ignored. An empty vocabulary gives an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so dominance must be above 1"
        )
    words = _distinct_words(vocabulary)
    links = _find_links(words, cell_letters)
    symmetric_links = array(
        struct("word", "near", "near_n"),
        expr("(near AS word, word AS near, n AS near_n)"),
    )
    best_neighbor = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
        "best"
    )
    neighbor_stats = (
        links.select(inline(symmetric_links))
        .groupBy("word")
        .agg(count("*").alias("n_near"), best_neighbor)
    )
    is_variant = -col("best.rarity") >= dominance * col("n")
    forms = materialize_as_table(
        words.join(neighbor_stats, "word", "left").select(
            "word",
            when(is_variant, col("best.near")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_variant, -col("best.rarity")).alias("form_n"),
        )
    )
    grouped = forms.join(_resolve_roots(forms, dominance), "word", "left")
    return grouped.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, cell_letters: int = 1 << 18
) -> DataFrame:
    """Return the unique (`word`, `near`) pairs that differ by one inserted, deleted or substituted code point.

    Each pair includes its counts `n` and `near_n`. A task holds about `cell_letters` letters of indexed words and as
    many of query words. Duplicate and invalid rows are handled as in `group_spellings`.
    """
    return _find_links(_distinct_words(vocabulary), cell_letters)


def _distinct_words(vocabulary: DataFrame) -> DataFrame:
    counts = (
        vocabulary.where("word != ''")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return materialize_as_table(counts.where("n > 0"))


def _resolve_roots(forms: DataFrame, dominance: int) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, which bounds its length, and each self-join halves that length.
    """
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    max_count_ratio = forms.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    for _ in range(int(math.log(max_count_ratio, dominance)).bit_length()):
        next_hop = roots.join(roots.toDF("root", "next"), "root", "left")
        roots = materialize_as_table(
            next_hop.select("word", coalesce("next", "root").alias("root"))
        )
    return roots


def _find_links(words: DataFrame, cell_letters: int) -> DataFrame:
    routed = materialize_as_table(
        _route_to_cells(words, _build_routing_trees(words, cell_letters))
    )
    side_filters = {"resident": col("resides"), "visitor": ~col("resides")}
    n_parts = {
        name: ceil(count_if(on_side) * col("length") / cell_letters)
        for name, on_side in side_filters.items()
    }
    cell_sizes = routed.groupBy("length", "cell").agg(
        *(n.alias(f"n_{name}_parts") for name, n in n_parts.items())
    )
    tiled = join_summary(
        routed, cell_sizes.where("n_resident_parts > 0"), ["length", "cell"]
    )
    for name, on_side in side_filters.items():
        n = col(f"n_{name}_parts")
        parts = when(on_side, array(pmod(xxhash64("word"), n))).otherwise(
            sequence(lit(0), n - 1)
        )
        tiled = tiled.withColumn(f"{name}_part", explode(parts))
    # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
    n_tiles = (
        cell_sizes.agg(F.sum(expr("n_resident_parts * n_visitor_parts"))).first()[0]
        or 1
    )
    tiles = (
        tiled.select(*_TILE_KEYS, "resides", "word", "n")
        .repartition(n_tiles, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(_search_tile, _LINK_SCHEMA)


def _build_routing_trees(
    words: DataFrame, cell_letters: int
) -> dict[int, tuple[np.ndarray, LetterTree]]:
    """Return the axes and routing tree (top k-d tree levels) for each word length that needs more than one cell."""
    n_letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    sample_step = n_letters // _SAMPLED_LETTERS + 1
    sample = (
        words.where(pmod(F.hash("word"), lit(sample_step)) == 0)
        .select("word")
        .toArrow()
    )
    routing_trees = {}
    for length, rows in _group_by_length(sample):
        leaf_size = max(cell_letters // (length * sample_step), 8)
        if len(rows) > leaf_size:
            occurrences = encode_letter_occurrences(_to_code_points(rows, length))
            axes = np.unique(occurrences)
            routing_trees[length] = axes, LetterTree.build(
                count_vectors(occurrences, axes), leaf_size, tight=False
            )
    return routing_trees


def _route_to_cells(
    words: DataFrame, routing_trees: dict[int, tuple[np.ndarray, LetterTree]]
) -> DataFrame:
    """Emit each word once for the (`length`, `cell`) that indexes it (`resides` is true) and once per cell it queries."""
    broadcast_trees = words.sparkSession.sparkContext.broadcast(routing_trees)

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_length, rows in (
            group for batch in batches for group in _group_by_length(batch)
        ):
            occurrences = encode_letter_occurrences(_to_code_points(rows, word_length))
            for length, surplus, shortfall in (
                (word_length, 0, 0),
                (word_length, 1, 1),
                (word_length - 1, 1, 0),
            ):
                indices, cells = np.arange(len(rows)), np.zeros(len(rows), int)
                if length in broadcast_trees.value:
                    axes, tree = broadcast_trees.value[length]
                    indices, cells = tree.search(
                        count_vectors(occurrences, axes), surplus, shortfall
                    )
                routing_cols = {
                    "length": np.full(len(indices), length),
                    "resides": np.full(len(indices), not surplus),
                }
                yield pa.record_batch(
                    {
                        **routing_cols,
                        "cell": cells,
                        **{x: rows[x].take(indices) for x in ("word", "n")},
                    }
                )

    return words.mapInArrow(
        route_batches, "length long, resides boolean, cell long, word string, n long"
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    indexed = tile.filter(tile["resides"]).sort_by("word")
    indexed_code_points = _to_code_points(indexed, tile["length"][0].as_py())
    query_groups = [
        (rows, _to_code_points(rows, length))
        for length, rows in _group_by_length(tile.filter(pc.invert(tile["resides"])))
    ]

    def build_links(
        queries: pa.Table, query_indices: np.ndarray, match_indices: np.ndarray
    ) -> pa.Table:
        sides = queries.take(query_indices), indexed.take(match_indices)
        return pa.table(
            [side[name] for side in sides for name in ("word", "n")],
            ["word", "n", "near", "near_n"],
        )

    links = [build_links(indexed, *np.empty((2, 0), int))]
    if len(indexed):
        occurrences = [
            encode_letter_occurrences(code_points).ravel()
            for _, code_points in [(indexed, indexed_code_points), *query_groups]
        ]
        index = OneEditIndex(
            indexed_code_points, np.unique(np.concatenate(occurrences))
        )
        links += (
            build_links(queries, *pairs)
            for queries, code_points in query_groups
            for pairs in index.matches(code_points)
        )
    return pa.concat_tables(links)


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = pc.utf8_length(rows["word"]).to_numpy()
    order = np.argsort(lengths, kind="stable")
    bounds = run_offsets(lengths[order])
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield int(lengths[order[start]]), rows.take(order[start:stop])


def _to_code_points(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    return np.frombuffer(
        "".join(rows["word"].to_pylist()).encode("utf-32-le"), "<u4"
    ).reshape(-1, length)
