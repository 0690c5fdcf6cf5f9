"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join, using native Spark expressions.

Two lines are one edit apart if and only if deleting a character from both at the same position, or from only the
longer one, makes them equal. Each line therefore emits its deletion *variants* as hashed join keys that include the
position. All lines sharing a key are within the edit distance threshold, so each is compared only with the earliest.

A line has one variant per character and almost none of them match, so variants are generated coarse to fine. A line
that shares a prefix or suffix with another first deletes each half, then each segment of a half that matched, and
finally each character of a segment that matched. This pruning causes no false negatives, because lines that are
equal outside one character are also equal outside any segment containing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    left,
    levenshtein,
    lit,
    octet_length,
    overlay,
    posexplode,
    reverse,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from yieldmill.functions.arrays import let
from yieldmill.llm.frames import split_by_bloom_filter, unique_column_name
from yieldmill.operators.joins import join_summary
from yieldmill.session import materialize_as_table

_WHITESPACE = " \t\r\x0b\x0c"


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, count_column: str = "n_removed_lines"
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, and record the number removed in `count_column`.

    A line is removed if any earlier line, retained or not, is within `max_edits` character insertions, deletions or
    substitutions. Each edit beyond the first multiplies the cost by the line length. Lines are split on "\\n" and
    compared after trimming ASCII whitespace. Blank lines are retained. Lines are ordered by `doc_id` (nulls first),
    then by line number. All lines of up to `max_edits` characters, such as a single brace, match each other, so only
    the first is retained; for source code, set `max_edits` to 0.

    No rows are dropped: null text stays null, and text with all lines removed becomes empty. Rows with the same id
    and text are treated as one document and get the same result; different texts with the same id are ordered
    deterministically. Texts and lines are never truncated for comparison. Other columns are passed through, and
    empty input gives an empty result.
    """
    if max_edits < 0:
        raise ValueError("max_edits can't be negative.")
    doc_key_col = unique_column_name(docs, "owner")
    line_nums_col = unique_column_name(docs, "numbers")
    by_document = repeated_lines(docs, max_edits).groupBy(
        "place.document.doc_id", "place.document.version"
    )
    removals = by_document.agg(collect_set("place.number").alias(line_nums_col))
    removals = removals.select(
        struct("doc_id", "version").alias(doc_key_col), line_nums_col
    )
    joined = docs.join(removals, _document_key() == col(doc_key_col), "left")

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), F.size(lines) - 1), line_nums_col),
            lambda n: lines[n],
        )

    cleaned = array_join(let(split("text", "\n"), filter_lines), "\n")
    return joined.withColumns(
        {
            "text": when(col(line_nums_col).isNull(), col("text")).otherwise(cleaned),
            count_column: coalesce(array_size(line_nums_col), lit(0)),
        }
    ).drop(doc_key_col, line_nums_col)


def repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the position (`place`) of each line `dedup_lines` removes. For most lines, only hashes are shuffled."""
    line = col("line")
    affix_keys = array_distinct(
        flatten(transform(_edit_variants(line, max_edits), _prefix_suffix_keys))
    )
    fingerprints = materialize_as_table(
        _explode_lines(docs).select(
            "place", xxhash64(line).alias("digest"), affix_keys.alias("ends")
        )
    )
    first_seen = materialize_as_table(
        fingerprints.groupBy("digest", "ends").agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
    )
    repeated = first_seen.where("n > 1")
    exact_duplicates = (
        split_by_bloom_filter(fingerprints, repeated, "digest")[0]
        .join(repeated, ["digest", "ends"])
        .where("place != first")
    )
    if not max_edits:
        return exact_duplicates.select("place")
    candidates = materialize_as_table(
        _filter_shared_keys(
            first_seen.select(col("first").alias("place"), explode("ends").alias("key"))
        )
    )
    candidate_docs, _ = split_by_bloom_filter(
        docs, candidates.select("place.document.doc_id")
    )
    lines = materialize_as_table(
        _explode_lines(candidate_docs).join(candidates, "place", "left_semi").distinct()
    )
    return exact_duplicates.select("place").union(
        _find_near_duplicates(lines, max_edits)
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier line. The input lines must be distinct."""
    edited_lines = lines.select(
        "place", explode(_edit_variants(col("line"), max_edits)).alias("gap")
    )
    variants = edited_lines.withColumn("key", lit(0)).withColumn(
        "surplus", explode(lit([0, 1]))
    )
    for n_segments in (
        lit(2),
        ceil(sqrt(F.length("gap") - col("surplus") + 1)).cast("int"),
    ):
        variants = _filter_shared_keys(
            variants.select("place", inline(_segment_deletion_keys(n_segments)))
        )
    variants = materialize_as_table(
        variants.select("place", explode(_character_deletion_keys()).alias("key"))
    )

    groups = (
        variants.groupBy("key")
        .agg(F.min("place").alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    pairs = (
        join_summary(variants, groups, ["key"])
        .where("earliest < place")
        .select("place", "earliest")
        .distinct()
    )
    line_pairs = pairs.join(lines, "place").join(
        lines.toDF("earliest", "earlier_line"), "earliest"
    )
    return line_pairs.where(
        _is_within_edit_distance(col("line"), col("earlier_line"), max_edits)
    ).select("place")


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with a position (`place`) that sorts in corpus order."""
    texts = docs.select(_document_key().alias("document"), "text")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = btrim("line", lit(_WHITESPACE))
    return lines.select(
        struct("document", "number").alias("place"), trimmed.alias("line")
    ).where("line != ''")


def _filter_shared_keys(variants: DataFrame) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    shared_keys = materialize_as_table(
        variants.groupBy("key").count().where("count > 1").select("key")
    )
    return split_by_bloom_filter(variants, shared_keys, "key")[0].join(
        shared_keys, "key", "left_semi"
    )


def _edit_variants(line: Column, max_edits: int) -> Column:
    """Generate all variants with `max_edits - 1` edits applied. A newline is a wildcard for zero or one character."""

    def expand_edits(text: Column) -> Column:
        def add_wildcard(position: Column) -> Column:
            return array(
                *(
                    overlay(text, lit("\n"), position, lit(n_replaced))
                    for n_replaced in (0, 1)
                )
            )

        return flatten(transform(sequence(lit(1), F.length(text) + 1), add_wildcard))

    variants = array(line)
    for _ in range(max_edits - 1):
        variants = array_distinct(flatten(transform(variants, expand_edits)))
    return variants


def _prefix_suffix_keys(text: Column) -> Column:
    """Build blocking keys from the length bucket and the prefix or suffix. Texts one edit apart share at least one.

    Prefixes and suffixes are sliced by byte to avoid counting characters, and never extend past the midpoint.
    """

    def build_keys(length: Column) -> Column:
        raw = text.cast("binary")
        size = shiftright(length, 3) * 4
        return array(
            xxhash64(lit(0), substring(raw, 1, size)),
            xxhash64(lit(1), substring(raw, -size, size)),
        )

    return let(
        F.length(text),
        lambda length: concat(build_keys(length), build_keys(length - 1)),
    )


def _segment_deletion_keys(n_segments: Column) -> Column:
    """For each segment of `gap`, return a `key` that hashes everything outside it, and the segment as the next `gap`.

    Boundaries are based on the shorter line of a pair, so a line with a `surplus` character includes it in every gap.
    """
    text, surplus = col("gap"), col("surplus")

    def build_variants(length: Column) -> Column:
        def build_variant(index: Column) -> Column:
            start, stop = (
                floor(length.cast("long") * n / n_segments).cast("int")
                for n in (index, index + 1)
            )
            prefix = left(text, start)
            suffix = substr(text, stop + surplus + 1)
            return struct(
                xxhash64("key", length, index, prefix, suffix).alias("key"),
                substr(text, start + 1, stop + surplus - start).alias("gap"),
                surplus.alias("surplus"),
            )

        return transform(sequence(lit(0), n_segments - 1), build_variant)

    return let(F.length(text) - surplus, build_variants)


def _character_deletion_keys() -> Column:
    """Build a key per single-character deletion from `gap` and, if `surplus` is 0, a no-deletion key per position."""

    def build_keys(n_deleted: int) -> Column:
        def hash_variant(_: Column, position: Column) -> Column:
            return xxhash64(
                "key",
                position,
                left("gap", position),
                substr("gap", position + n_deleted + 1),
            )

        return transform(
            array_repeat(lit(0), F.length("gap") + 1 - n_deleted), hash_variant
        )

    return when(col("surplus") == 0, concat(build_keys(1), build_keys(0))).otherwise(
        build_keys(1)
    )


def _is_within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """Check the edit distance. Spark's `levenshtein` is quadratic, so strip the common prefix and suffix first."""

    def strip_prefix_and_reverse(pair: Column) -> Column:
        def extend_prefix(acc: Column, step: Column) -> Column:
            return when(
                left(pair[0], acc + step) == left(pair[1], acc + step), acc + step
            ).otherwise(acc)

        steps = F.filter(
            lit([1 << bit for bit in range(29, -1, -1)]),
            lambda step: step <= octet_length(pair[0]),
        )
        prefix_length = aggregate(steps, lit(0), extend_prefix)
        return let(
            prefix_length,
            lambda n: transform(pair, lambda text: reverse(substr(text, n + 1))),
        )

    stripped_pair = let(
        let(array(line, other), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    return let(
        stripped_pair, lambda pair: levenshtein(pair[0], pair[1], max_edits) >= 0
    )
