"""Exact k-nearest-neighbour search in a low-dimensional unit cube, without a cross join.

1. Deduplicate identical points, keeping only as many ids as can appear in a result.
2. Sort along a Z-order curve and use adjacent rows to get an upper bound on each point's search radius.
3. Join each point to the grid cells within its radius, using a grid whose cell width is close to that radius.

Dense regions use fine grids and sparse regions coarse ones, so the average number of candidates per point is bounded.
A coarse cell can still hold most points. It is salted if an outlier searches it, and filtered out otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from yieldmill.operators.joins import join_summary
from yieldmill.session import checkpoint

# Grid level L has cells of width 2^-L. Finer levels would exceed double precision.
_FINEST_LEVEL = 52

# Upper bound on the number of skewed cells per level, which keeps their list small enough to broadcast.
_HOT_CELLS_PER_LEVEL = 4096


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    axes: Sequence[str],
    k: int,
    skew_threshold: int = 1 << 14,
) -> DataFrame:
    """Return each id's `k` nearest neighbours as `peer`, with their `distance` and 1-based rank `place`.

    Ties go to the lower id. Cells with at most `skew_threshold` distinct points are never salted; the threshold
    does not affect the result.
    """
    points = points.select(
        col(id_column).alias("id"),
        *(col(axis).alias(f"x{i}") for i, axis in enumerate(axes)),
    )
    axes = points.columns[1:]
    # One more than k, because each point also matches itself.
    n_nearest = k + 1
    distinct_points = checkpoint(
        _with_radius(_deduplicate_points(points, axes, n_nearest), axes, n_nearest)
    )
    neighbours = F.slice(
        F.filter("closest", lambda neighbour: neighbour["peer"] != col("id")), 1, k
    )
    matched = join_summary(
        points,
        _find_nearest_ids(distinct_points, axes, n_nearest, skew_threshold),
        axes,
    )
    exploded = matched.select("id", posexplode(neighbours).alias("at", "other"))
    return exploded.select(
        col("id").alias(id_column),
        (col("at") + 1).alias("place"),
        "other.peer",
        "other.distance",
    )


def salt_skewed_cells(
    queries: DataFrame, candidates: DataFrame, cell_keys: list[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column `part` to both sides, limiting each join key to roughly `rows_per_salt` candidates.

    Join the results on `cell_keys` and `part`. Cell counts use map-side aggregation, so the candidates in a skewed
    cell that no query searches are never shuffled.
    """
    skewed = checkpoint(
        candidates.groupBy(*cell_keys).count().where(col("count") > rows_per_salt)
    )
    queried = queries.join(broadcast(skewed), cell_keys).withColumn(
        "n_parts", ceil(col("count") / rows_per_salt)
    )
    required_salts = queried.select(*cell_keys, "n_parts").union(
        skewed.select(*cell_keys, lit(0))
    )
    salt_counts = broadcast(
        checkpoint(
            required_salts.groupBy(*cell_keys).agg(F.max("n_parts").alias("n_parts"))
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        filtered = (
            df.join(salt_counts, cell_keys, "left")
            .fillna(1, "n_parts")
            .where("n_parts > 0")
        )
        return filtered.withColumn("part", salt).drop("n_parts")

    all_salts = explode(sequence(lit(0), col("n_parts") - 1))
    return add_salt(queries, all_salts), add_salt(
        candidates, pmod(xxhash64(*candidates.columns), "n_parts")
    )


def _deduplicate_points(
    points: DataFrame, axes: Sequence[str], n_nearest: int
) -> DataFrame:
    """Return distinct points with their `n_nearest` lowest `ids`. Higher ids lose every tie, so are never neighbours."""
    rank = row_number().over(Window.partitionBy(*axes).orderBy("id"))
    lowest_ids = points.withColumn("place", rank).where(col("place") <= n_nearest)
    return lowest_ids.groupBy(*axes).agg(collect_list("id").alias("ids"))


def _distance(axes: Sequence[str], other: Column) -> Column:
    deltas = [col(axis) - other[axis] for axis in axes]
    return sqrt(sum(delta * delta for delta in deltas))


def _z_order(axes: Sequence[str]) -> Column:
    """Interleave the coordinate bits into a Z-order (Morton) code. Nearby points tend to have similar codes."""
    bits = 60 // len(axes)
    terms = (
        f"shiftleft(shiftright(bigint({axis} * {2**bits - 1}), {bit}) & 1, {bit * len(axes) + axis_index})"
        for axis_index, axis in enumerate(axes)
        for bit in range(bits)
    )
    return expr(" | ".join(terms))


def _with_radius(points: DataFrame, axes: Sequence[str], n_nearest: int) -> DataFrame:
    """Add a search `radius` covering at least `n_nearest` distinct points (or all of them) and its grid `level`."""
    ordered = points.withColumn("z", _z_order(axes)).repartitionByRange("z", *axes)
    window = (
        Window.partitionBy("stretch")
        .orderBy("z", *axes)
        .rowsBetween(-3 * n_nearest, 3 * n_nearest)
    )
    nearby = ordered.withColumn("stretch", spark_partition_id()).withColumn(
        "nearby", collect_list(struct(*axes)).over(window)
    )
    distances = sort_array(transform("nearby", lambda other: _distance(axes, other)))
    radius = coalesce(get(distances, n_nearest - 1), lit(float(len(axes))))
    level = least(
        greatest(ceil(-log2(col("radius") + 2.0**-60)), lit(0)), lit(_FINEST_LEVEL)
    )
    return nearby.select(*axes, "ids", radius.alias("radius")).withColumn(
        "level", level.cast("int")
    )


def _find_nearest_ids(
    points: DataFrame, axes: Sequence[str], n_nearest: int, skew_threshold: int
) -> DataFrame:
    """Return each distinct point's `n_nearest` nearest ids in `closest`, a sorted array of (`distance`, `peer`)."""
    level_counts = dict(points.groupBy("level").count().collect())
    levels = sorted(level_counts)
    cell_keys = ["level", *(f"cell_{axis}" for axis in axes)]

    def to_cell(coordinate: Column) -> Column:
        return floor(coordinate * F.pow(2.0, "level"))

    candidates = points.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        "level",
        *(to_cell(col(axis)).alias(f"cell_{axis}") for axis in axes),
        struct(*axes).alias("other"),
        "ids",
    )
    queries = points.drop("ids")
    padded_radius = col("radius") * (1 + 1e-9)
    for axis in axes:
        low = greatest(col(axis) - padded_radius, lit(0.0))
        high = least(col(axis) + padded_radius, lit(1.0))
        queries = queries.withColumn(
            f"cell_{axis}", explode(sequence(to_cell(low), to_cell(high)))
        )
    rows_per_salt = max(
        skew_threshold, sum(level_counts.values()) // _HOT_CELLS_PER_LEVEL
    )
    queries, candidates = salt_skewed_cells(
        queries, candidates, cell_keys, rows_per_salt
    )
    within_radius = (
        queries.join(candidates, [*cell_keys, "part"])
        .withColumn("distance", _distance(axes, col("other")))
        .where("distance <= radius")
        .select(*axes, "distance", explode("ids").alias("peer"))
    )
    rank = row_number().over(Window.partitionBy(*axes).orderBy("distance", "peer"))
    nearest = within_radius.withColumn("place", rank).where(col("place") <= n_nearest)
    return nearest.groupBy(*axes).agg(
        sort_array(collect_list(struct("distance", "peer"))).alias("closest")
    )
