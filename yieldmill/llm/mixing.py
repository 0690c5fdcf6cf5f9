"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from yieldmill.functions.arrays import drop_first, let
from yieldmill.session import materialize_as_table

# Approximate maximum number of rows a task emits per input row.
_FAN_OUT = 16


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share of the text, and return the rows in random order.

    See `repetition_rates` for the targets. A document's copy count is drawn from a Poisson distribution at its
    source's rate, by applying the inverse CDF to a hash of its id, its text and `seed`. The output keeps the input
    schema and is sorted by a second hash, so neither the rows nor their order depend on partitioning or retries.

    Null and empty texts have size zero but are sampled like other rows of their source. Rows with the same id and
    text get the same count. Null ids are allowed, and null is treated as its own source. Sampling is independent of
    text length, and texts are never truncated. Other columns are passed through, and empty input gives an empty result.
    """
    rates = repetition_rates(docs, weights, temperature, epochs)
    # Materialize so the planner knows the table's actual size and broadcasts it only if it is small.
    distributions = materialize_as_table(
        rates.where("rate > 0").select(
            "source", "rate", _poisson_cdf(col("rate")).alias("law")
        )
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.select(
        struct("*").alias("row"), _source().alias("origin"), sample_hash.alias("draw")
    )
    rows = rows.join(distributions, col("origin").eqNullSafe(col("source")))

    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = col("law.lowest") + F.size(
        F.filter("law.cdf", lambda cumulative_prob: cumulative_prob <= uniform)
    )
    rows_with_counts = rows.select("row", "draw", "rate", n_copies.alias("n_copies"))
    copies = _replicate_rows(
        rows_with_counts, distributions.agg(F.max("rate")).first()[0] or 0.0
    )
    sort_key = xxhash64("draw", col("copy").cast("int"))
    return copies.select("row", sort_key.alias("key")).orderBy("key").select("row.*")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text `size` in bytes, target `share` and sampling `rate` (mean copies per row) of each `source`.

    Shares are proportional to `weights`, and unlisted sources get zero. Without weights, shares are proportional to
    `size ** (1 / temperature)`, so a temperature above 1 favours small sources. A source with no text gets a share
    of zero. The expected size of the mixture is `epochs` times the size of the corpus.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or not temperature > 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature above 0."
        )
    size = coalesce(F.sum(octet_length("text")), lit(0))
    sources = docs.groupBy(_source().alias("source")).agg(size.alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "named string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        )
    sources = materialize_as_table(
        sources.selectExpr(
            "source", "size", "if(size > 0, coalesce(weight, 0), 0) AS weight"
        )
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * epochs * (total_size or 0), col("size")), lit(0.0)
    )
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def _replicate_rows(df: DataFrame, max_rate: float) -> DataFrame:
    """Replicate each row `n_copies` times, with the copy index in `copy`.

    A small source with a large weight can produce much of the mixture from a single file. To avoid skew, its rows
    are replicated in stages: each row represents a run of copies, which is split into shorter runs and repartitioned.
    """
    runs = df.withColumn("first", lit(0))
    if max_rate > _FAN_OUT:
        # Set the partition count explicitly: the data is small before replication, so AQE would coalesce it.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = col("rate") > _FAN_OUT
        hot_runs = runs.where(is_hot)
        for _ in range(math.ceil(math.log(max_rate, _FAN_OUT)) - 1):
            hot_runs = _split_runs(
                hot_runs, ceil(col("n_copies") / _FAN_OUT)
            ).repartition(n_partitions, "draw", "first")
        runs = runs.where(~is_hot).unionByName(hot_runs)
    return _split_runs(runs, lit(1)).select("row", "draw", col("first").alias("copy"))


def _split_runs(runs: DataFrame, length: Column) -> DataFrame:
    """Split each run of `n_copies` starting at index `first` into runs of at most `length` copies."""
    offsets = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1, length))
    updates = {
        "first": col("first") + col("skip"),
        "n_copies": least(length, col("n_copies") - col("skip")),
    }
    return runs.withColumn("skip", explode(offsets)).withColumns(updates).drop("skip")


def _source() -> Column:
    return col("source").cast("string")


def _poisson_cdf(rate: Column) -> Column:
    """Return a struct holding the Poisson `cdf` for counts starting at `lowest`.

    Both tails are truncated where their probability is below the resolution of a 53-bit sample. Probability masses
    are computed by recurrence and normalized afterwards, because `exp(-rate)` underflows at high rates.
    """
    min_count = greatest(floor(rate - 9 * sqrt(rate)), lit(0))
    counts = sequence(min_count + 1, ceil(rate + 9 * sqrt(rate)) + 20)
    masses = _scan_left(counts, 1.0, lambda mass, count: mass * rate / count)
    cumulative_masses = drop_first(
        _scan_left(masses, 0.0, lambda total, mass: total + mass)
    )
    cdf = let(
        cumulative_masses,
        lambda sums: transform(sums, lambda x: x / element_at(sums, -1)),
    )
    return struct(min_count.alias("lowest"), cdf.alias("cdf"))


def _scan_left(
    values: Column, initial: float, step: Callable[[Column, Column], Column]
) -> Column:
    """Return `initial` followed by each intermediate result of folding `values` with `step`."""
    start = array(lit(initial)).cast("array<double>")
    return aggregate(
        values,
        start,
        lambda acc, value: array_append(acc, step(element_at(acc, -1), value)),
    )
