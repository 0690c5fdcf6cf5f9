"""Extract the leading common factors from stock returns using singular value decomposition (SVD)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    try_divide,
)

from yieldmill.operators.calendar import build_market_days
from yieldmill.operators.matrices import top_singular_vectors
from yieldmill.prices.market import return_series
from yieldmill.schemas import FACTOR_LOADINGS, FACTOR_SERIES
from yieldmill.session import checkpoint
from yieldmill.warehouse import Warehouse


def extract_factors(
    warehouse: Warehouse, prices: DataFrame, n_factors: int = 3
) -> DataFrame:
    """Return each factor's singular value and the share of total squared returns that it explains.

    The matrix has one row per stock and one column per market date, with missing returns filled with 0. Each factor's
    unit-norm daily series is written to `factor_series` and each stock's exposure to `factor_loadings`; a return is
    approximated by the sum of their products. Signs are chosen so that each factor's total loading is non-negative.
    """
    series = checkpoint(return_series(prices))
    # Safe to collect to the driver: there is only one row per market date.
    daily_totals = (
        series.select(inline(arrays_zip("days", "returns")))
        .groupBy("days")
        .agg(F.sum("returns").alias("sum"), F.sum(col("returns") ** 2).alias("squares"))
        .toArrow()
    )
    days, sums, sums_of_squares = (column.to_numpy() for column in daily_totals.columns)
    singular_values, vectors = top_singular_vectors(
        series.drop("stock_code"), int(days.max(initial=0)) + 1, n_factors
    )
    vectors *= np.where(sums @ vectors[days] < 0, -1, 1)

    spark = prices.sparkSession
    factors_by_day = spark.createDataFrame(
        pa.table({"day_index": range(1, len(vectors) + 1), "values": vectors.tolist()})
    )
    dated_factors = build_market_days(prices).join(factors_by_day, "day_index", "left")
    daily_values = coalesce("values", lit([0.0] * n_factors))
    warehouse[FACTOR_SERIES].reload(
        _explode_factors(dated_factors, "record_date", daily_values, "value")
    )
    warehouse[FACTOR_LOADINGS].reload(
        _explode_factors(series, "stock_code", _project_returns(vectors), "loading")
    )
    factors = spark.createDataFrame(
        pa.table({"factor": range(1, n_factors + 1), "singular_value": singular_values})
    )
    explained_share = try_divide(
        col("singular_value") ** 2, lit(float(sums_of_squares.sum()))
    )
    return factors.select(
        col("factor").cast("int"),
        "singular_value",
        explained_share.alias("explained_share"),
    )


def _project_returns(vectors: np.ndarray) -> Column:
    """Return the dot product of a stock's returns with each factor vector."""

    @arrow_udf("array<double>")
    def project(days: pa.Array, returns: pa.Array) -> pa.Array:
        products = (
            vectors[days.flatten().to_numpy()] * returns.flatten().to_numpy()[:, None]
        )
        lengths = days.value_lengths().to_numpy()
        return pa.array(np.add.reduceat(products, lengths.cumsum() - lengths).tolist())

    return project("days", "returns")


def _explode_factors(
    df: DataFrame, key_col: str, values: Column, output_col: str
) -> DataFrame:
    return df.select(
        key_col, posexplode(values).alias("factor", output_col)
    ).withColumn("factor", col("factor") + 1)
