"""Forecast next-quarter revenue from each company's trend and seasonality, using a model pooled across companies."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lit,
    ln,
    when,
    zeroifnull,
)

from yieldmill.functions.numbers import positive_or_null
from yieldmill.models.store import save_model
from yieldmill.operators.merge import stack
from yieldmill.periods import Period
from yieldmill.session import checkpoint
from yieldmill.statements.fundamentals import lag_quarters, ytd_to_quarterly
from yieldmill.warehouse import Warehouse

MODEL_NAME = "revenue_forecast"

# Quarter-over-quarter changes beyond a factor of e are nearly always reporting errors.
_MAX_LOG_GROWTH = 1.0

# Iterative reweighting by 1 / error approximates least absolute deviations, which is robust to such outliers.
_REFITS = 2
_MIN_ERROR = 0.02


def build_examples(income: DataFrame) -> DataFrame:
    """Build point-in-time `features` and a next-quarter `label` for each company and quarter with positive revenue.

    Both are expressed as log growth: ln(revenue / previous quarter's revenue). The features are the company's
    seasonal mean growth for the coming quarter and its deviations from the seasonal mean in the last three.
    """

    def nullify_outliers(log_growth: Column) -> Column:
        return when(F.abs(log_growth) <= _MAX_LOG_GROWTH, log_growth)

    seasonal_window = (
        Window.partitionBy("stock_code", "quarter")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quarterly_df = (
        ytd_to_quarterly(income)
        .withColumn("level", ln(positive_or_null(col("revenue"))))
        .withColumns(
            {
                "label": lag_quarters("level", -1) - col("level"),
                "baseline": lag_quarters("revenue", 3),
                "actual": lag_quarters("revenue", -1),
            }
        )
        .withColumn("usual", avg(nullify_outliers(col("label"))).over(seasonal_window))
        .withColumn("surprise", nullify_outliers(col("label") - col("usual")))
    )
    features = [col("usual"), *(lag_quarters("surprise", n) for n in (1, 2, 3))]
    feature_vector = array_to_vector(array(*map(zeroifnull, features))).alias(
        "features"
    )
    examples = quarterly_df.select(
        "stock_code",
        "period_index",
        "level",
        "label",
        "baseline",
        "actual",
        feature_vector,
    )
    return examples.where("level IS NOT NULL")


def fit(examples: DataFrame) -> LinearRegressionModel:
    """Fit a robust linear model of next-quarter log growth. A prior of one all-zero example allows empty input."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("label"), array_to_vector(lit([0.0] * 4)).alias("features")
    )
    train_df = stack(
        examples.where(F.abs("label") <= _MAX_LOG_GROWTH).select("label", "features"),
        prior,
    )
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    for _ in range(_REFITS):
        error = greatest(F.abs(col("label") - col("prediction")), lit(_MIN_ERROR))
        model = regression.fit(
            model.transform(train_df).withColumn("weight", 1 / error).drop("prediction")
        )
    return model


def forecast_quarter(
    warehouse: Warehouse, income: DataFrame, target: Period
) -> DataFrame:
    """Forecast `target` revenue from earlier periods and return it with the prior-year baseline and actual value.

    A company needs positive revenue in both the previous quarter and the same quarter a year earlier. The model is
    saved with the median relative errors of the forecast and the baseline.
    """
    examples = checkpoint(build_examples(income))
    period_index = col("period_index")
    last_known_index = target.index - 1
    model = fit(examples.where(period_index < last_known_index))
    forecasts = model.transform(
        examples.where((period_index == last_known_index) & (col("baseline") > 0))
    ).select(
        "stock_code",
        exp(col("level") + col("prediction")).alias("forecast"),
        "baseline",
        "actual",
    )
    error_exprs = (
        f"percentile_approx(abs({name} / double(actual) - 1), 0.5) AS {name}_error"
        for name in ("forecast", "baseline")
    )
    metrics = (
        forecasts.where("actual > 0")
        .selectExpr("count(*) AS n_companies", *error_exprs)
        .first()
    )
    save_model(warehouse, MODEL_NAME, model, metrics.asDict())
    return forecasts
