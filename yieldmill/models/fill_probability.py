"""Predict the probability that a dividend gap is filled quickly, using only data available before the ex-date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    last,
    lit,
    ln,
    when,
    zeroifnull,
)

from yieldmill.dividends import recovery
from yieldmill.models.store import save_model
from yieldmill.operators.merge import stack
from yieldmill.operators.timeline import stock_date_window, build_timeline
from yieldmill.prices.series import filter_valid_closes
from yieldmill.schemas import STOCK_EX_DATE
from yieldmill.session import checkpoint
from yieldmill.warehouse import Warehouse

MODEL_NAME = "fill_probability"

# Maximum number of trading days for a fill to count as fast.
HORIZON = 20

# Features are bounded so that a mistyped price can't dominate the fit. Missing values default to 0.
FEATURES = {
    "no_target": "int(target IS NULL)",
    "climb": "tanh(10 * climb)",
    "climb_in_daily_moves": "tanh(climb / (10 * coalesce(daily_move, 0.01) + 0.001))",
    "not_trading": "int(datediff(ex_dividend_date, last_traded) > 7)",
    "track_record": "(2 * n_fast_before - n_before) / (n_before + 3)",
}


def build_labelled_events(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the label and `features` for each stock and ex-date followed by at least `HORIZON` market dates.

    A dividend's recovery window ends before the next ex-date, so `track_record` does not leak future data.
    """
    outcomes = (
        recovery.filter_within_price_history(
            recovery.compute_recoveries(yields, prices)
        )
        .where(col("ex_day.day_index") + HORIZON <= col("ex_day.n_market_days"))
        .groupBy(*STOCK_EX_DATE, "ex_day.day_index")
        .agg(
            (count_if(col("trading_days") <= HORIZON) > 0).alias("filled_fast"),
            F.min("pre_ex_dividend_close_price").cast("double").alias("target"),
            F.max("rights_dividend_value").cast("double").alias("dividend"),
        )
    )
    history_window = (
        Window.partitionBy("stock_code")
        .orderBy("ex_dividend_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    events = outcomes.join(
        _get_state_before_ex_date(yields, prices), list(STOCK_EX_DATE)
    ).withColumns(
        {
            "n_before": count("*").over(history_window),
            "n_fast_before": count_if("filled_fast").over(history_window),
            # Required rise from the expected opening price, as a fraction of the last close.
            "climb": expr(
                "try_divide(target + dividend, coalesce(last_close, target)) - 1"
            ),
        }
    )
    features = array(
        *(zeroifnull(expr(feature)).cast("double") for feature in FEATURES.values())
    )
    return events.select(
        *STOCK_EX_DATE,
        "day_index",
        "filled_fast",
        array_to_vector(features).alias("features"),
    )


def _get_state_before_ex_date(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the last close, last traded date and mean absolute log return strictly before each stock's ex-dates."""
    ex_dates = yields.select(
        *STOCK_EX_DATE, col("ex_dividend_date").alias("record_date")
    )
    close = col("close_price")
    history_window = stock_date_window().rowsBetween(Window.unboundedPreceding, -1)
    timeline = build_timeline(filter_valid_closes(prices), ex_dates).withColumn(
        "last_close", last(close, True).over(history_window)
    )
    return timeline.select(
        *STOCK_EX_DATE,
        "last_close",
        F.max(when(close.isNotNull(), col("record_date")))
        .over(history_window)
        .alias("last_traded"),
        avg(F.abs(ln(close / col("last_close"))))
        .over(history_window)
        .alias("daily_move"),
    ).where("ex_dividend_date IS NOT NULL")


def fit(events: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a ridge logistic regression. A prior of one all-zero example per class allows empty or single-class input."""
    prior = events.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("filled_fast"),
        array_to_vector(lit([0.0] * len(FEATURES))).alias("features"),
    )
    train_df = stack(events, prior).select(
        "features", col("filled_fast").cast("double").alias("label")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.02, tol=1e-4, predictionCol="probability"
    )
    return regression.fit(train_df)


def score_later_dividends(
    warehouse: Warehouse, yields: DataFrame, prices: DataFrame, cutoff: date
) -> DataFrame:
    """Train on events whose outcome window ended before `cutoff`, and score the ex-dates on or after it.

    The model is saved with its ROC AUC and Brier score on the held-out events.
    """
    events = checkpoint(build_labelled_events(yields, prices))
    n_train_days = (
        prices.where(col("record_date") < cutoff)
        .select("record_date")
        .distinct()
        .count()
    )
    model = fit(events.where(col("day_index") + HORIZON <= n_train_days))
    predictions = model.transform(events.where(col("ex_dividend_date") >= cutoff))
    save_model(
        warehouse,
        MODEL_NAME,
        model,
        _evaluate_predictions(
            predictions.withColumn("label", col("filled_fast").cast("double"))
        ),
    )
    return predictions.select(*STOCK_EX_DATE, "filled_fast", "probability")


def _evaluate_predictions(predictions: DataFrame) -> dict:
    metrics = predictions.selectExpr(
        "count(*) AS n_events",
        "count_if(filled_fast) AS n_fast",
        "avg(pow(probability - label, 2)) AS brier_score",
    ).first()
    has_both_classes = 0 < metrics.n_fast < metrics.n_events
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
