"""One-step-ahead forecast of each state's weekly median price.

A single linear model, pooled across all series, predicts the next change in the log median. It captures
lagged responses to national price changes, and mean reversion towards the state's usual premium over the
national level after a shock or sampling noise.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile,
    sqrt,
)

from pricelake.functions.numbers import clip, ratio
from pricelake.schemas import STATE_MARKET_KEY, STATE_SERIES_KEY
from pricelake.storage.scratch import keep

BASELINE_WINDOW_WEEKS = 9
# Clipping bounds, in log price, for weekly changes and for deviations from the baseline level.
MAX_TYPICAL_CHANGE = 0.1
MAX_TYPICAL_GAP = 0.04
# Residuals below this get equal weight; larger ones are downweighted to approximate least absolute error.
SMALL_RESIDUAL_THRESHOLD = 0.01
IRLS_ITERATIONS = 2
# L2 regularisation strength, roughly equivalent to one typical training example.
RIDGE_PENALTY = 0.01

FEATURES = (
    "missed_move",
    "momentum",
    "gap",
    "gap_if_thin",
    "gap_beyond_ordinary",
    "skew",
)


def forecast_weekly_median(weekly_stats: DataFrame, test_from: date) -> DataFrame:
    """Train on weekly stats before ``test_from`` (a Monday) and forecast each week from then on using earlier weeks."""
    features_df = keep(_build_features(weekly_stats))
    predicted_change = _fit(features_df.filter(col("week") < lit(test_from)))
    return features_df.filter(col("week") >= lit(test_from)).select(
        *STATE_MARKET_KEY,
        "actual_price",
        "baseline_price",
        (
            col("baseline_price").cast("double") * exp(clip(predicted_change, 25.0))
        ).alias("forecast_price"),
    )


def _build_features(weekly_stats: DataFrame) -> DataFrame:
    """Build the target ``move`` and features known before the week began, skipping the first week of each series."""
    series_window = Window.partitionBy(*STATE_SERIES_KEY).orderBy("week")

    def lag(column: Column | str) -> Column:
        return F.lag(column).over(series_window)

    series = weekly_stats.withColumns(
        {
            "move": ln(ratio("median_price", lag("median_price"))),
            "support": least("n_observations", coalesce(lag("n_observations"), lit(0))),
        }
    )
    premium = ln("median_price") - col("national_level")
    baseline_premium = percentile(premium, 0.5).over(
        series_window.rowsBetween(1 - BASELINE_WINDOW_WEEKS, 0)
    )
    midhinge = (col("p25_price") + col("p75_price")) / 2
    return (
        series.join(_compute_national_index(series), ["week", "product"])
        .withColumn("distance", baseline_premium - premium)
        .select(
            *STATE_MARKET_KEY,
            "move",
            col("median_price").alias("actual_price"),
            lag("median_price").alias("baseline_price"),
            (col("national_level_before") - lag("national_level")).alias("missed_move"),
            "momentum",
            lag("distance").alias("gap"),
            (lag("distance") / sqrt(lag("n_observations"))).alias("gap_if_thin"),
            (lag("distance") - clip(lag("distance"), MAX_TYPICAL_GAP)).alias(
                "gap_beyond_ordinary"
            ),
            clip(lag(ln(ratio(midhinge, "median_price"))), MAX_TYPICAL_GAP).alias(
                "skew"
            ),
        )
        .filter(col("baseline_price").isNotNull())
    )


def _compute_national_index(series: DataFrame) -> DataFrame:
    """Compute a chained index per product from within-state changes, so a changing mix of states does not shift it."""
    mean_change = ratio(
        F.sum(clip(col("move"), MAX_TYPICAL_CHANGE) * col("support")), F.sum("support")
    )
    national_changes = series.groupBy("week", "product").agg(
        coalesce(mean_change, lit(0.0)).alias("national_move")
    )
    product_window = Window.partitionBy("product").orderBy("week")
    return national_changes.select(
        "week",
        "product",
        F.sum("national_move").over(product_window).alias("national_level"),
        F.sum("national_move")
        .over(product_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("national_level_before"),
        F.lag("national_move").over(product_window).alias("momentum"),
    )


def _fit(train_df: DataFrame) -> Column:
    """Return the predicted ``move`` from iteratively reweighted ridge regression, which is solvable at any sample size."""
    prediction = lit(0.0)
    for _ in range(IRLS_ITERATIONS):
        weight = 1 / greatest(
            F.abs(col("move") - prediction), lit(SMALL_RESIDUAL_THRESHOLD)
        )
        moment_exprs = [
            f"zeroifnull(sum(weight * {row} * {column}))"
            for row in FEATURES
            for column in (*FEATURES, "move")
        ]
        moments = np.reshape(
            train_df.withColumn("weight", weight).selectExpr(*moment_exprs).first(),
            (len(FEATURES), -1),
        )
        coefficients = np.linalg.solve(
            moments[:, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:, -1]
        )
        prediction = sum(
            col(name) * float(value) for name, value in zip(FEATURES, coefficients)
        )
    return prediction
