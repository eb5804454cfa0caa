"""Logistic regression for the probability that a station's price has changed since the previous visit."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    ln,
    unix_date,
)

from pricelake.analytics.histories import with_previous_visit
from pricelake.models.linear import feature_vector, linear_score
from pricelake.operators.aggregates import conditional_counts
from pricelake.operators.quantiles import to_thousandths
from pricelake.schemas import OBSERVATION_KEY
from pricelake.storage.scratch import keep

MARKET_LOOKBACK_DAYS = 4
FEATURES = ("time_away", "station_habit", "market_unrest", "ends_in_nine")


def predict_price_change_probability(valid_df: DataFrame, test_from: date) -> DataFrame:
    """Train on repeat visits before ``test_from`` and predict ``change_probability`` for the remaining ones."""
    features_df = _build_features(valid_df)
    is_training = col("observed_on") < lit(test_from)
    train_df = features_df.filter(is_training).select(
        col("changed").cast("double").alias("label"), feature_vector(FEATURES)
    )
    if train_df.isEmpty():
        test_df = features_df.limit(0)
        log_odds = lit(0.0)
    else:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        test_df = features_df.filter(~is_training)
        log_odds = linear_score(model, FEATURES)
    probability = 1 / (1 + exp(-log_odds))
    return test_df.select(
        *OBSERVATION_KEY,
        "previous_on",
        "changed",
        probability.alias("change_probability"),
    )


def _build_features(valid_df: DataFrame) -> DataFrame:
    """Build the ``changed`` label for each repeat visit, with features from strictly earlier days."""
    # Repartition by station once so the per-product and cross-product windows share a single shuffle.
    visits = (
        with_previous_visit(
            valid_df.select(*OBSERVATION_KEY, "sale_price").repartition("tax_id")
        )
        .filter(col("previous_on").isNotNull())
        .withColumn("changed", col("sale_price") != col("previous_price"))
    )
    history_window = _preceding_days_window(["tax_id"], Window.unboundedPreceding)
    visit_features = keep(
        visits.select(
            *OBSERVATION_KEY,
            "previous_on",
            "changed",
            ln(datediff("observed_on", "previous_on")).alias("time_away"),
            _smoothed_log_odds(
                count_if("changed").over(history_window),
                count("*").over(history_window),
            ).alias("station_habit"),
            (to_thousandths("previous_price") % 100 >= 90)
            .cast("double")
            .alias("ends_in_nine"),
        )
    )
    daily_counts = conditional_counts(
        visit_features,
        {"n_changed": col("changed"), "n": lit(True)},
        ["product", "observed_on"],
    )
    lookback_window = _preceding_days_window(["product"], -MARKET_LOOKBACK_DAYS)
    market_log_odds = _smoothed_log_odds(
        F.sum("n_changed").over(lookback_window), F.sum("n").over(lookback_window)
    )
    market_features = daily_counts.select(
        "product",
        "observed_on",
        coalesce(market_log_odds, lit(0.0)).alias("market_unrest"),
    )
    return visit_features.join(keep(market_features), ["product", "observed_on"])


def _preceding_days_window(keys: list[str], start: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("observed_on"))
        .rangeBetween(start, -1)
    )


def _smoothed_log_odds(n_changed: Column, n_total: Column) -> Column:
    """Return the log odds of a change, adding a pseudocount of three per class to stabilise small samples."""
    return ln((n_changed + 3) / (n_total - n_changed + 3))
