"""Predict expected station prices using an additive log-price model with shrinkage.

The prediction is the state's weekly market level plus brand, city, station and station-product
effects. Each effect is the mean residual after the coarser effects, shrunk towards zero for small
groups, so an unseen station falls back to its city and brand effects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    substring,
    when,
)

from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.marts.validation import has_plausible_price
from pricelake.operators.joins import join_group_aggregates
from pricelake.schemas import (
    OBSERVATION_KEY,
    STATE_MARKET_KEY,
    STATE_SERIES_KEY,
    STATION_SERIES_KEY,
)
from pricelake.storage.scratch import Scratch

HOLDOUT_ID_PREFIXES = ("0", "1", "2")
# Shrinkage strength: the number of zero-effect pseudo-observations added to each group.
PRIOR_WEIGHT = 1.0

OUTLET_KEY = ("tax_id", "product", "brand", *LOCALITY_COLUMNS)


def predict_expected_prices(observations: DataFrame, sweeps: int = 2) -> DataFrame:
    """Predict ``expected_price`` for each plausible market observation, excluding ``held_out`` rows from training."""
    scratch = Scratch(observations.sparkSession)
    is_held_out = substring("observation_id", 1, 1).isin(*HOLDOUT_ID_PREFIXES)
    prices = scratch.keep(
        observations.filter(has_plausible_price())
        .fillna({"brand": ""})
        .select(
            *OUTLET_KEY,
            "week",
            "observed_on",
            "sale_price",
            is_held_out.alias("held_out")
        )
    )
    # Held-out rows stay in every group so they get a prediction, but their null target does not affect the fit.
    prices = prices.withColumn("y", when(~col("held_out"), ln("sale_price")))
    global_mean = lit(prices.agg(avg("y")).first()[0]).cast("double")
    with_premium = prices.withColumn("premium", lit(0.0))
    for _ in range(sweeps):
        levels = scratch.keep(
            _fit_market_levels(
                _aggregate_residuals(with_premium, STATE_MARKET_KEY, "premium"),
                global_mean,
            )
        )
        outlet_residuals = scratch.keep(
            _aggregate_residuals(
                prices.join(levels, list(STATE_MARKET_KEY)), OUTLET_KEY, "level"
            )
        )
        premiums = scratch.keep(_fit_outlet_premiums(outlet_residuals))
        # Use a shuffle hash join with the premiums as the build side to avoid a sort or a broadcast.
        with_premium = prices.join(premiums.hint("shuffle_hash"), list(OUTLET_KEY))
    expected_price = exp(col("level") + col("premium")).alias("expected_price")
    predictions = with_premium.join(levels, list(STATE_MARKET_KEY)).filter(
        global_mean.isNotNull()
    )
    return predictions.select(
        *OBSERVATION_KEY, "sale_price", "held_out", expected_price
    )


def _aggregate_residuals(
    df: DataFrame, keys: Sequence[str], fitted_column: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("y").alias("n"), F.sum(col("y") - col(fitted_column)).alias("total")
    )


def _fit_market_levels(market_residuals: DataFrame, global_mean: Column) -> DataFrame:
    fitted = market_residuals.withColumn("fit", global_mean)
    for keys in (
        ["product"],
        ["week", "product"],
        STATE_SERIES_KEY,
        ["week", "product"],
        STATE_MARKET_KEY,
    ):
        fitted = _add_effect_via_window(fitted, keys)
    return fitted.select(*STATE_MARKET_KEY, col("fit").alias("level"))


def _fit_outlet_premiums(outlet_residuals: DataFrame) -> DataFrame:
    fitted = outlet_residuals.withColumn("fit", lit(0.0))
    for keys in (["brand"], LOCALITY_COLUMNS):
        fitted = _add_effect_via_join(fitted, keys)
    for keys in (["tax_id"], STATION_SERIES_KEY):
        fitted = _add_effect_via_window(fitted, keys)
    return fitted.select(*OUTLET_KEY, col("fit").alias("premium"))


def _add_effect_via_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a group effect to ``fit`` using a window. Suits small groups whose size is bounded by the date range."""
    group_window = Window.partitionBy(*keys)
    return _update_fit(
        df,
        F.sum(_residual()).over(group_window)
        / (F.sum("n").over(group_window) + PRIOR_WEIGHT),
    )


def _add_effect_via_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a group effect to ``fit`` using an aggregate and a join. Suits skewed keys that may cover many stations."""
    effects = df.groupBy(*keys).agg(
        (F.sum(_residual()) / (F.sum("n") + PRIOR_WEIGHT)).alias("effect")
    )
    return _update_fit(join_group_aggregates(df, effects, keys), col("effect")).drop(
        "effect"
    )


def _residual() -> Column:
    return col("total") - col("n") * col("fit")


def _update_fit(df: DataFrame, effect: Column) -> DataFrame:
    return df.withColumn("fit", col("fit") + coalesce(effect, lit(0.0)))
