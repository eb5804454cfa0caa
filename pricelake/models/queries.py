"""Entry points for the built-in models. Predictive models are evaluated on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.dataset import Dataset
from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.marts.summary import compute_weekly_stats
from pricelake.models import (
    effects,
    expected_price,
    forecast,
    regimes,
    repricing,
    segments,
)

TEST_FROM = date(2025, 1, 6)


def station_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's persistent price premium, controlling for the weekly market level."""
    return effects.estimate_station_price_effects(
        Dataset(spark, data_dir).market_observations()
    )


def cost_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pass-through from purchase price to sale price per state and product."""
    return effects.estimate_cost_pass_through(
        Dataset(spark, data_dir).market_observations("purchase_price")
    )


def asymmetric_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sale prices respond faster to cost increases than decreases, per product, by state and nationally."""
    return effects.estimate_asymmetric_pass_through(
        Dataset(spark, data_dir).market_observations("purchase_price")
    )


def forecast_weekly_median(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast each state's next weekly median from ``test_from`` onwards, alongside a naive last-value baseline."""
    return forecast.forecast_weekly_median(
        compute_weekly_stats(Dataset(spark, data_dir).market_observations()), test_from
    )


def expected_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the station's expected price as a benchmark for each observed price."""
    return expected_price.predict_expected_prices(
        Dataset(spark, data_dir).market_observations("brand")
    )


def price_change_probability(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability of a price change since the previous visit, for repeat visits from ``test_from`` onwards."""
    return repricing.predict_price_change_probability(
        Dataset(spark, data_dir).validated(["sale_price"]), test_from
    )


def station_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four segments by price relative to their market and repricing frequency."""
    return segments.cluster_stations(Dataset(spark, data_dir).market_observations())


def price_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each state's weekly price series into persistent regimes, ignoring spikes and sampling noise."""
    return regimes.detect_price_regimes(
        compute_weekly_stats(Dataset(spark, data_dir).market_observations())
    )
