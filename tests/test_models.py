"""Tests for out-of-sample model accuracy and data leakage."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, rand, when

from pricelake.dataset import Dataset
from pricelake.marts.summary import market_observations, compute_weekly_stats
from pricelake.models import queries
from pricelake.models.expected_price import predict_expected_prices
from pricelake.models.forecast import forecast_weekly_median
from pricelake.models.queries import TEST_FROM
from pricelake.models.regimes import detect_price_regimes
from pricelake.models.repricing import predict_price_change_probability
from pricelake.models.segments import cluster_stations
from pricelake.schemas import PRICE_TYPE
from pricelake.storage.scratch import keep
from tests.builders import (
    day,
    make_market_observations,
    table,
    tax_id,
    validated,
    make_visit,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

SPRING_DATE = date(2025, 3, 3)


@pytest.fixture(scope="module")
def valid(spark, small_dir):
    return keep(Dataset(spark, small_dir).validated())


def with_perturbed_prices(valid_df, condition):
    price = col("sale_price")
    should_perturb = condition & price.between(1, 20)
    return valid_df.withColumn(
        "sale_price",
        when(should_perturb, price + rand(1)).otherwise(price).cast(PRICE_TYPE),
    )


def to_pandas(df) -> pd.DataFrame:
    decimal_casts = {
        name: col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


def mean_absolute_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted - actual).abs().mean()


def test_forecast_beats_last_median_baseline(spark, odd_dir, odd_sql):
    result_df = queries.forecast_weekly_median(spark, odd_dir)
    assert (
        assert_matches_sql(result_df.drop("forecast_price"), odd_sql, "forecast_cases")
        >= 1500
    )
    pdf = to_pandas(result_df)
    assert (pdf.forecast_price > 0).all() and (
        pdf.forecast_price != pdf.baseline_price
    ).mean() > 0.5
    assert mean_absolute_error(
        pdf.forecast_price, pdf.actual_price
    ) < mean_absolute_error(pdf.baseline_price, pdf.actual_price)


def test_forecast_has_no_leakage_from_target_or_later_weeks(valid):
    def predict(observations_df):
        result_df = forecast_weekly_median(
            compute_weekly_stats(market_observations(observations_df)), TEST_FROM
        )
        return result_df.where(col("week") <= SPRING_DATE).drop("actual_price")

    assert_same_rows(
        predict(with_perturbed_prices(valid, col("observed_on") >= SPRING_DATE)),
        predict(valid),
    )


def test_forecast_model_fits_with_three_training_rows(spark):
    rising_prices_df = make_market_observations(
        spark,
        [make_visit(on=343 + 7 * week, price=5 + 0.1 * week) for week in range(5)],
    )
    (forecast,) = forecast_weekly_median(
        compute_weekly_stats(rising_prices_df), TEST_FROM
    ).collect()
    assert (
        float(forecast.baseline_price) + 0.01
        < forecast.forecast_price
        < float(forecast.actual_price) + 0.1
    )


def test_expected_prices_beat_weekly_median_baseline(spark, odd_dir, odd_sql):
    result_df = queries.expected_price_model(spark, odd_dir)
    columns = "tax_id, product, observed_on, sale_price, observation_id < '3'"
    reference_rows = fetch_sql_rows(
        odd_sql, "market_observations", columns, "sale_price BETWEEN 0.5 AND 25"
    )
    assert_same_rows(result_df.drop("expected_price"), reference_rows)
    pdf = to_pandas(result_df)
    weeks = pd.to_datetime(pdf.observed_on).dt.to_period("W")
    baseline = (
        pdf.sale_price.mask(pdf.held_out)
        .groupby([weeks, pdf["product"]])
        .transform("median")
    )
    held_out_prices = pdf.sale_price[pdf.held_out]
    assert (pdf.expected_price > 0).all()
    assert mean_absolute_error(
        pdf.expected_price, held_out_prices
    ) < 0.6 * mean_absolute_error(baseline, held_out_prices)


def test_expected_prices_have_no_leakage_from_held_out_rows(valid):
    def predict(observations_df):
        return predict_expected_prices(market_observations(observations_df)).drop(
            "sale_price"
        )

    assert_same_rows(
        predict(with_perturbed_prices(valid, col("observation_id") < "3")),
        predict(valid),
    )


def test_change_probabilities_beat_base_rate(spark, odd_dir, odd_sql):
    result_df = queries.price_change_probability(spark, odd_dir)
    columns = "tax_id, product, observed_on, previous_on, sale_price <> previous_price"
    reference_rows = fetch_sql_rows(
        odd_sql, "successive_visits", columns, "previous_on IS NOT NULL"
    )
    assert_same_rows(
        result_df.drop("change_probability"),
        [row for row in reference_rows if row[2] >= TEST_FROM],
    )
    base_rate = np.mean([row[4] for row in reference_rows if row[2] < TEST_FROM])
    pdf = to_pandas(result_df)
    assert pdf.change_probability.between(0, 1).all()
    assert ((pdf.change_probability - pdf.changed) ** 2).mean() < 0.92 * (
        (base_rate - pdf.changed) ** 2
    ).mean()


def test_change_probability_has_no_leakage_from_target_or_later_days(valid):
    def predict(observations_df):
        return (
            predict_price_change_probability(observations_df, TEST_FROM)
            .where(col("observed_on") <= SPRING_DATE)
            .drop("changed")
        )

    assert_same_rows(
        predict(with_perturbed_prices(valid, col("observed_on") >= SPRING_DATE)),
        predict(valid),
    )


def test_only_forecast_returns_predictions_without_training_rows(spark):
    test_period_df = validated(
        spark, [make_visit(on=500 + 7 * week, price=5 + week) for week in range(3)]
    )
    assert predict_price_change_probability(test_period_df, TEST_FROM).isEmpty()
    assert predict_expected_prices(
        market_observations(test_period_df).withColumn("observation_id", lit("0"))
    ).isEmpty()
    forecasts_df = forecast_weekly_median(
        compute_weekly_stats(market_observations(test_period_df)), TEST_FROM
    )
    assert collect_sorted_rows(forecasts_df, "forecast_price") == [(5.0,), (6.0,)]


@pytest.mark.parametrize("weekly_rise", [0, 0.1])
def test_models_predict_constant_and_linearly_rising_prices(spark, weekly_rise):
    observations_df = validated(
        spark,
        [
            make_visit(on=280 + 7 * week, price=5 + weekly_rise * week)
            for week in range(14)
        ],
    )
    assert collect_sorted_rows(
        predict_price_change_probability(observations_df, TEST_FROM),
        "change_probability",
    ) == [(float(weekly_rise > 0),)]
    (forecast,) = forecast_weekly_median(
        compute_weekly_stats(market_observations(observations_df)), TEST_FROM
    ).collect()
    assert forecast.forecast_price == pytest.approx(
        float(forecast.actual_price), abs=0.02
    )


def test_segments_are_compact_and_non_empty(spark, odd_dir, odd_sql):
    result_df = queries.station_segments(spark, odd_dir)
    assert_matches_sql(result_df.drop("segment"), odd_sql, "pricing_behaviour")
    pdf = to_pandas(result_df)
    features = pdf[["price_level", "change_rate"]]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(pdf.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.55 * (scaled.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_stations_with_identical_features_share_a_segment(spark):
    rows = [
        make_visit(station, 7 * week, price)
        for station, price in enumerate([5, 5, 6])
        for week in range(11)
    ]
    assert [
        segment
        for _, segment in collect_sorted_rows(
            cluster_stations(make_market_observations(spark, rows)), "tax_id", "segment"
        )
    ] == [0, 0, 1]


def test_regimes_split_on_step_changes_but_not_spikes_or_noise(spark):
    rng = random.Random(9)
    price_patterns = {
        "step": [5] * 20 + [5.6] * 20 + [5.1] * 20,
        "spike": [5] * 30 + [6.5, 6, 5.6] + [5] * 27,
        "noise": [5 * math.exp(rng.gauss(0, 0.03)) for _ in range(60)],
        "ramp": [5 + 0.01 * week for week in range(60)],
        "short": [5],
    }
    weekly_rows = [
        (day(7 * week), name, "GNV", 30, level * rng.gauss(1, 0.004))
        for name, levels in price_patterns.items()
        for week, level in enumerate(levels)
    ]
    schema = "week date, state string, product string, n_observations bigint, median_price double"
    regimes_df = keep(detect_price_regimes(table(spark, weekly_rows[::-1], schema)))
    assert collect_sorted_rows(
        regimes_df.where("state != 'ramp'"),
        "state",
        "first_week",
        "n_weeks",
        "n_spike_weeks",
        "onset",
    ) == [
        ("noise", day(0), 60, 0, None),
        ("short", day(0), 1, 0, None),
        ("spike", day(0), 60, 3, None),
        ("step", day(0), 20, 0, None),
        ("step", day(140), 20, 0, "step"),
        ("step", day(280), 20, 0, "step"),
    ]
    assert set(collect_sorted_rows(regimes_df.where("state = 'ramp'"), "onset")) == {
        ("drift",),
        (None,),
    }
