"""Predefined analytics queries. Each cleans only the bronze columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.analytics import (
    brands,
    competition,
    histories,
    places,
    screening,
    trends,
)
from pricelake.dataset import Dataset
from pricelake.marts.dimensions import (
    LOCALITY_COLUMNS,
    station_brand_history,
    station_dim,
)
from pricelake.marts.summary import (
    market_observations,
    filter_located_observations,
    compute_weekly_medians,
)
from pricelake.marts.validation import validated_observations


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far outside the interquartile range for their state, week and product."""
    return screening.price_outliers(Dataset(spark, data_dir).market_observations())


def inspection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations per state with the most weeks of unusually high prices."""
    return screening.inspection_priority(Dataset(spark, data_dir).market_observations())


def uniform_pricing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for price fixing by finding periods when all surveyed stations in a city had near-identical prices."""
    return screening.uniform_pricing_episodes(
        Dataset(spark, data_dir).market_observations()
    )


def station_vs_local_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observed price with others for the same city, week and product."""
    return competition.station_vs_local_market(
        Dataset(spark, data_dir).market_observations()
    )


def chain_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain's prices with those of its local competitors, by month."""
    return competition.chain_vs_market(Dataset(spark, data_dir).market_observations())


def cheapest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest stations per city, week and product, with their current name and brand."""
    valid_df = Dataset(spark, data_dir).validated()
    return competition.cheapest_stations(
        market_observations(valid_df), station_dim(valid_df)
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly station ownership concentration and price spread for each city."""
    return competition.market_concentration(
        Dataset(spark, data_dir).market_observations()
    )


def margin_by_brand_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median margins per region, brand and product."""
    dataset = Dataset(spark, data_dir)
    return brands.margin_by_brand_region(dataset.validated(), dataset.states())


def rebranding_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a station's prices change relative to the state median after a rebrand."""
    valid_df = Dataset(spark, data_dir).validated()
    return brands.rebranding_price_effect(
        market_observations(valid_df), station_brand_history(valid_df)
    )


def atypical_weekly_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks with an anomalous change in a state's median price."""
    return trends.atypical_weekly_moves(
        compute_weekly_medians(Dataset(spark, data_dir).market_observations())
    )


def state_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by median price per week and product, and compare them with the national median."""
    return trends.state_price_ranking(Dataset(spark, data_dir).market_observations())


def weekly_calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled weekly medians for charts, with a year-over-year comparison."""
    return trends.weekly_calendar_series(
        compute_weekly_medians(Dataset(spark, data_dir).market_observations())
    )


def rolling_four_week_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling four-week median and quartiles to reduce noise in states with few observations."""
    return trends.rolling_prices(
        Dataset(spark, data_dir).market_observations(), n_weeks=4
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index that is unaffected by stations entering or leaving the panel."""
    return trends.matched_price_index(Dataset(spark, data_dir).market_observations())


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's price history as spells (runs of constant price)."""
    return histories.price_spells(Dataset(spark, data_dir).validated(["sale_price"]))


def monthly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly price statistics to city, state, region and country level in one table."""
    dataset = Dataset(spark, data_dir)
    return places.monthly_price_rollup(dataset.market_observations(), dataset.states())


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surveyed station and city counts, and station turnover, per week and state."""
    return places.survey_coverage(
        filter_located_observations(
            Dataset(spark, data_dir).validated(LOCALITY_COLUMNS)
        )
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find localities duplicated only because some files omit accents, and suggest a canonical spelling."""
    return places.city_spelling_variants(
        filter_located_observations(
            Dataset(spark, data_dir).validated(LOCALITY_COLUMNS)
        )
    )


def ethanol_gasoline_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost-effectiveness of ethanol and gasoline per week and state."""
    staged_df = (
        Dataset(spark, data_dir)
        .staged()
        .filter(col("product").isin(places.ETHANOL, places.GASOLINE))
    )
    return places.ethanol_gasoline_parity(validated_observations(staged_df, ["state"]))
