"""Weekly price summary. Reports medians and quartiles, which are robust to a few high-priced outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from pricelake.functions.dates import week_start
from pricelake.functions.numbers import ratio
from pricelake.marts.dimensions import has_locality
from pricelake.operators.joins import enrich_with_lookup, join_group_aggregates
from pricelake.operators.layout import apply_per_key
from pricelake.operators.quantiles import group_median, group_quantiles
from pricelake.operators.windows import get_latest_rows, with_period_change
from pricelake.schemas import CITY_MARKET_KEY, STATE_MARKET_KEY, STATE_SERIES_KEY

SUMMARY_METRICS = (
    "n_observations",
    "median_price",
    "p25_price",
    "p75_price",
    "min_price",
    "max_price",
)
SUMMARY_COLUMNS = (
    "week",
    "state",
    "region",
    "product",
    *SUMMARY_METRICS,
    "median_change",
)


def filter_located_observations(valid_df: DataFrame) -> DataFrame:
    """Keep observations that have a state and a city, and add a ``week`` column."""
    return valid_df.filter(has_locality()).withColumn("week", week_start("observed_on"))


def market_observations(valid_df: DataFrame) -> DataFrame:
    """Return located observations with a non-null product, which is required to compare prices."""
    return filter_located_observations(valid_df).filter(col("product").isNotNull())


def compute_weekly_stats(observations: DataFrame) -> DataFrame:
    """Compute count, min, max, median and quartiles of located observations per week, state and product."""
    return group_quantiles(observations, STATE_MARKET_KEY, "sale_price").select(
        *STATE_MARKET_KEY, *SUMMARY_METRICS
    )


def compute_weekly_medians(observations: DataFrame) -> DataFrame:
    """Compute only the ``median_price`` and ``median_change`` metrics of the summary."""
    return with_median_change(
        group_median(observations, STATE_MARKET_KEY, "sale_price")
    )


def with_relative_price(
    observations: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add ``relative_price``, the ratio of the sale price to the state median for that week and product.

    If ``observations`` is a subset, pass the full set of market observations as ``among`` to compute the medians.
    """
    medians = group_median(
        observations if among is None else among, STATE_MARKET_KEY, "sale_price"
    )
    relative_price = ratio("sale_price", "median_price")
    return (
        join_group_aggregates(observations, medians, STATE_MARKET_KEY)
        .withColumn("relative_price", relative_price)
        .drop("median_price")
    )


def with_median_change(weekly_stats: DataFrame) -> DataFrame:
    """Add the relative change in median price since the previous week with data."""
    return with_period_change(
        weekly_stats, STATE_SERIES_KEY, "week", "median_price", "median_change"
    )


def build_summary_from_stats(weekly_stats: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region and weekly median change to ``weekly_stats``, which must contain complete series."""
    regions = states.select("state", "region")
    return enrich_with_lookup(
        with_median_change(weekly_stats), regions, ["state"]
    ).select(*SUMMARY_COLUMNS)


def weekly_summary(valid_df: DataFrame, states: DataFrame) -> DataFrame:
    """Return price statistics and the change in median price per week, state and product."""
    return build_summary_from_stats(
        compute_weekly_stats(filter_located_observations(valid_df)), states
    )


def get_latest_summary_rows(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recent summary rows, ordered by state and product within each week."""
    return get_latest_rows(summary, "week", count, STATE_SERIES_KEY)


def city_weekly_prices(observations: DataFrame) -> DataFrame:
    """Compute market observation and station counts and min, median and max price per week, city and product."""
    return apply_per_key(
        observations.select(*CITY_MARKET_KEY, "tax_id", "sale_price"),
        "city",
        _compute_city_stats,
    )


def _compute_city_stats(observations: DataFrame) -> DataFrame:
    station_counts = observations.groupBy(*CITY_MARKET_KEY).agg(
        count_distinct("tax_id").alias("n_stations")
    )
    return (
        group_quantiles(observations, CITY_MARKET_KEY, "sale_price")
        .join(station_counts.hint("merge"), list(CITY_MARKET_KEY))
        .select(
            *CITY_MARKET_KEY,
            "n_observations",
            "n_stations",
            "min_price",
            "median_price",
            "max_price"
        )
    )
