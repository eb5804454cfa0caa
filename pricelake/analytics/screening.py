"""Flag suspicious prices for inspection. All functions take market observations as input."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from pricelake.marts.summary import compute_weekly_stats
from pricelake.operators.aggregates import group_min_max
from pricelake.operators.joins import join_group_aggregates
from pricelake.operators.windows import with_run_number, top_n_per_group
from pricelake.schemas import CITY_MARKET_KEY, OBSERVATION_KEY, STATE_MARKET_KEY

IQR_MULTIPLIER = Decimal("1.5")
CITY_SERIES_KEYS = ("state", "city", "product")


def with_outlier_side(
    observations: DataFrame, iqr_multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Add the state's weekly quartiles and ``side``: "high" or "low" outside Tukey's fences, otherwise null."""
    quartiles = compute_weekly_stats(observations).select(
        *STATE_MARKET_KEY, "median_price", "p25_price", "p75_price"
    )
    price = col("sale_price")
    q1 = col("p25_price")
    q3 = col("p75_price")
    fence_offset = (q3 - q1) * lit(iqr_multiplier)
    side = when(price > q3 + fence_offset, "high").when(
        price < q1 - fence_offset, "low"
    )
    return join_group_aggregates(observations, quartiles, STATE_MARKET_KEY).withColumn(
        "side", side
    )


def price_outliers(observations: DataFrame) -> DataFrame:
    """Return observations outside Tukey's fences for their state, week and product."""
    outliers = with_outlier_side(observations).filter(col("side").isNotNull())
    return outliers.select(
        *OBSERVATION_KEY,
        "week",
        "state",
        "city",
        "sale_price",
        "median_price",
        "p25_price",
        "p75_price",
        "side",
    )


def inspection_priority(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations per state, ranked by the number of weeks with a high price outlier."""
    is_high = col("side") == "high"
    station_stats = (
        with_outlier_side(observations)
        .groupBy("state", "tax_id", when(is_high, col("week")).alias("high_week"))
        .agg(
            count("*").alias("n_rows"),
            F.max(when(is_high, col("observed_on"))).alias("last_high_on"),
        )
        .groupBy("state", "tax_id")
        .agg(
            F.sum("n_rows").alias("n_observations"),
            F.sum(when(col("high_week").isNotNull(), col("n_rows"))).alias("n_high"),
            count("high_week").alias("n_high_weeks"),
            F.max("last_high_on").alias("last_high_on"),
        )
        .filter("n_high > 0")
        .withColumn("high_share", col("n_high") / col("n_observations"))
    )
    sort_order = [desc("n_high_weeks"), desc("n_high"), "tax_id"]
    return top_n_per_group(
        station_stats, ["state"], sort_order, top_n, "priority"
    ).select(
        "state",
        "tax_id",
        "priority",
        "n_observations",
        "n_high",
        "n_high_weeks",
        "high_share",
        "last_high_on",
    )


def uniform_pricing_episodes(
    observations: DataFrame,
    min_stations: int = 3,
    min_weeks: int = 4,
    max_price_ratio: Decimal = Decimal("1.01"),
) -> DataFrame:
    """Find runs of weeks in which a city's highest price was at most ``max_price_ratio`` times its lowest.

    Weeks with fewer than ``min_stations`` stations have too little data, so they neither extend nor end an episode.
    """
    min_max_aggs = F.min("min_price").alias("min_price"), F.max("max_price").alias(
        "max_price"
    )
    station_ranges = group_min_max(
        observations, [*CITY_MARKET_KEY, "tax_id"], "sale_price"
    )
    weekly_stats = (
        station_ranges.groupBy(*CITY_MARKET_KEY)
        .agg(count("*").alias("n_stations"), *min_max_aggs)
        .filter(col("n_stations") >= min_stations)
        .withColumn(
            "is_uniform", col("max_price") <= col("min_price") * lit(max_price_ratio)
        )
    )
    episode_weeks = (
        with_run_number(weekly_stats, CITY_SERIES_KEYS, "week", "is_uniform", "episode")
        .withColumn(
            "n_weeks", count("*").over(Window.partitionBy(*CITY_SERIES_KEYS, "episode"))
        )
        .filter(col("is_uniform") & (col("n_weeks") >= min_weeks))
        .select(*CITY_MARKET_KEY, "episode", "n_weeks")
    )
    return (
        station_ranges.join(episode_weeks, list(CITY_MARKET_KEY))
        .groupBy(*CITY_SERIES_KEYS, "episode")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.max("n_weeks").alias("n_weeks"),
            count_distinct("tax_id").alias("n_stations"),
            *min_max_aggs,
        )
        .drop("episode")
    )
