"""Weekly price series per state and product."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    lag,
    lead,
    lit,
    ln,
    median,
    rank,
    sequence,
    size,
    struct,
    when,
)

from pricelake.analytics.competition import get_latest_station_prices
from pricelake.functions.numbers import ratio
from pricelake.operators.quantiles import (
    describe_histogram,
    histogram,
    merge_histograms,
)
from pricelake.schemas import STATE_MARKET_KEY, STATE_SERIES_KEY

WEEKS_PER_YEAR = 52
CHANGE_SCALE = 10_000


def atypical_weekly_moves(medians: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Return weeks whose ``median_change`` is an outlier within its series.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median of the series' changes.
    """
    series_window = Window.partitionBy(*STATE_SERIES_KEY)
    # Scale changes to integers: these, and the halves and quarters their medians produce, are exact as doubles.
    residual = col("units") - col("usual")
    return (
        medians.filter(col("median_change").isNotNull())
        .withColumn("units", F.round(col("median_change") * CHANGE_SCALE))
        .withColumn("usual", median("units").over(series_window))
        .withColumn("deviation", median(F.abs(residual)).over(series_window))
        .filter(
            (col("deviation") > 0)
            & (F.abs(residual) > mad_threshold * col("deviation"))
        )
        .select(
            *STATE_MARKET_KEY,
            "median_price",
            "median_change",
            (col("usual") / CHANGE_SCALE).alias("usual_change"),
            (col("deviation") / CHANGE_SCALE).alias("usual_deviation"),
            when(residual > 0, "up").otherwise("down").alias("direction"),
        )
    )


def state_price_ranking(observations: DataFrame) -> DataFrame:
    """Rank states by descending median price per week and product, with the gap to the median of all observations."""
    group_keys = ["week", "product"]
    counts = histogram(observations, STATE_MARKET_KEY, "sale_price")
    national_stats = describe_histogram(
        merge_histograms(counts, group_keys, "sale_price"), group_keys, "sale_price"
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("median_price"))
    return (
        describe_histogram(counts, STATE_MARKET_KEY, "sale_price")
        .join(
            national_stats.select(
                *group_keys, col("median_price").alias("national_median")
            ),
            group_keys,
        )
        .select(*STATE_MARKET_KEY, "median_price", "national_median")
        .withColumn("price_gap", col("median_price") - col("national_median"))
        .withColumn("price_rank", rank().over(rank_window).cast("bigint"))
        .withColumn("previous_rank", lag("price_rank").over(_state_series_window()))
    )


def weekly_calendar_series(medians: DataFrame) -> DataFrame:
    """Forward-fill missing weeks with the last median and add a year-over-year comparison."""
    weeks_to_next = coalesce(
        datediff(lead("week").over(_state_series_window()), "week") / 7, lit(1)
    ).cast("int")
    return (
        medians.withColumn("n_weeks", weeks_to_next)
        .withColumn("stale", explode(sequence(lit(0), col("n_weeks") - 1)))
        .withColumn("week", date_add("week", 7 * col("stale")))
        .select(
            *STATE_MARKET_KEY,
            "median_price",
            col("stale").cast("bigint").alias("weeks_stale"),
        )
        .withColumn(
            "year_ago_price",
            lag("median_price", WEEKS_PER_YEAR).over(_state_series_window()),
        )
        .withColumn("year_ratio", ratio("median_price", "year_ago_price"))
    )


def rolling_prices(observations: DataFrame, n_weeks: int = 4) -> DataFrame:
    """For each week with data, compute price quartiles over the trailing ``n_weeks``, including that week."""
    rolling_counts = (
        histogram(observations, STATE_MARKET_KEY, "sale_price")
        .withColumn("age", explode(sequence(lit(0), lit(n_weeks - 1))))
        .withColumn("week", date_add("week", 7 * col("age")))
    )
    return (
        describe_histogram(
            rolling_counts,
            STATE_MARKET_KEY,
            "sale_price",
            collect_set("age").alias("ages"),
        )
        .filter(array_contains("ages", 0))
        .withColumn("n_weeks", size("ages").cast("bigint"))
        .select(
            *STATE_MARKET_KEY,
            "n_observations",
            "n_weeks",
            "p25_price",
            "median_price",
            "p75_price",
        )
    )


def matched_price_index(observations: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100), using only stations observed in two successive weeks with data."""
    station_window = Window.partitionBy(*STATE_SERIES_KEY, "tax_id").orderBy("week")
    log_ratios = get_latest_station_prices(observations, STATE_MARKET_KEY).withColumns(
        {
            "since": lag("week").over(station_window),
            "log_link": ln(ratio("sale_price", lag("sale_price").over(station_window))),
        }
    )
    # A station's previous week is never later than the series' previous week, so only the latest cohort can match.
    latest_cohorts = (
        log_ratios.groupBy(*STATE_MARKET_KEY, "since")
        .agg(count("*").alias("size"), avg("log_link").alias("log_link"))
        .groupBy(*STATE_MARKET_KEY)
        .agg(F.max(struct("since", "size", "log_link")).alias("cohort"))
    )
    is_matched = col("cohort.since") == lag("week").over(_state_series_window())
    return latest_cohorts.select(
        *STATE_MARKET_KEY,
        when(is_matched, col("cohort.size")).otherwise(0).alias("n_matched"),
        when(is_matched, col("cohort.log_link")).otherwise(0.0).alias("log_link"),
    ).select(
        *STATE_MARKET_KEY,
        "n_matched",
        exp("log_link").alias("link_ratio"),
        (100 * exp(F.sum("log_link").over(_state_series_window()))).alias(
            "price_index"
        ),
    )


def _state_series_window() -> WindowSpec:
    return Window.partitionBy(*STATE_SERIES_KEY).orderBy("week")
