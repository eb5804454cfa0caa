"""Prices and survey coverage by geography."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pricelake.functions.dates import month_start, week_start
from pricelake.functions.numbers import ratio
from pricelake.functions.text import strip_accents
from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.operators.aggregates import conditional_counts, distinct_keys
from pricelake.operators.joins import enrich_with_lookup, join_null_safe
from pricelake.operators.quantiles import (
    continuous_median,
    describe_histogram,
    histogram,
    merge_histograms,
)

GEO_LEVELS = ("country", "region", "state", "city")
ETHANOL, GASOLINE = "ETANOL", "GASOLINA"
# Approximate energy content of ethanol relative to gasoline, per litre.
PARITY_RATIO = Decimal("0.7")


def monthly_price_rollup(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up market observations to monthly counts and min, median and max prices by city, state, region and country.

    Rows are pre-aggregated to histograms and distinct stations per city before being exploded to each level.
    """
    monthly = observations.withColumn("month", month_start("observed_on"))
    city_keys = ["month", "product", *LOCALITY_COLUMNS]
    keys = ["geo_level", "month", "product", *GEO_LEVELS[1:]]
    counts = merge_histograms(
        _expand_geo_levels(histogram(monthly, city_keys, "sale_price"), states),
        keys,
        "sale_price",
    )
    stations = _expand_geo_levels(
        distinct_keys(monthly, [*city_keys, "tax_id"]), states
    )
    station_counts = stations.groupBy(*keys).agg(
        count_distinct("tax_id").alias("n_stations")
    )
    return join_null_safe(
        describe_histogram(counts, keys, "sale_price"), station_counts, keys
    ).select(
        *keys, "n_observations", "n_stations", "min_price", "median_price", "max_price"
    )


def survey_coverage(located_df: DataFrame) -> DataFrame:
    """Compute surveyed station and city counts, and station panel turnover, per week and state."""
    keys = ["week", "state"]
    window = Window.partitionBy("state", "tax_id").orderBy("week")
    station_weeks = distinct_keys(located_df, [*keys, "tax_id"]).withColumns(
        {
            "days_away": datediff("week", lag("week").over(window)),
            "next_week": lead("week").over(window),
        }
    )
    turnover_conditions = {
        "n_new": isnull("days_away"),
        "n_continuing": col("days_away") == 7,
        "n_returning": col("days_away") > 7,
        "n_last_seen": isnull("next_week"),
    }
    city_counts = located_df.groupBy(*keys).agg(
        count_distinct("city").alias("n_cities")
    )
    station_counts = conditional_counts(
        station_weeks, {"n_stations": lit(True), **turnover_conditions}, keys
    )
    return station_counts.join(city_counts, keys).select(
        *keys, "n_stations", "n_cities", *turnover_conditions
    )


def city_spelling_variants(located_df: DataFrame) -> DataFrame:
    """Find city names within a state that differ only in accents, and map each to the most frequent spelling."""
    spelling_counts = located_df.groupBy(*LOCALITY_COLUMNS).agg(
        count("*").alias("n_observations")
    )
    city_window = Window.partitionBy("state", "plain_city")
    return (
        spelling_counts.withColumn("plain_city", strip_accents("city"))
        .withColumn("n_variants", count("*").over(city_window))
        .withColumn(
            "preferred_city",
            max_by("city", struct("n_observations", "city")).over(city_window),
        )
        .filter("n_variants > 1")
        .drop("plain_city")
    )


def ethanol_gasoline_parity(
    valid_df: DataFrame, parity_ratio: Decimal = PARITY_RATIO
) -> DataFrame:
    """Summarize the ethanol-to-gasoline price ratio per week and state, pairing prices by station and day."""
    keys = ["week", "state"]
    join_keys = ["tax_id", "observed_on"]
    ethanol = valid_df.filter(col("product") == ETHANOL).select(
        *join_keys, "state", col("sale_price").alias("ethanol")
    )
    gasoline = valid_df.filter(col("product") == GASOLINE).select(
        *join_keys, col("sale_price").alias("gasoline")
    )
    is_ethanol_better = col("ethanol") <= col("gasoline") * lit(parity_ratio)
    counts = (
        ethanol.filter(col("state").isNotNull())
        .join(gasoline, join_keys)
        .groupBy(
            week_start("observed_on").alias("week"),
            "state",
            ratio("ethanol", "gasoline").alias("ratio"),
        )
        .agg(
            count("*").alias("frequency"), count_if(is_ethanol_better).alias("n_better")
        )
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("frequency").alias("n_pairs"), F.sum("n_better").alias("n_ethanol_better")
    )
    medians = continuous_median(
        counts, keys, "ratio", step=0.001, output="median_ratio"
    )
    return totals.join(medians, keys).select(
        *keys, "n_pairs", "median_ratio", "n_ethanol_better"
    )


def _expand_geo_levels(city_df: DataFrame, states: DataFrame) -> DataFrame:
    """Explode each row into one row per geographic level, setting finer-grained location columns to null."""
    joined = enrich_with_lookup(city_df, states.select("state", "region"), ["state"])
    geo_cols = {
        name: when(col("depth") >= depth, col(name))
        for depth, name in enumerate(GEO_LEVELS)
        if depth
    }
    return joined.select(
        "*", posexplode(lit(list(GEO_LEVELS))).alias("depth", "geo_level")
    ).withColumns(geo_cols)
