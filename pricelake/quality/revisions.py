"""Metrics for late-arriving data: reporting lag and revisions to previously published values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    lag,
    lead,
    percentile,
    size,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.marts.summary import market_observations
from pricelake.marts.validation import filter_valid, has_valid_key, get_latest_versions
from pricelake.operators.joins import join_group_aggregates
from pricelake.operators.quantiles import describe_histogram, histogram
from pricelake.schemas import OBSERVATION_KEY, STATE_MARKET_KEY


def compute_reporting_lag(staged: DataFrame) -> DataFrame:
    """Return, per source file, the count of observations first seen in it and their ingestion lag in days."""
    first_load = F.min(struct("ingested_at", "source_file")).alias("first")
    observations = staged.groupBy(
        when(has_valid_key(), struct(*OBSERVATION_KEY)).alias("key")
    ).agg(first_load)
    lag_days = (
        datediff(to_date("first.ingested_at"), "key.observed_on")
        .cast("bigint")
        .alias("lag_days")
    )
    lags = observations.select("first.source_file", lag_days).filter(
        col("lag_days").isNotNull()
    )
    return (
        histogram(lags, ["source_file"], "lag_days")
        .groupBy("source_file")
        .agg(
            F.sum("frequency").alias("n_new"),
            F.min("lag_days").alias("min_lag_days"),
            percentile("lag_days", 0.5, col("frequency")).alias("median_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def build_summary_vintages(staged: DataFrame) -> DataFrame:
    """Return each weekly median as of every load date that affected it, with its ``revision``.

    To avoid rebuilding the summary per date, each observation version gets a validity interval from its load
    date to the date it was superseded, and the statistics for all dates are computed from one histogram.
    A load date that removes a market's last observation has a count of 0 and a null median.
    """
    version_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("since")
    versions = get_latest_versions(
        staged.withColumn("since", to_date("ingested_at")),
        LOCALITY_COLUMNS,
        ["since"],
        shared=True,
    )
    valid_versions = market_observations(
        filter_valid(versions.withColumn("until", lead("since").over(version_window)))
    )
    interval_histogram = histogram(
        valid_versions, [*STATE_MARKET_KEY, "since", "until"], "sale_price"
    )
    change_dates = interval_histogram.select(
        *STATE_MARKET_KEY, explode(array("since", "until")).alias("day")
    )
    dates_by_market = change_dates.groupBy(*STATE_MARKET_KEY).agg(
        sort_array(collect_set("day")).alias("days")
    )
    start_pos = array_position("days", col("since"))
    end_pos = array_position("days", col("until"))
    active_dates = F.slice(
        "days",
        start_pos.cast("int"),
        (coalesce(end_pos, size("days") + 1) - start_pos).cast("int"),
    )
    vintage_histogram = join_group_aggregates(
        interval_histogram, dates_by_market, STATE_MARKET_KEY
    ).withColumn("loaded_on", explode(active_dates))
    vintage_key = [*STATE_MARKET_KEY, "loaded_on"]
    previous_median = lag("median_price").over(
        Window.partitionBy(*STATE_MARKET_KEY).orderBy("loaded_on")
    )
    return (
        dates_by_market.withColumn("loaded_on", explode("days"))
        .join(
            describe_histogram(vintage_histogram, vintage_key, "sale_price"),
            vintage_key,
            "left",
        )
        .select(
            *vintage_key,
            zeroifnull("n_observations").alias("n_observations"),
            "median_price"
        )
        .withColumn("revision", col("median_price") - previous_median)
    )
