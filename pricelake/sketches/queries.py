"""Predefined approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.dataset import Dataset
from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.marts.summary import filter_located_observations
from pricelake.sketches import summaries
from pricelake.storage.table import save_table


def approx_weekly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly median and quartiles per state and product, with a bounded rank error."""
    return summaries.approx_weekly_quartiles(
        filter_located_observations(
            Dataset(spark, data_dir).validated(LOCALITY_COLUMNS)
        )
    )


def approx_station_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a station sketch per month and state, then estimate all distinct counts from the saved sketches."""
    sketches_df = summaries.station_sketches(
        Dataset(spark, data_dir).validated(["state"])
    )
    return summaries.estimate_station_counts(
        save_table(sketches_df, out_dir, "station_sketches")
    )


def approx_common_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent prices per product and month."""
    return summaries.approx_common_prices(
        Dataset(spark, data_dir).validated(["sale_price"])
    )


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns of each bronze file to detect empty or constant columns and overlong values."""
    return summaries.approx_bronze_profile(Dataset(spark, data_dir).bronze())
