"""Query entry points for the staging layer and the marts.

Each mart is written as a table under ``out_dir``, overwriting the previous version, and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.dataset import Dataset
from pricelake.functions.dates import month_start
from pricelake.marts import (
    dimensions,
    fact,
    lineage,
    staging,
    star,
    summary,
    validation,
)
from pricelake.marts.dimensions import LOCALITY_COLUMNS
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import save_table


def stage_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Clean and cast every bronze row. With ``strict``, a malformed date fails the query."""
    return staging.stage_observations(Dataset(spark, data_dir).bronze(), strict)


def validated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each observation, if that version is valid."""
    return validation.validated_observations(Dataset(spark, data_dir).staged())


def product_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the product dimension."""
    valid_df = Dataset(spark, data_dir).validated(["unit"])
    return save_table(dimensions.product_dim(valid_df), out_dir, "product_dim")


def locality_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the locality dimension."""
    dataset = Dataset(spark, data_dir)
    return save_table(
        dimensions.locality_dim(dataset.validated(LOCALITY_COLUMNS), dataset.states()),
        out_dir,
        "locality_dim",
    )


def station_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the station dimension."""
    return save_table(
        dimensions.station_dim(Dataset(spark, data_dir).validated()),
        out_dir,
        "station_dim",
    )


def station_brand_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the station brand history table (SCD Type 2)."""
    valid_df = Dataset(spark, data_dir).validated(["brand"])
    return save_table(
        dimensions.station_brand_history(valid_df), out_dir, "station_brand_history"
    )


def price_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the price fact table, partitioned by month."""
    with Scratch(spark) as scratch:
        fact_df = fact.build_price_fact_by_month(
            scratch.keep(validated_observations(spark, data_dir).drop("observation_id"))
        )
        return save_table(
            fact_df,
            out_dir,
            "price_fact",
            partition=month_start("observed_on"),
            arranged=True,
        )


def weekly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the weekly summary."""
    return save_table(
        _build_weekly_summary(Dataset(spark, data_dir)), out_dir, "weekly_summary"
    )


def latest_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the weekly summary."""
    return summary.get_latest_summary_rows(
        _build_weekly_summary(Dataset(spark, data_dir))
    )


def summary_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly aggregate's source files, flagging leftover samples and files missing from the ledger."""
    dataset = Dataset(spark, data_dir)
    return lineage.build_summary_source_lineage(
        dataset.validated(LOCALITY_COLUMNS), dataset.table("ingest_ledger")
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station with its locality key, its company and that company's station count."""
    marts = _build_marts(Dataset(spark, data_dir))
    return star.build_station_directory(marts["station_dim"], marts["locality_dim"])


def regional_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price quartiles per region and product from the fact and dimension tables."""
    marts = _build_marts(Dataset(spark, data_dir))
    return star.build_regional_price_report(
        marts["price_fact"], marts["locality_dim"], marts["product_dim"]
    )


def _build_marts(dataset: Dataset) -> dict[str, DataFrame]:
    return star.build_marts(dataset.validated(), dataset.states())


def _build_weekly_summary(dataset: Dataset) -> DataFrame:
    return summary.weekly_summary(dataset.validated(LOCALITY_COLUMNS), dataset.states())
