"""Streaming ingestion of file arrivals."""

from pyspark.sql import DataFrame

from pricelake.locations import Locations
from pricelake.plans.warehouse import Build, Warehouse
from pricelake.schemas import BRONZE_SCHEMA
from pricelake.sources.arrivals import load_arrivals
from pricelake.sources.bronze import bronze_table, bronze_version
from pricelake.storage.table import empty_table
from pricelake.streaming.runner import run_available_now


def stream_files_to_bronze(arrivals: DataFrame, locations: Locations) -> DataFrame:
    """Ingest arrived files, replacing changed ones and skipping unchanged ones, and return the bronze table."""
    spark = arrivals.sparkSession
    run_available_now(
        arrivals,
        f"{locations.arrivals}/checkpoint",
        lambda batch_df: load_arrivals(spark, batch_df, locations),
    )
    bronze = bronze_table(spark, locations.bronze)
    if not bronze.exists():
        bronze.overwrite(empty_table(spark, BRONZE_SCHEMA))
    return bronze.read()


def refresh_on_arrival(
    arrivals: DataFrame, locations: Locations, states: DataFrame, strict: bool = False
) -> Build:
    """Ingest arrived files and rebuild the marts if the bronze version has changed since the last build.

    Ingestion runs first, so later arrivals can still correct a build that was blocked or failed.
    """
    spark = arrivals.sparkSession
    stream_files_to_bronze(arrivals, locations)
    warehouse = Warehouse(spark, locations.warehouse)
    latest_build = warehouse.latest()
    if latest_build and latest_build.bronze_version == bronze_version(
        spark, locations.bronze
    ):
        return latest_build
    return warehouse.build(locations.bronze, states, strict=strict)
