"""End-to-end pipeline entry points. Each writes under ``out_dir`` and leaves the input dataset unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricelake.dataset import RUN_TIME, Dataset
from pricelake.locations import Locations
from pricelake.plans import warehouse
from pricelake.plans.refresh import publish_week_by_week, refresh, refresh_week_by_week
from pricelake.plans.report import read_latest_report
from pricelake.sources.restore import (
    bootstrap_bronze_and_ledger,
    restore_downloads,
    restore_samples,
)
from pricelake.storage.scratch import resolve_output_folder


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and validate the warehouse from the dataset's bronze table. Return one row per table or view."""
    dataset = Dataset(spark, data_dir)
    location = Locations.under(resolve_output_folder(spark, out_dir)).warehouse
    return warehouse.build_warehouse(
        spark, dataset.path("bronze_prices"), location, dataset.states()
    ).overview()


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full weekly refresh on real data. Return the weekly summary with a ``published`` flag."""
    dataset = Dataset(spark, data_dir)
    locations = restore_downloads(dataset, out_dir)
    manifest = dataset.table("source_manifest")
    portal = dataset.table("portal_files")
    build = refresh(
        spark, locations, "real", run_time, dataset.states(), manifest, portal
    )
    return build.table("weekly_summary").withColumn("published", lit(build.published))


def refresh_sample_mode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replace existing bronze data with the offline samples and rebuild. Return the price fact table."""
    dataset = Dataset(spark, data_dir)
    locations = restore_samples(dataset, out_dir)
    bootstrap_bronze_and_ledger(dataset, locations)
    return refresh(spark, locations, "sample", run_time, dataset.states()).table(
        "price_fact"
    )


def publish_if_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh once per arrival week. Return one row per run with its publish status and the resulting live build."""
    dataset = Dataset(spark, data_dir)
    locations = Locations.under(resolve_output_folder(spark, out_dir))
    return refresh_week_by_week(
        dataset.table("file_arrivals"), locations, dataset.states()
    )


def publish_to_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Refresh and publish to the catalog once per arrival week. Return what another session reads after each run."""
    dataset = Dataset(spark, data_dir)
    locations = Locations.under(resolve_output_folder(spark, out_dir))
    return publish_week_by_week(
        dataset.table("file_arrivals"), locations, dataset.states(), strict
    )


def refresh_run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the weekly refresh on existing bronze data. Return its saved report: one row per source, file and table."""
    dataset = Dataset(spark, data_dir)
    locations = restore_downloads(dataset, out_dir)
    bootstrap_bronze_and_ledger(dataset, locations)
    manifest = dataset.table("source_manifest")
    portal = dataset.table("portal_files")
    refresh(spark, locations, "real", run_time, dataset.states(), manifest, portal)
    return read_latest_report(spark, locations)
