"""Entry points for the streaming jobs.

Each job reads a dataset table as a stream, processes all available data and returns its output table.
When rerun with the same ``out_dir``, it resumes from its checkpoint and reads only new files.
The whole backlog is processed as one micro-batch unless ``batch_bytes`` limits the batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.dataset import TABLE_SCHEMAS, Dataset
from pricelake.incremental import views
from pricelake.incremental.maintenance import View
from pricelake.locations import Locations
from pricelake.schemas import BRONZE_COLUMNS
from pricelake.storage.scratch import resolve_output_folder
from pricelake.streaming import files, observations
from pricelake.streaming.runner import read_stream


def stream_files_to_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Ingest arriving files into bronze, replacing a file's rows when it changes."""
    arrivals = _read_table_stream(
        Dataset(spark, data_dir), "file_arrivals", batch_bytes
    )
    locations = Locations.under(resolve_output_folder(spark, out_dir))
    return files.stream_files_to_bronze(arrivals, locations).select(*BRONZE_COLUMNS)


def refresh_on_arrival(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Ingest arriving files, then refresh and validate the marts. Return the weekly summary, even if unpublished."""
    dataset = Dataset(spark, data_dir)
    locations = Locations.under(resolve_output_folder(spark, out_dir))
    arrivals = _read_table_stream(dataset, "file_arrivals", batch_bytes)
    return files.refresh_on_arrival(arrivals, locations, dataset.states()).table(
        "weekly_summary"
    )


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain the price fact table, handling duplicates, corrections and retractions as they arrive."""
    return _run_view_maintenance(
        Dataset(spark, data_dir), out_dir, batch_bytes, views.PriceFact()
    )


def stream_city_weekly_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain weekly price aggregates per city, restating past weeks when corrections arrive."""
    return _run_view_maintenance(
        Dataset(spark, data_dir), out_dir, batch_bytes, views.CityWeeklyPrices()
    )


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain a table of each station's latest and previous valid price per product."""
    return _run_view_maintenance(
        Dataset(spark, data_dir), out_dir, batch_bytes, views.LatestPrices()
    )


def stream_price_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain alerts for price jumps between two visits, retracting alerts invalidated by corrections."""
    return _run_view_maintenance(
        Dataset(spark, data_dir), out_dir, batch_bytes, views.PriceJumpAlerts()
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain counts of invalid, implausible and late rows per ingestion date and state."""
    bronze_stream = _read_table_stream(
        Dataset(spark, data_dir), "bronze_prices", batch_bytes
    )
    return observations.monitor_quality(
        bronze_stream, _job_folder(spark, out_dir, "quality_monitor")
    )


def stream_station_presence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain each station's sessions of regular visits."""
    bronze_stream = _read_table_stream(
        Dataset(spark, data_dir), "bronze_prices", batch_bytes
    )
    return observations.track_presence(
        bronze_stream, _job_folder(spark, out_dir, "station_presence")
    )


def _read_table_stream(
    dataset: Dataset, table_name: str, batch_bytes: int | None
) -> DataFrame:
    return read_stream(
        dataset.spark, dataset.path(table_name), TABLE_SCHEMAS[table_name], batch_bytes
    )


def _run_view_maintenance(
    dataset: Dataset, out_dir: str | None, batch_bytes: int | None, view: View
) -> DataFrame:
    root = _job_folder(dataset.spark, out_dir, view.name)
    return observations.maintain_view(
        _read_table_stream(dataset, "bronze_prices", batch_bytes), root, view
    )


def _job_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/streams/{job_name}"
