"""Predefined queries for landing, reading and loading files.

The dataset stores folder contents as tables. Queries that need a folder first restore it under
``out_dir``. Existing bronze and ledger data is referenced in place, so the dataset is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.dataset import RUN_TIME, Dataset
from pricelake.locations import Locations
from pricelake.sources import audit, csv_reader, drift, files, ingest, landing, overlap
from pricelake.sources.bronze import (
    list_bronze_files,
    scan_bronze,
    summarize_stored_files,
)
from pricelake.sources.restore import bootstrap_bronze_and_ledger, restore_downloads
from pricelake.storage.scratch import resolve_output_folder
from pricelake.storage.table import Table


def land_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Fetch the manifest's sources into the download folder and return each entry's status."""
    dataset = Dataset(spark, data_dir)
    folder = restore_downloads(dataset, out_dir).downloads
    report = landing.land_sources(
        dataset.table("source_manifest"), folder, dataset.table("portal_files"), force
    )
    return report.entries.select("entry_no", "file_name", "status", "sha256", "n_bytes")


def extract_archive_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each ZIP source to ``<out_dir>/extracted/<sha256>.csv`` and return one row per archive."""
    dataset = Dataset(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/extracted"
    return landing.extract_csv(
        dataset.table("source_manifest"), folder, dataset.table("portal_files")
    )


def landed_file_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the size, hash and encoding of every CSV file in the download folder, flagging duplicates."""
    folder = restore_downloads(Dataset(spark, data_dir), out_dir).downloads
    return files.build_file_inventory(files.inspect_folder(spark, folder))


def read_raw_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Read the download folder's CSV records as strings, with lineage columns."""
    folder = restore_downloads(Dataset(spark, data_dir), out_dir).downloads
    return csv_reader.read_raw_csv(spark, folder, run_time)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, unknown and reordered columns of each landed file."""
    return drift.build_header_drift_report(
        files.extract_inline_headers(_landed_csv_files(Dataset(spark, data_dir)))
    )


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files the next load would process and why, without writing anything."""
    dataset = Dataset(spark, data_dir)
    hashes = _landed_csv_files(dataset).selectExpr(
        "file_name", "sha2(file_bytes, 256) AS sha256"
    )
    changes = ingest.detect_changed_files(
        hashes,
        dataset.table("ingest_ledger"),
        summarize_stored_files(dataset.bronze()),
        "real",
    )
    return changes.select(
        "file_name", "in_folder", "in_ledger", "in_bronze", "reason", "needs_load"
    )


def ingest_to_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the download folder into the existing bronze table and return each file's action and final state."""
    locations = _restore_loaded_installation(Dataset(spark, data_dir), out_dir)
    report = ingest.ingest(spark, locations, "real", run_time)
    ledger = Table(spark, locations.ledger).read()
    return audit.summarize_file_outcomes(
        report.files, scan_bronze(spark, locations.bronze), ledger, "real"
    )


def resume_interrupted_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a failure before the ledger commit, rerun the load and summarize the final ledger."""
    dataset = Dataset(spark, data_dir)
    locations = _restore_loaded_installation(dataset, out_dir)
    ingest.load_bronze(spark, locations, "real", run_time)
    ingest.ingest(spark, locations, "real", run_time)
    ledger = Table(spark, locations.ledger).read()
    return audit.summarize_ledger_changes(
        dataset.table("ingest_ledger"), ledger, scan_bronze(spark, locations.bronze)
    )


def forced_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Reload all landed files regardless of hash and summarize each bronze file's observations after deduplication."""
    locations = _restore_loaded_installation(Dataset(spark, data_dir), out_dir)
    report = ingest.ingest(spark, locations, "real", run_time, force=True)
    return audit.summarize_file_contributions(
        report.files, scan_bronze(spark, locations.bronze)
    )


def scan_drifted_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the download folder with all its columns, scan it as one table and return each column's fill rate."""
    locations = restore_downloads(Dataset(spark, data_dir), out_dir)
    ingest.ingest(spark, locations, "real", run_time)
    return drift.compute_column_fill_rates(
        scan_bronze(spark, locations.bronze), list_bronze_files(spark, locations.bronze)
    )


def replaced_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations each incoming file adds, drops and reprices compared with its previous version."""
    return overlap.replaced_file_changes(
        Dataset(spark, data_dir).table("file_arrivals")
    )


def source_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared observations and price mismatches for each pair of overlapping source files."""
    return overlap.source_overlap_report(Dataset(spark, data_dir).staged())


def _landed_csv_files(dataset: Dataset) -> DataFrame:
    return dataset.table("landed_files").filter(files.is_loadable())


def _restore_loaded_installation(dataset: Dataset, out_dir: str | None) -> Locations:
    locations = restore_downloads(dataset, out_dir)
    bootstrap_bronze_and_ledger(dataset, locations)
    return locations
