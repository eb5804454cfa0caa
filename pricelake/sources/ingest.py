"""Incremental ingestion of a folder of CSV files into bronze.

A load commits twice: bronze first, then the ledger. If it fails in between, the ledger still has
the old hashes, so the next load reprocesses the same files and overwrites their rows.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from pricelake.errors import NoInputError
from pricelake.locations import Locations
from pricelake.operators.aggregates import conditional_counts
from pricelake.operators.joins import union_by_name
from pricelake.schemas import LEDGER_SCHEMA
from pricelake.sources.bronze import list_bronze_files, write_bronze
from pricelake.sources.csv_reader import with_lineage
from pricelake.sources.files import (
    fingerprint_files,
    list_csv_files,
    repartition_across_cores,
)
from pricelake.sources.ledger import (
    OTHER_MODE,
    get_entries_for_mode,
    drop_other_mode_entries,
    update_ledger,
)
from pricelake.storage.scratch import keep
from pricelake.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. ``files`` lists every known file with its ``action``: loaded, skipped, purged or kept."""

    files: DataFrame
    n_loaded: int
    n_skipped: int
    n_purged: int
    n_new_rows: int


def ingest(
    spark: SparkSession,
    locations: Locations,
    mode: str,
    run_time: datetime,
    force: bool = False,
) -> LoadReport:
    """Load new and changed files from the mode's folder, or all files if ``force`` is set.

    Data loaded in the other mode is purged so that samples never leak into real results. If the folder
    has no CSV files, the load fails before changing anything.
    """
    report = load_bronze(spark, locations, mode, run_time, force)
    save_ledger(spark, locations, mode, report)
    log.info(
        "Bronze: %d files loaded, %d skipped, %d purged, %d new rows",
        report.n_loaded,
        report.n_skipped,
        report.n_purged,
        report.n_new_rows,
    )
    return report


def detect_changed_files(
    files: DataFrame, ledger: DataFrame, bronze_files: DataFrame, mode: str
) -> DataFrame:
    """Compare hashed files with the ledger and bronze, and flag those that need loading with a reason."""
    return _with_load_reason(
        _reconcile_files(files, ledger, bronze_files, mode).filter(
            "in_folder OR in_ledger OR in_bronze"
        )
    )


def load_bronze(
    spark: SparkSession,
    locations: Locations,
    mode: str,
    run_time: datetime,
    force: bool = False,
) -> LoadReport:
    """Purge and replace bronze rows in one commit, without updating the ledger (first step of ``ingest``)."""
    folder = locations.source_folder(mode)
    ledger = Table(spark, locations.ledger).read_or_empty(LEDGER_SCHEMA)
    files = keep(
        _plan_load(
            list_csv_files(spark, folder),
            ledger,
            list_bronze_files(spark, locations.bronze),
            mode,
            force,
        )
    )
    counts = summarize_ingestion(files)
    if not counts["n_loaded"] + counts["n_skipped"]:
        raise NoInputError(f"There is no CSV file in {folder}")
    n_new_rows = 0
    if counts["n_loaded"] or counts["n_purged"]:
        files_to_load = with_lineage(files.filter("action = 'loaded'"), run_time)
        stale_files = files.filter(
            "in_bronze AND action IN ('loaded', 'purged')"
        ).selectExpr("file_name AS source_file")
        n_new_rows = write_bronze(locations.bronze, files_to_load, stale_files).count()
    return LoadReport(files, n_new_rows=n_new_rows, **counts)


def save_ledger(
    spark: SparkSession, locations: Locations, mode: str, report: LoadReport
) -> None:
    """Upsert entries for loaded files and delete purged ones in one commit (second step of ``ingest``)."""
    if report.n_loaded or report.n_purged:
        table = Table(spark, locations.ledger)
        ledger = drop_other_mode_entries(table.read_or_empty(LEDGER_SCHEMA), mode)
        table.overwrite(
            update_ledger(ledger, report.files.filter("action = 'loaded'"), mode)
        )


def summarize_ingestion(files: DataFrame) -> dict[str, int]:
    """Count the loaded, skipped and purged files."""
    conditions = {
        f"n_{action}": col("action") == action
        for action in ("loaded", "skipped", "purged")
    }
    return conditional_counts(files, conditions).first().asDict()


def _reconcile_files(
    files: DataFrame, ledger: DataFrame, bronze_files: DataFrame, mode: str
) -> DataFrame:
    """Return one row per file name found in the folder, ledger or bronze, using a single shuffle."""
    dfs_by_flag = {
        "in_folder": files,
        "in_ledger": get_entries_for_mode(ledger, mode),
        "in_bronze": bronze_files.select(col("source_file").alias("file_name")),
        "is_foreign": get_entries_for_mode(ledger, OTHER_MODE[mode]).select(
            "file_name"
        ),
    }
    unioned = union_by_name(
        df.withColumn("side", lit(flag)) for flag, df in dfs_by_flag.items()
    )
    metadata_aggs = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in ("file_name", "side")
    ]
    flag_aggs = [bool_or(col("side") == flag).alias(flag) for flag in dfs_by_flag]
    return (
        repartition_across_cores(unioned)
        .groupBy("file_name")
        .agg(*metadata_aggs, *flag_aggs)
    )


def _with_load_reason(files: DataFrame) -> DataFrame:
    reason = (
        when(~col("in_folder"), "not_in_folder")
        .when(~col("in_ledger"), "new")
        .when(col("sha256") != col("ledger_sha256"), "changed")
        .when(~col("in_bronze"), "output_missing")
        .otherwise("unchanged")
    )
    return files.withColumns(
        {
            "reason": reason,
            "needs_load": reason.isin("new", "changed", "output_missing"),
        }
    )


def _plan_load(
    source_files: DataFrame,
    ledger: DataFrame,
    bronze_files: DataFrame,
    mode: str,
    force: bool,
) -> DataFrame:
    """Assign an action to each known file. Only files to be loaded get a full fingerprint."""
    must_load = col("is_foreign") | lit(force)
    known_sha256 = when(col("in_bronze") & ~must_load, col("ledger_sha256"))
    files = fingerprint_files(
        _reconcile_files(source_files, ledger, bronze_files, mode).withColumn(
            "known_sha256", known_sha256
        )
    )
    action = (
        when(col("in_folder") & (col("needs_load") | must_load), "loaded")
        .when(col("in_folder"), "skipped")
        .when(col("is_foreign"), "purged")
        .when(col("in_bronze"), "kept")
    )
    return (
        _with_load_reason(files)
        .withColumn("action", action)
        .filter("action IS NOT NULL")
    )
