"""Ingestion ledger: each file's hash as of its last load, keyed by ``<mode>:<file name>``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat, lit, regexp_extract, when

from pricelake.operators.joins import union_by_name

# Bronze holds downloaded data or offline samples, never both.
OTHER_MODE = {"real": "sample", "sample": "real"}


def entry_file_name() -> Column:
    """Extract the file name from ``entry_key``: everything after the first colon."""
    return regexp_extract("entry_key", "(?s):(.*)", 1)


def get_entries_for_mode(ledger: DataFrame, mode: str) -> DataFrame:
    """Return ``file_name`` and ``ledger_sha256`` for the given mode's entries."""
    entries = ledger.filter(_has_mode(mode))
    return entries.select(
        entry_file_name().alias("file_name"), col("sha256").alias("ledger_sha256")
    )


def get_file_modes(ledger: DataFrame) -> DataFrame:
    """Return the ``file_mode`` of each ``source_file``. A file recorded in both modes counts as a sample."""
    entries = ledger.filter(_has_mode("real") | _has_mode("sample")).groupBy(
        entry_file_name().alias("source_file")
    )
    return entries.agg(
        when(bool_or(_has_mode("sample")), "sample")
        .otherwise("real")
        .alias("file_mode")
    )


def drop_other_mode_entries(ledger: DataFrame, mode: str) -> DataFrame:
    """Filter out ledger entries that belong to the other mode."""
    return ledger.filter(~_has_mode(OTHER_MODE[mode]))


def update_ledger(ledger: DataFrame, loaded_files: DataFrame, mode: str) -> DataFrame:
    """Return the ledger with an entry upserted for each loaded file."""
    updates = loaded_files.select(
        concat(lit(f"{mode}:"), "file_name").alias("entry_key"), "sha256"
    )
    return union_by_name([ledger.join(updates, "entry_key", "left_anti"), updates])


def _has_mode(mode: str) -> Column:
    return col("entry_key").startswith(f"{mode}:")
