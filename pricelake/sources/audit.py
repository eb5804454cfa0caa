"""Load audit reports, computed directly from the stored bronze table and ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from pricelake.marts.staging import stage_observations
from pricelake.marts.validation import validated_observations
from pricelake.operators.changes import compare_versions
from pricelake.sources.bronze import summarize_stored_files
from pricelake.sources.ledger import get_entries_for_mode, entry_file_name


def summarize_file_outcomes(
    actions_df: DataFrame, bronze_df: DataFrame, ledger_df: DataFrame, mode: str
) -> DataFrame:
    """Return the action, bronze row count, ingestion timestamp and ledger hash of each file in a load."""
    return (
        actions_df.select("file_name", "action")
        .join(get_entries_for_mode(ledger_df, mode), "file_name", "left")
        .withColumnRenamed("file_name", "source_file")
        .join(summarize_stored_files(bronze_df), "source_file", "left")
        .fillna({"n_rows": 0})
        .select("source_file", "action", "n_rows", "ingested_at", "ledger_sha256")
    )


def summarize_ledger_changes(
    before_df: DataFrame, after_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Return each entry in the updated ledger with its change type and its file's bronze row count."""
    diff_df = compare_versions(
        *(df.select("entry_key", "sha256") for df in (before_df, after_df)),
        ["entry_key"]
    )
    return (
        diff_df.filter("action != 'delete'")
        .join(
            summarize_stored_files(bronze_df),
            entry_file_name() == col("source_file"),
            "left",
        )
        .fillna({"n_rows": 0})
        .select("entry_key", "new.sha256", "action", "n_rows")
    )


def summarize_file_contributions(
    actions_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Return each bronze file with its valid observation count and whether this load read it."""
    valid_df = validated_observations(stage_observations(bronze_df), ["source_file"])
    valid_counts_df = valid_df.groupBy("source_file").agg(count("*").alias("n_valid"))
    reload_flags_df = actions_df.selectExpr(
        "file_name AS source_file", "action = 'loaded' AS reloaded"
    )
    return (
        summarize_stored_files(bronze_df)
        .join(reload_flags_df, "source_file")
        .join(valid_counts_df, "source_file", "left")
        .fillna({"n_valid": 0})
        .select("source_file", "reloaded", "n_rows", "ingested_at", "n_valid")
    )
