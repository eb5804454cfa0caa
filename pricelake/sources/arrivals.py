"""Incremental loading of file arrivals, where an updated file is redelivered under the same name.

The ledger records the hash of every arrival. The effective version of a file is derived from that history alone,
so the resulting bronze table is independent of delivery order, batching and batch replays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, min_by, struct

from pricelake.locations import Locations
from pricelake.operators.joins import join_group_aggregates
from pricelake.operators.windows import top_n_per_group
from pricelake.sources import fileio
from pricelake.sources.bronze import bronze_table, write_bronze
from pricelake.sources.files import fingerprint_files, is_loadable, map_files
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import Table

ARRIVAL_ORDER = ("arrived_at", "arrival_id")


def load_arrivals(
    spark: SparkSession, arrivals_df: DataFrame, locations: Locations
) -> None:
    """Apply a batch of arrivals: replace the bronze rows of each changed file, then update the ledger."""
    ledger = arrival_ledger(spark, locations)
    with Scratch(spark) as scratch:
        received_df = scratch.keep(
            _archive_files(
                arrivals_df.filter(is_loadable()), f"{locations.arrivals}/files"
            )
        )
        existing_df = ledger.read_or_empty(received_df.schema).join(
            received_df, "file_name", "left_semi"
        )
        new_df = received_df.join(existing_df, "arrival_id", "left_anti")
        history_df = existing_df.unionByName(new_df)
        newly_effective_df = get_effective_arrivals(history_df).join(
            get_effective_arrivals(existing_df), "arrival_id", "left_anti"
        )
        changed_df = scratch.keep(
            history_df.join(newly_effective_df, "arrival_id", "left_semi")
        )
        files_df = changed_df.withColumnsRenamed(
            {"file_name": "source_file", "arrived_at": "ingested_at"}
        )
        if not (
            bronze_table(spark, locations.bronze).exists() and changed_df.isEmpty()
        ):
            # Also replace files that are new to the ledger: an interrupted run may already have loaded them.
            write_bronze(
                locations.bronze, files_df, outdated=files_df.select("source_file")
            )
        ledger.append(new_df)
    ledger.compact_if_fragmented()


def arrival_ledger(spark: SparkSession, locations: Locations) -> Table:
    """Return the ledger table, which has one row per arrival with its fingerprint and archive path."""
    return Table(spark, f"{locations.arrivals}/ledger", keys=["arrival_id"])


def get_effective_arrivals(history_df: DataFrame) -> DataFrame:
    """Return, for each file name, the ID of the latest arrival that changed its content.

    This is the first arrival after the last delivery of the file's second most recent content. Using
    aggregations avoids sorting each file's full history.
    """
    sort_key = struct(*ARRIVAL_ORDER)
    versions_df = history_df.groupBy("file_name", "sha256").agg(
        F.max(sort_key).alias("replaced_after")
    )
    previous_df = top_n_per_group(
        versions_df, ["file_name"], [desc("replaced_after")], 2, "recency"
    ).filter("recency = 2")
    return (
        join_group_aggregates(
            history_df,
            previous_df.select("file_name", "replaced_after"),
            ["file_name"],
            "left",
        )
        .filter(isnull("replaced_after") | (sort_key > col("replaced_after")))
        .groupBy("file_name")
        .agg(min_by("arrival_id", sort_key).alias("arrival_id"))
    )


def _archive_files(arrivals_df: DataFrame, folder: str) -> DataFrame:
    """Store each file under its content hash, so that only paths and fingerprints are shuffled."""
    archive_uri = Folder(arrivals_df.sparkSession, folder).uri
    archived_df = map_files(
        arrivals_df,
        lambda content: fileio.store([content], archive_uri),
        ["file_bytes"],
        "path string",
        drop=["file_bytes"],
    )
    return fingerprint_files(archived_df)
