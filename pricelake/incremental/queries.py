"""Built-in incremental update queries.

Each query builds its table under ``out_dir`` as of ``built_at``, applies the bronze rows ingested since,
and returns the changes. Rerunning with the same ``out_dir`` gives the same result, even after an interruption.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from pricelake.dataset import LAST_BUILD_TIME, Dataset
from pricelake.incremental import views
from pricelake.incremental.maintenance import MaintainedTables, View
from pricelake.operators.changes import compare_versions
from pricelake.storage.scratch import resolve_output_folder
from pricelake.storage.table import Snapshot


def incremental_fact_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_at: datetime = LAST_BUILD_TIME,
) -> DataFrame:
    """Merge new rows into the price fact table; return one row per inserted, updated or deleted observation."""
    view = views.PriceFact()
    base_snapshot, tables = _run_incremental_update(
        Dataset(spark, data_dir), view, out_dir, built_at
    )
    return tables.changes_since(view.name, base_snapshot).select(
        coalesce("new.observation_id", "old.observation_id").alias("observation_id"),
        *view.keys,
        "action",
        *_old_and_new_columns(price="sale_price", source_file="source_file"),
    )


def incremental_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_at: datetime = LAST_BUILD_TIME,
) -> DataFrame:
    """Update the stored weekly summary; return one row per inserted, updated or deleted aggregate."""
    dataset = Dataset(spark, data_dir)
    view = views.WeeklySummary(dataset.states())
    base_snapshot, tables = _run_incremental_update(dataset, view, out_dir, built_at)
    metric_columns = _old_and_new_columns(
        n="n_observations", median="median_price", change="median_change"
    )
    return tables.changes_since(view.name, base_snapshot).select(
        *view.keys, "action", *metric_columns
    )


def station_dim_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_at: datetime = LAST_BUILD_TIME,
) -> DataFrame:
    """Upsert into the station dimension; return one row per station in either version, with its action."""
    view = views.StationDim()
    base_snapshot, tables = _run_incremental_update(
        Dataset(spark, data_dir), view, out_dir, built_at
    )
    return (
        compare_versions(base_snapshot.rows(), tables.read(view.name), view.keys)
        .withColumn("station", coalesce("new", "old"))
        .select(
            "tax_id",
            "station.*",
            "action",
            col("old.current_brand").alias("previous_brand"),
        )
    )


def _run_incremental_update(
    dataset: Dataset, view: View, out_dir: str | None, built_at: datetime
) -> tuple[Snapshot, MaintainedTables]:
    tables = MaintainedTables(
        dataset.spark,
        f"{resolve_output_folder(dataset.spark, out_dir)}/merges/{view.name}",
        [view],
    )
    initial_df, incremental_df = dataset.bronze_around(built_at)
    base_snapshot = tables.apply_once(f"built-{built_at:%Y%m%dT%H%M%S%f}", initial_df)[
        view.name
    ]
    tables.apply(incremental_df)
    return base_snapshot, tables


def _old_and_new_columns(**columns: str) -> list[Column]:
    return [
        col(side)[name].alias(f"{side}_{label}")
        for label, name in columns.items()
        for side in ("old", "new")
    ]
