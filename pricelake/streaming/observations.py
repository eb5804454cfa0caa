"""Streaming jobs over bronze rows.

Running counts are small, so they use Spark's state store. The latest version of every observation and
all visit dates grow with the data, so they are stored in Parquet tables that each micro-batch merges into.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    size,
    to_date,
)

from pricelake.incremental.maintenance import STATION_BUCKETS, MaintainedTables, View
from pricelake.incremental.store import station_bucket
from pricelake.marts.staging import stage_observations
from pricelake.marts.validation import (
    has_plausible_price,
    has_valid_key,
    has_valid_price,
    has_valid_tax_id,
)
from pricelake.operators.aggregates import conditional_counts
from pricelake.operators.joins import filter_to_scope
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import Table, empty_table
from pricelake.streaming.runner import run_available_now

LATE_AFTER_DAYS = 28
MAX_DAYS_BETWEEN_VISITS = 28


def maintain_view(bronze_stream: DataFrame, root: str, view: View) -> DataFrame:
    """Apply new bronze rows to the materialized view under ``root`` and return its contents."""
    spark = bronze_stream.sparkSession
    tables = MaintainedTables(spark, root, [view])
    run_available_now(bronze_stream, f"{root}/checkpoint", tables.apply)
    if not tables.exists(view.name):
        tables.apply(empty_table(spark, bronze_stream.schema))
    return tables.read(view.name)


def monitor_quality(bronze_stream: DataFrame, root: str) -> DataFrame:
    """Maintain running counts of invalid, implausible and late rows per ingestion date and state."""
    keys = ["ingested_on", "state"]
    conditions = {
        "n_rows": lit(True),
        "n_bad_tax_id": ~has_valid_tax_id(),
        "n_bad_date": isnull("observed_on"),
        "n_bad_price": ~has_valid_price(),
        "n_implausible": has_valid_price() & ~has_plausible_price(),
        "n_late": datediff("ingested_on", "observed_on") > LATE_AFTER_DAYS,
    }
    staged = stage_observations(bronze_stream).withColumn(
        "ingested_on", to_date("ingested_at")
    )
    counts = conditional_counts(staged, conditions, keys)
    table = Table(bronze_stream.sparkSession, f"{root}/quality_counts", keys)

    def upsert_counts(batch_df: DataFrame) -> None:
        table.upsert(batch_df)
        table.compact_if_fragmented()

    run_available_now(counts, f"{root}/checkpoint", upsert_counts, mode="update")
    return table.read_or_empty(counts.schema)


def track_presence(
    bronze_stream: DataFrame, root: str, n_buckets: int = STATION_BUCKETS
) -> DataFrame:
    """Maintain each station's sessions of regular visits. A late-arriving visit can merge two sessions.

    Each session stores its set of visit dates, so replaying a micro-batch is idempotent.
    """
    spark = bronze_stream.sparkSession
    visits = (
        stage_observations(bronze_stream)
        .filter(has_valid_key())
        .select("tax_id", "observed_on")
    )
    table = Table(
        spark, f"{root}/station_presence", ["tax_id"], station_bucket(n_buckets)
    )

    def merge_sessions(batch_df: DataFrame) -> None:
        with Scratch(spark) as scratch:
            visit_dates = scratch.keep(batch_df.distinct())
            affected_stations = visit_dates.select("tax_id").distinct()
            if table.exists():
                visit_dates = visit_dates.union(
                    filter_to_scope(table.near(visit_dates), affected_stations).select(
                        "tax_id", explode("dates")
                    )
                )
            table.replace(affected_stations, sessionize_visits(visit_dates))
        table.compact_if_fragmented()

    run_available_now(visits, f"{root}/checkpoint", merge_sessions)
    return (
        table.read()
        if table.exists()
        else sessionize_visits(empty_table(spark, visits.schema))
    ).drop("dates")


def sessionize_visits(visits: DataFrame) -> DataFrame:
    """Split each station's visits into sessions at gaps longer than ``MAX_DAYS_BETWEEN_VISITS``."""
    station_window = Window.partitionBy("tax_id").orderBy("observed_on")
    visit_date = col("observed_on")
    follows_gap = (
        datediff(visit_date, lag(visit_date).over(station_window))
        > MAX_DAYS_BETWEEN_VISITS
    )
    return (
        visits.withColumn("follows_gap", follows_gap)
        .withColumn("period", count_if("follows_gap").over(station_window))
        .groupBy("tax_id", "period")
        .agg(
            F.min(visit_date).alias("first_visit"),
            F.max(visit_date).alias("last_visit"),
            collect_set(visit_date).alias("dates"),
        )
        .withColumn("n_visits", size("dates").cast("bigint"))
        .drop("period")
    )
