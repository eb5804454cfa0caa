"""The weekly refresh pipeline, from the publisher's source files to validated marts.

Each stage is idempotent and commits atomically, and a failed stage raises before the next one starts.
To recover from an interruption at any point, rerun the same call.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from pricelake.errors import MissingColumnsError
from pricelake.functions.dates import week_start
from pricelake.locations import Locations
from pricelake.plans.catalog import publish_catalog_names
from pricelake.plans.report import RunReport
from pricelake.plans.warehouse import Build, Warehouse, build_warehouse
from pricelake.sources.arrivals import load_arrivals
from pricelake.sources.ingest import ingest
from pricelake.sources.landing import try_land_sources
from pricelake.storage.folders import Folder

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "run_week date, n_facts bigint, n_errors bigint, n_warnings bigint, published boolean, "
    "live_week date, live_facts bigint"
)
CATALOG_READ_LOG_SCHEMA = (
    "run_week date, mart_name string, live_week date, n_rows bigint, newest_date date"
)
# Maps each mart's catalog name to the date expression used to measure its freshness.
MART_DATE_EXPRESSIONS = {
    "marts.product_dim": "date(NULL)",
    "marts.locality_dim": "date(NULL)",
    "marts.station_dim": "last_observed_on",
    "marts.price_fact": "observed_on",
    "marts.weekly_summary": "week",
}


@dataclass(frozen=True)
class WeeklyRun:
    """Result of a weekly run: its ``build`` (``None`` if it failed) and the build that was live afterwards."""

    week: date
    build: Build | None
    live_week: date | None
    live: Build | None


def refresh(
    spark: SparkSession,
    locations: Locations,
    mode: str,
    run_time: datetime,
    states: DataFrame,
    manifest: DataFrame | None = None,
    portal: DataFrame | None = None,
    force: bool = False,
    strict: bool = False,
) -> Build:
    """Land the manifest's sources, load bronze, then build, validate and publish the marts.

    Mode ``sample`` skips downloads and loads the sample folder in place of the real data. Whether or not
    the run succeeds, ``read_latest_report`` returns the results of the stages it reached.
    """
    folder = locations.source_folder(mode)
    if mode == "real" and manifest is None:
        raise ValueError("A run in mode 'real' needs a manifest")
    with RunReport(spark, locations) as report:
        if mode == "real":
            landing_report = try_land_sources(manifest, folder, portal, force)
            report.add_landing(landing_report)
            landing_report.raise_if_fruitless()
        report.add_load(ingest(spark, locations, mode, run_time, force))
        build = build_warehouse(
            spark, locations.bronze, locations.warehouse, states, strict
        )
        report.add_build(build)
    return build


def run_weekly_refreshes(
    arrivals: DataFrame, locations: Locations, states: DataFrame, strict: bool = False
) -> Iterator[WeeklyRun]:
    """Backfill file arrivals with one refresh per week, reusing weeks completed by an earlier call.

    A run that is blocked, or fails on a missing column, retains its bronze data so that a later week can fix it.
    ``MissingColumnsError`` is raised only if a column is still missing in the last week.
    """
    spark = arrivals.sparkSession
    warehouse = Warehouse(spark, locations.warehouse)
    failure_markers = Folder(spark, f"{locations.arrivals}/failed_builds")
    completed_builds = {build.label: build for build in warehouse.history()}
    arrival_week = week_start(to_date("arrived_at"))
    n_arrivals = 0
    live_state = (None, None)
    label = None
    for week, n_new in sorted(arrivals.groupBy(arrival_week).count().collect()):
        n_arrivals += n_new
        label = f"{week}-after-{n_arrivals}-arrivals"
        if label not in completed_builds and not failure_markers.has(label):
            load_arrivals(spark, arrivals.filter(arrival_week == week), locations)
            try:
                completed_builds[label] = warehouse.build(
                    locations.bronze, states, label, strict
                )
            except MissingColumnsError as error:
                log.error("Could not build the week of %s: %s", week, error)
                failure_markers.write_text(label, str(error))
        build = completed_builds.get(label)
        live_state = (week, build) if build and build.published else live_state
        yield WeeklyRun(week, build, *live_state)
    if label and label not in completed_builds:
        raise MissingColumnsError(failure_markers.read_text(label))


def refresh_week_by_week(
    arrivals: DataFrame, locations: Locations, states: DataFrame
) -> DataFrame:
    """Run the weekly refreshes and return a log of each run's build metrics and the resulting live build."""
    rows = []
    for run in run_weekly_refreshes(arrivals, locations, states):
        build_metrics = (None, None, None, False)
        n_live_facts = run.live and run.live.table("price_fact").count()
        if build := run.build:
            build_metrics = (
                build.row_counts["price_fact"],
                len(build.errors),
                len(build.warnings),
                build.published,
            )
        rows.append((run.week, *build_metrics, run.live_week, n_live_facts))
    return arrivals.sparkSession.createDataFrame(rows, RUN_LOG_SCHEMA)


def publish_week_by_week(
    arrivals: DataFrame, locations: Locations, states: DataFrame, strict: bool = False
) -> DataFrame:
    """Run the weekly refreshes, publish passing builds to the catalog, and return a log of what another session reads."""
    spark, rows = arrivals.sparkSession, []
    reader_session = spark.newSession()
    warehouse = Warehouse(spark, locations.warehouse)
    stats_query = " UNION ALL ".join(
        f"SELECT '{mart}', count(*), max({date_expr}) FROM {mart}"
        for mart, date_expr in MART_DATE_EXPRESSIONS.items()
    )
    for run in run_weekly_refreshes(arrivals, locations, states, strict):
        mart_stats = [(name, None, None) for name in MART_DATE_EXPRESSIONS]
        if run.live:
            publish_catalog_names(spark, warehouse, run.live)
            mart_stats = reader_session.sql(stats_query).collect()
        rows += [(run.week, name, run.live_week, *stats) for name, *stats in mart_stats]
    return spark.createDataFrame(rows, CATALOG_READ_LOG_SCHEMA)
