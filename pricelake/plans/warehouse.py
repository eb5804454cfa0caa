"""Build, validate and publish the warehouse using the write-audit-publish pattern.

Each build is written to its own folder, with one subfolder per layer, and validated there. A single commit
marker completes the build and records whether it is published. Consumers therefore switch to all new
marts atomically, and keep reading the previous ones after a failure or interruption.
"""

import logging
from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, map_from_arrays, when
from pyspark.sql.types import StructType

from pricelake.errors import NoInputError
from pricelake.functions.dates import month_start
from pricelake.marts.staging import STAGED_COLUMNS, stage_observations
from pricelake.marts.star import build_marts_for_write
from pricelake.marts.validation import validated_observations, with_observation_id
from pricelake.quality.suite import failed_checks, raise_on_errors, run_checks
from pricelake.session import run_concurrently
from pricelake.sources.bronze import bronze_version, require_columns, scan_bronze
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import DENSE_CODEC
from pricelake.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

STAGING_LAYER = "staging"
QUALITY_REPORT_TABLE = "quality_report"
MONTH_PARTITION_COLUMNS = {"price_fact": "observed_on"}
# Maps each relation to its layer. Staging holds views; the lookup layer keeps the name that consumers already use.
TABLE_TO_LAYER = {
    "states": "apoio",
    "stage_observations": STAGING_LAYER,
    "validated_observations": STAGING_LAYER,
    "product_dim": "marts",
    "locality_dim": "marts",
    "station_dim": "marts",
    "price_fact": "marts",
    "weekly_summary": "marts",
    QUALITY_REPORT_TABLE: "quality",
}


class Build:
    """A completed warehouse build, either published or blocked by quality checks."""

    def __init__(self, warehouse: Folder, version: Version):
        self._spark = warehouse.spark
        self._info = version.info
        self.path = warehouse.child(version.name)
        self.label: str | None = version.info["label"]
        self.published: bool = version.info["published"]
        self.errors: list[str] = version.info["failed"]["error"]
        self.warnings: list[str] = version.info["failed"]["warn"]
        self.statuses: dict[str, str] = version.info.get("statuses", {})
        self.row_counts: dict[str, int] = version.info["row_counts"]
        self.bronze_version: str | None = version.info["bronze_version"]

    def table(self, name: str) -> DataFrame:
        """Return a table from this build, or a staging view over the bronze version it was built from."""
        if TABLE_TO_LAYER[name] == STAGING_LAYER:
            staged = stage_observations(
                scan_bronze(self._spark, self._info["bronze"], self.bronze_version)
            )
            return (
                staged
                if name == "stage_observations"
                else validated_observations(staged)
            )
        return self._files(name).drop("month")

    def month_of(self, name: str, month: date) -> DataFrame:
        """Read one month of a month-partitioned table, pruning the other partitions."""
        return (
            self._files(name).filter(col("month") == month.replace(day=1)).drop("month")
        )

    def table_path(self, name: str) -> str:
        return _table_path(self.path, name)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._info["schemas"][name])

    def _files(self, name: str) -> DataFrame:
        return self._spark.read.schema(self.schema(name).add("month", "date")).parquet(
            self.table_path(name)
        )

    def register_views(self) -> None:
        """Register every relation as a temporary view named ``<layer>_<name>`` in this session."""
        for name in TABLE_TO_LAYER:
            self.table(name).createOrReplaceTempView(f"{TABLE_TO_LAYER[name]}_{name}")

    def raise_if_blocked(self) -> None:
        """Raise ``QualityError`` listing the checks that blocked publication of this build, if any."""
        raise_on_errors(self.errors)

    def overview(self) -> DataFrame:
        """Return one row per checked relation with its layer, kind, row count and check results."""
        layer, n_rows = (
            _map_literal(mapping)[col("table_name")]
            for mapping in (TABLE_TO_LAYER, self.row_counts)
        )
        checks_by_table = self.table(QUALITY_REPORT_TABLE).groupBy("table_name")
        return checks_by_table.agg(
            layer.alias("layer"),
            when(layer == STAGING_LAYER, "view").otherwise("table").alias("kind"),
            n_rows.cast("bigint").alias("n_rows"),
            count("*").alias("n_checks"),
            count_if(col("status") == "warn").alias("n_warnings"),
            count_if(col("status") == "error").alias("n_errors"),
            lit(self.published).alias("published"),
        )


class Warehouse:
    """The versioned warehouse builds stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._builds = VersionedFolder(spark, location)

    def history(self) -> Iterator[Build]:
        """Iterate over completed builds, published or not, newest first."""
        return (Build(self._builds, version) for version in self._builds.history())

    def latest(self) -> Build | None:
        return next(self.history(), None)

    def live(self) -> Build | None:
        """Return the latest published build, which is the one consumers read, or ``None``."""
        return next((build for build in self.history() if build.published), None)

    def open(self) -> Build:
        """Return the live build as a consistent snapshot that later publishes do not affect."""
        build = self.live()
        if build is None:
            raise NoInputError(f"Nothing has been published in {self._builds.uri}")
        return build

    def build(
        self,
        bronze_location: str,
        states: DataFrame,
        label: str | None = None,
        strict: bool = False,
    ) -> Build:
        """Fully rebuild the marts from bronze, run all quality checks, and publish if none reports an error.

        Raises without publishing if a required column is missing from every file or, with ``strict``, on a malformed date.
        Staging views are registered in this session as ``staging_<name>``, or ``blocked_<name>`` for a blocked build.
        """
        spark = self._spark
        bronze_uri = Folder(spark, bronze_location).uri
        lineage = {
            "bronze": bronze_uri,
            "bronze_version": bronze_version(spark, bronze_uri),
        }
        views = _build_staging_views(
            scan_bronze(spark, bronze_uri, lineage["bronze_version"]), strict
        )
        require_columns(spark, bronze_uri, STAGED_COLUMNS)
        version = self._builds.begin()
        path = self._builds.child(version)
        with Scratch(spark) as scratch:
            # Five marts and their checks read the validated rows, so materialize them to clean and shuffle only once.
            # Recompute observation_id because it would take more space than all other columns combined.
            validated = with_observation_id(
                scratch.keep(views["validated_observations"].drop("observation_id"))
            )
            tables_to_write = {
                "states": states,
                **build_marts_for_write(validated, states),
            }
            tables = run_concurrently(
                spark,
                {
                    name: partial(materialize, df, path, name)
                    for name, df in tables_to_write.items()
                },
            )
            report, row_counts = run_checks(
                {**tables, **views, "validated_observations": validated}
            )
        tables[QUALITY_REPORT_TABLE] = materialize(
            report.coalesce(1), path, QUALITY_REPORT_TABLE
        )
        schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
        metadata = {
            "label": label,
            **lineage,
            "row_counts": row_counts,
            "schemas": schemas,
        }
        build = self._publish_if_clean(version, report, metadata)
        for name, view in views.items():
            view.createOrReplaceTempView(
                f"{STAGING_LAYER if build.published else 'blocked'}_{name}"
            )
        return build

    def _publish_if_clean(
        self, version: str, report: DataFrame, metadata: dict
    ) -> Build:
        failures = failed_checks(report)
        results_by_severity = sorted(
            report.collect(),
            key=lambda row: ("pass", "warn", "error").index(row.status),
        )
        worst_status_by_table = {
            row.table_name: row.status for row in results_by_severity
        }
        quality_metadata = {
            "published": not failures["error"],
            "failed": failures,
            "statuses": worst_status_by_table,
        }
        build = Build(
            self._builds, self._builds.commit(version, quality_metadata | metadata)
        )
        for warning in build.warnings:
            log.warning("Data check warns: %s", warning)
        if build.published:
            log.info("Published %s", build.path)
        else:
            log.error("Did not publish %s: %s", build.path, "; ".join(build.errors))
        return build


def build_warehouse(
    spark: SparkSession,
    bronze_location: str,
    warehouse_location: str,
    states: DataFrame,
    strict: bool = False,
) -> Build:
    """Build the warehouse from ``bronze_location``, run quality checks, and publish if there are no errors."""
    return Warehouse(spark, warehouse_location).build(
        bronze_location, states, strict=strict
    )


def materialize(rows: DataFrame, build_path: str, name: str) -> DataFrame:
    """Write one table of a build as plain Parquet in its layer's folder, and read it back.

    Input for a month-partitioned table should already be clustered by month, or every task writes a file per month.
    """
    path = _table_path(build_path, name)
    writer = rows.write
    if name in MONTH_PARTITION_COLUMNS:
        with_month = rows.withColumn(
            "month", month_start(MONTH_PARTITION_COLUMNS[name])
        )
        writer = with_month.write.partitionBy("month").option(
            "compression", DENSE_CODEC
        )
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).drop("month")


def _table_path(build_path: str, name: str) -> str:
    return f"{build_path}/{TABLE_TO_LAYER[name]}/{name}"


def _build_staging_views(
    bronze: DataFrame, strict: bool = False
) -> dict[str, DataFrame]:
    staged = stage_observations(bronze, strict)
    return {
        "stage_observations": staged,
        "validated_observations": validated_observations(staged),
    }


def _map_literal(mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
