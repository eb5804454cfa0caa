"""Refresh run reports: source failures and their reasons, file load results, and mart build and publish status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, left, length, lit, struct, when

from pricelake.locations import Locations
from pricelake.operators.joins import union_by_name
from pricelake.plans.warehouse import Build
from pricelake.sources.bronze import list_bronze_files
from pricelake.sources.ingest import LoadReport
from pricelake.sources.landing import LandingReport
from pricelake.storage.table import Table, empty_table

REPORT_SCHEMA = "stage string, item string, entry_no bigint, status string, reason string, encoding string, n_rows bigint"


class RunReport:
    """Context manager that accumulates a run's stage results and writes them on exit, even on failure."""

    def __init__(self, spark: SparkSession, locations: Locations):
        self._spark, self._locations = spark, locations
        self._stages = [empty_table(spark, REPORT_SCHEMA)]

    def __enter__(self) -> "RunReport":
        return self

    def __exit__(self, *exc_info: object) -> None:
        Table(self._spark, self._locations.reports).overwrite(
            union_by_name(self._stages)
        )

    def add_landing(self, landing_report: LandingReport) -> None:
        source_name = left("file_name", length("file_name") - len(".csv"))
        self._add(
            "land",
            landing_report.entries.select(
                source_name.alias("item"), "entry_no", "status", "reason"
            ),
        )

    def add_load(self, load_report: LoadReport) -> None:
        encoding = when(col("action") == "loaded", col("encoding")).alias("encoding")
        files = load_report.files.select(
            col("file_name").alias("item"), col("action").alias("status"), encoding
        )
        row_counts = list_bronze_files(self._spark, self._locations.bronze).select(
            col("source_file").alias("item"), "n_rows"
        )
        self._add("load", files.join(row_counts, "item", "left").fillna({"n_rows": 0}))

    def add_build(self, build: Build) -> None:
        table_results = [
            (name, build.statuses[name], n_rows)
            for name, n_rows in build.row_counts.items()
        ]
        exploded_results = inline(
            array(*(struct(*map(lit, result)) for result in table_results))
        )
        single_row_df = self._spark.range(1, numPartitions=1)
        self._add(
            "build",
            single_row_df.select(exploded_results).toDF("item", "status", "n_rows"),
        )
        publish_status = lit("published" if build.published else "blocked")
        self._add(
            "publish",
            single_row_df.select(
                lit("marts").alias("item"), publish_status.alias("status")
            ),
        )

    def _add(self, stage: str, df: DataFrame) -> None:
        self._stages.append(df.withColumn("stage", lit(stage)))


def read_latest_report(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the latest run report. Reports from earlier runs are stored as earlier versions of the same table."""
    return Table(spark, locations.reports).read()
