"""Entry points for data quality checks and exclusion reports."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricelake.dataset import LAST_BUILD_TIME, Dataset
from pricelake.marts.dimensions import LOCALITY_COLUMNS, locality_key
from pricelake.marts.fact import with_locality_id
from pricelake.marts.staging import STAGED_COLUMNS, stage_observations
from pricelake.marts.star import build_marts
from pricelake.marts.validation import validated_observations
from pricelake.operators.aggregates import distinct_keys
from pricelake.quality import checks, exclusions, revisions, rules, suite, tax_ids
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import save_table

log = logging.getLogger(__name__)

CHECK_TIMES = (datetime(2025, 8, 1), datetime(2025, 9, 15), datetime(2025, 12, 1))


def quality_report(
    spark: SparkSession, data_dir: str, fail_on_error: bool = False
) -> DataFrame:
    """Return the results of all warehouse quality checks without building or publishing a warehouse.

    Error-level failures are logged as errors and, with ``fail_on_error``, raise ``QualityError``.
    """
    dataset = Dataset(spark, data_dir)
    with Scratch(spark) as scratch:
        # No check uses names, addresses, units or brands, so skip reading and cleaning those columns.
        states, validated = dataset.states(), scratch.keep(
            dataset.validated([*LOCALITY_COLUMNS, "purchase_price"])
        )
        validated = validated.withColumns(
            {name: lit("") for name in STAGED_COLUMNS if name not in validated.columns}
        )
        tables = {
            "states": states,
            "stage_observations": dataset.staged(),
            "validated_observations": validated,
        }
        report = suite.quality_report(tables | build_marts(validated, states))
    errors = suite.failed_checks(report)["error"]
    for error in errors:
        log.error("Data check failed: %s", error)
    if fail_on_error:
        suite.raise_on_errors(errors)
    return report


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check whether the bronze data is stale at each check time."""
    return checks.check_freshness(
        Dataset(spark, data_dir).bronze(), "ingested_at", check_times
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows missing a required value, with the source file and raw value."""
    return rules.find_missing_required_values(Dataset(spark, data_dir).bronze())


def check_repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that occur more than once before deduplication."""
    return rules.find_duplicate_observations(Dataset(spark, data_dir).staged())


def check_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have more than one unit after cleaning."""
    return rules.find_products_with_multiple_units(
        Dataset(spark, data_dir).validated(["unit"])
    )


def check_accepted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names that are not among the six accepted fuels."""
    return rules.find_unknown_products(Dataset(spark, data_dir).validated(["product"]))


def check_relationships(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_BUILD_TIME
) -> DataFrame:
    """Return foreign keys in the current fact table that are missing from the dimensions as of ``built_at``."""
    dataset = Dataset(spark, data_dir)
    loaded_before, _ = dataset.bronze_around(built_at)
    snapshot = validated_observations(
        stage_observations(loaded_before), LOCALITY_COLUMNS
    )
    keyed_snapshot = snapshot.withColumn("locality_id", locality_key())
    dimension_keys = {
        key: distinct_keys(keyed_snapshot, [key])
        for key in ("tax_id", "product", "locality_id")
    }
    return checks.check_relationships(
        with_locality_id(dataset.validated(LOCALITY_COLUMNS)), dimension_keys
    )


def check_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated observations with an implausible price. Any returned row is an error."""
    return rules.find_implausible_prices(
        Dataset(spark, data_dir).validated(["sale_price"])
    )


def check_tax_id_digits(
    spark: SparkSession, data_dir: str, table: str = "reissued_prices"
) -> DataFrame:
    """Return stations in a bronze table whose tax ID has 14 digits but invalid check digits."""
    staged = stage_observations(Dataset(spark, data_dir).table(table))
    return tax_ids.find_stations_with_invalid_check_digits(
        validated_observations(staged, ["station_name"], shared=True)
    )


def check_negative_margin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the share of observations with a negative margin exceeds the warning threshold."""
    return rules.negative_margin_share(
        Dataset(spark, data_dir).validated(["purchase_price"])
    )


def check_exclusion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the share of rows dropped by deduplication and validation exceeds the warning threshold."""
    dataset = Dataset(spark, data_dir)
    return checks.check_exclusion_rate(
        dataset.staged(), dataset.validated(["sale_price"])
    )


def quarantine_excluded_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every excluded row, with its reason and lineage, to the ``quarantine`` table."""
    return save_table(
        exclusions.find_excluded_rows(Dataset(spark, data_dir).staged()),
        out_dir,
        "quarantine",
    )


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the valid, superseded and invalid row counts for each source file."""
    return exclusions.build_file_quality_scorecard(Dataset(spark, data_dir).staged())


def check_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that assign a state a region code other than its most frequent one."""
    return rules.find_inconsistent_region_codes(Dataset(spark, data_dir).staged())


def price_typo_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausible prices that block publication, with suggested corrections based on the market median."""
    return rules.suggest_price_corrections(
        Dataset(spark, data_dir).market_observations()
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between observation and ingestion for each source file's new observations."""
    return revisions.compute_reporting_lag(Dataset(spark, data_dir).staged())


def summary_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each weekly median, to estimate how much a recent value may still change."""
    return revisions.build_summary_vintages(Dataset(spark, data_dir).staged())
