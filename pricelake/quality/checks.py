"""Generic data quality checks.

Row-level checks return the violations, so an empty result is a pass. Table-level checks return one row
with their metrics and a ``status``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, timestamp_diff, when

from pricelake.functions.dates import utc_literal
from pricelake.functions.numbers import ratio, safe_ratio
from pricelake.operators.aggregates import conditional_counts, reconcile_counts
from pricelake.operators.joins import find_orphans, union_by_name

# Warning threshold for the share of flagged rows in a table.
MAX_FLAGGED_SHARE = 0.05
# Freshness warning and error thresholds for the age of the latest load.
WARN_AFTER = timedelta(days=45)
ERROR_AFTER = timedelta(days=120)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate combinations of ``columns``, with ``n_rows`` and any extra aggregates. Nulls compare equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("n_rows"), *extra_aggs)
        .filter("n_rows > 1")
    )


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate non-null values, with ``n_rows`` and any extra aggregates."""
    return check_unique_combination(
        df.filter(col(column).isNotNull()), [column], *extra_aggs
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with ``n_rows`` and any extra aggregates."""
    violations = df.filter(~col(column).isin(*accepted_values))
    return violations.groupBy(column).agg(count("*").alias("n_rows"), *extra_aggs)


def check_range(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows whose value is outside the inclusive range. Nulls pass."""
    return df.filter(~col(column).between(min_value, max_value))


def check_relationships(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values missing from their dimension, with the fact row count for each."""
    return union_by_name(
        find_orphans(fact, key, dimension, key).select(
            lit(key).alias("link"),
            col(key).alias("missing_key"),
            col("n_rows").alias("n_facts"),
        )
        for key, dimension in dimensions.items()
    )


def check_share(
    df: DataFrame,
    in_scope: Column,
    is_flagged: Column,
    threshold: float = MAX_FLAGGED_SHARE,
) -> DataFrame:
    """Warn if the share of ``in_scope`` rows that are flagged exceeds ``threshold``. Pass if no rows are in scope."""
    counts = conditional_counts(
        df, {"n_among": in_scope, "n_flagged": in_scope & is_flagged}
    )
    return counts.withColumns(
        {
            "share": safe_ratio("n_flagged", "n_among"),
            "status": warn_above(ratio("n_flagged", "n_among"), threshold),
        }
    )


def check_exclusion_rate(
    staged: DataFrame, validated: DataFrame, threshold: float = MAX_FLAGGED_SHARE
) -> DataFrame:
    """Warn if the share of staged rows dropped by validation, including duplicates, exceeds ``threshold``."""
    counts = reconcile_counts(staged, validated).toDF(
        "n_staged", "n_validated", "n_excluded"
    )
    return counts.withColumns(
        {
            "exclusion_rate": safe_ratio("n_excluded", "n_staged"),
            "status": warn_above(ratio("n_excluded", "n_staged"), threshold),
        }
    )


def check_freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest timestamp's age and freshness status at each check time. An empty table gets ``error``."""
    latest_column = f"newest_{column}"
    age = col("as_of") - col(latest_column)
    status = (
        when(age <= lit(warn_after), "pass")
        .when(age <= lit(error_after), "warn")
        .otherwise("error")
    )
    age_days = timestamp_diff("MICROSECOND", latest_column, "as_of") / (
        timedelta(days=1) / timedelta(microseconds=1)
    )
    return (
        df.agg(F.max(column).alias(latest_column))
        .select(
            explode(array(*map(utc_literal, check_times))).alias("as_of"), latest_column
        )
        .withColumns({"age_days": age_days, "status": status})
    )


def warn_above(share: Column, threshold: float = MAX_FLAGGED_SHARE) -> Column:
    """Return ``warn`` if ``share`` exceeds ``threshold``, otherwise ``pass``. Nulls pass."""
    return when(share > threshold, "warn").otherwise("pass")
