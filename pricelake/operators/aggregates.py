"""Aggregation and row count helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pricelake.operators.joins import union_by_name


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``, treating null as a value."""
    return df.select(*keys).distinct()


def collapse_to_grain(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, resolving conflicting attribute values by taking the maximum."""
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in attributes))


def group_min_max(df: DataFrame, keys: Sequence[str], price_col: str) -> DataFrame:
    """Compute ``n_observations``, ``min_price`` and ``max_price`` for each key."""
    return df.groupBy(*keys).agg(
        count("*").alias("n_observations"),
        F.min(price_col).alias("min_price"),
        F.max(price_col).alias("max_price"),
    )


def conditional_counts(
    df: DataFrame, conditions: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that meet each named condition in a single pass, per key or over the whole table."""
    return df.groupBy(*keys).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    origins = union_by_name(
        table.select(lit(name).alias("origin")) for name, table in tables.items()
    )
    return conditional_counts(origins, {name: col("origin") == name for name in tables})


def reconcile_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return a single row with the row counts ``n_before`` and ``n_after`` and their difference ``n_lost``."""
    counts = count_rows({"n_before": before_df, "n_after": after_df})
    return counts.withColumn("n_lost", col("n_before") - col("n_after"))
