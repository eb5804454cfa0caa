"""Schema drift reports for the publisher's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    col,
    count,
    explode,
    lit,
    nullifzero,
    posexplode,
    size,
    when,
)

from pricelake.schemas import HEADER_TO_COLUMN
from pricelake.sources.bronze import build_header_mapping


def build_header_drift_report(fingerprints_df: DataFrame) -> DataFrame:
    """Report the missing, unknown and moved columns of each file that has a header."""
    expected = lit(list(HEADER_TO_COLUMN))
    actual = col("actual")
    headers_df = (
        fingerprints_df.select("file_name", col("header").alias("actual"))
        .filter(size(actual) > 0)
        .withColumn("header", explode(array_union(expected, actual)))
    )
    expected_position, actual_position = (
        nullifzero(array_position(headers, col("header")))
        for headers in (expected, actual)
    )
    drift = (
        when(actual_position.isNull(), "missing")
        .when(expected_position.isNull(), "unknown")
        .otherwise("moved")
    )
    return headers_df.filter(~expected_position.eqNullSafe(actual_position)).select(
        "file_name",
        "header",
        drift.alias("drift"),
        expected_position.alias("expected_position"),
        actual_position.alias("actual_position"),
    )


def compute_column_fill_rates(bronze_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """For each header in ``files_df``, count the files that have it and its non-null, null and distinct values."""
    header_mapping = build_header_mapping(bronze_df.schema)
    unpivoted_df = bronze_df.select(
        posexplode(array(*header_mapping.values())).alias("position", "value")
    )
    value_counts_df = unpivoted_df.groupBy("position", "value").agg(
        count("*").alias("n_rows")
    )
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum(when(col("value").isNotNull(), col("n_rows")).otherwise(0)).alias(
            "n_filled"
        ),
        F.sum(when(col("value").isNull(), col("n_rows")).otherwise(0)).alias("n_null"),
        count("value").alias("n_distinct"),
    )
    headers_df = files_df.select(explode(array_distinct("header")).alias("column_name"))
    file_counts_df = headers_df.groupBy("column_name").agg(count("*").alias("n_files"))
    named_stats_df = stats_df.withColumn(
        "column_name", lit(list(header_mapping))[col("position")]
    ).drop("position")
    return file_counts_df.join(named_stats_df, "column_name")
