"""Quantile, distinct-count and frequent-items sketches. Tasks shuffle one bounded-size sketch per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricelake.functions.dates import month_start
from pricelake.operators.quantiles import QUARTILES, from_thousandths, to_thousandths
from pricelake.schemas import RAW_COLUMNS, STATE_MARKET_KEY

# 2**14 HyperLogLog registers take at most 16 kB and give a standard error of 0.8%.
HLL_PRECISION = 14
# The count error of a frequent-items sketch that tracks k values is at most 3.5 / k of the row count.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_FAN_IN = 256


def approx_weekly_quartiles(
    located_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute the exact count, min and max, and quartiles within ``rank_error``, per week, state and product."""
    quartiles = percentile_approx(
        to_thousandths("sale_price"), list(QUARTILES.values()), round(1 / rank_error)
    )
    return located_df.groupBy(*STATE_MARKET_KEY).agg(
        count("*").alias("n_observations"),
        F.min("sale_price").alias("min_price"),
        *(
            from_thousandths(quartiles[index]).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        F.max("sale_price").alias("max_price"),
    )


def station_sketches(valid_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the observed stations per month and state."""
    return (
        valid_df.filter(col("state").isNotNull())
        .groupBy(month_start("observed_on").alias("month"), "state")
        .agg(
            count("*").alias("n_observations"),
            _distinct_sketch("tax_id").alias("stations"),
        )
    )


def estimate_station_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct stations per month and state, per month, per state and overall."""
    return sketches_df.cube("month", "state").agg(
        F.sum("n_observations").alias("n_observations"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
    )


def approx_common_prices(
    valid_df: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find the prices that account for at least ``min_share`` of a product's monthly observations.

    Shares are accurate to within ``tolerance``. There are no false negatives, and false positives fall short
    of ``min_share`` by less than twice the tolerance.
    """
    threshold = min_share - tolerance
    n_reported = int(1 / threshold) + 1
    n_tracked = int(FREQUENT_ITEMS_ERROR / tolerance) + 1
    return (
        valid_df.filter(col("product").isNotNull())
        .withColumn("thousandths", to_thousandths("sale_price"))
        .groupBy(month_start("observed_on").alias("month"), "product")
        .agg(
            count("*").alias("n_observations"),
            expr(f"approx_top_k(thousandths, {2 * n_reported}, {n_tracked})").alias(
                "commonest"
            ),
        )
        .select(
            "month",
            "product",
            "n_observations",
            inline("commonest").alias("thousandths", "approx_count"),
        )
        .filter(col("approx_count") >= threshold * col("n_observations"))
        .withColumn("sale_price", from_thousandths(col("thousandths")))
        .select("month", "product", "sale_price", "n_observations", "approx_count")
    )


def approx_bronze_profile(bronze_df: DataFrame) -> DataFrame:
    """Compute row count, null count, max length and approximate distinct count per file and raw column.

    Runs in a single pass. Sketches of a file that spans many tasks are first merged into at most
    ``MERGE_FAN_IN`` buckets.
    """
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            F.max(length(name)).cast("bigint").alias("max_length"),
            _distinct_sketch(name).alias("sketch"),
        )
        for name in RAW_COLUMNS
    )
    return (
        bronze_df.select(
            *RAW_COLUMNS,
            "source_file",
            (spark_partition_id() % MERGE_FAN_IN).alias("part"),
        )
        .groupBy("source_file", "part")
        .agg(count("*").alias("n_rows"), array(*profiles).alias("columns"))
        .select("source_file", "n_rows", inline("columns"))
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_filled")).alias("n_null"),
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )
