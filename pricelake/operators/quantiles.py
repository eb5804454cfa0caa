"""Exact quantiles for groups of any size.

Rows are first counted per distinct value. That shuffle spreads a skewed group over as many keys as it
has distinct values, and reduces it to a histogram whose size depends on the range of prices, not on
the row count. Histograms are additive, so coarser groups need no second pass over the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, percentile

from pricelake.operators.joins import join_group_aggregates
from pricelake.schemas import PRICE_TYPE

QUARTILES = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each value per key."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def merge_histograms(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Roll histograms up to coarser keys by summing their frequencies."""
    return counts.groupBy(*keys, value_col).agg(F.sum("frequency").alias("frequency"))


def to_thousandths(price_col: str) -> Column:
    """Convert a price to integer thousandths, so that quartile interpolation is exact."""
    return (col(price_col) * 1000).cast("bigint")


def from_thousandths(amount: Column) -> Column:
    """Convert thousandths to a price, rounded down to three decimal places: 5001.5 becomes 5.001."""
    return (floor(amount).cast("decimal(13,0)") / 1000).cast(PRICE_TYPE)


def describe_histogram(
    counts: DataFrame, keys: Sequence[str], price_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the count, min, max, median and quartiles of each key's histogram, plus any ``extra_aggs``."""
    quartiles = percentile(
        to_thousandths(price_col), list(QUARTILES.values()), col("frequency")
    )
    return counts.groupBy(*keys).agg(
        F.sum("frequency").alias("n_observations"),
        F.min(price_col).alias("min_price"),
        *(
            from_thousandths(quartiles[index]).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        F.max(price_col).alias("max_price"),
        *extra_aggs,
    )


def group_quantiles(df: DataFrame, keys: Sequence[str], price_col: str) -> DataFrame:
    """Compute each key's count, min, max, and interpolated median and quartiles, rounded down to three decimals."""
    return describe_histogram(histogram(df, keys, price_col), keys, price_col)


def group_median(df: DataFrame, keys: Sequence[str], price_col: str) -> DataFrame:
    """Compute each key's ``median_price``, rounded down to three decimal places."""
    return group_quantiles(df, keys, price_col).select(*keys, "median_price")


def continuous_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, step: float, output: str
) -> DataFrame:
    """Compute the unrounded median of a high-cardinality histogram.

    Values are grouped into bins of width ``step``. Bin totals locate the one or two bins that contain
    the median ranks, and only the values in those bins are sorted.
    """
    binned = counts.withColumn("_step", floor(col(value_col) / step))
    window = Window.partitionBy(*keys)
    n_below = F.sum("frequency").over(window.orderBy("_step")) - col("frequency")
    median_bins = (
        merge_histograms(binned, keys, "_step")
        .withColumns({"_below": n_below, "_total": F.sum("frequency").over(window)})
        .filter(_contains_median_rank())
        .drop("frequency")
    )
    n_below_in_bin = F.sum("frequency").over(
        Window.partitionBy(*keys, "_step").orderBy(value_col)
    ) - col("frequency")
    return (
        join_group_aggregates(binned, median_bins, [*keys, "_step"])
        .withColumn("_below", col("_below") + n_below_in_bin)
        .filter(_contains_median_rank())
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias(output))
    )


def _contains_median_rank() -> Column:
    n_below = col("_below")
    n_total = col("_total")
    return (2 * n_below <= n_total) & (2 * (n_below + col("frequency")) >= n_total)
