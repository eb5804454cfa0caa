"""Deduplication, ranking and period-over-period comparison of ordered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    lag,
    row_number,
    struct,
    when,
    xxhash64,
)

from pricelake.functions.numbers import safe_ratio
from pricelake.operators.layout import repartition_by_key


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_pushdown: bool = False,
    gather_by: str | None = None,
    hashed: bool = True,
) -> DataFrame:
    """Keep each key's greatest row by ``order`` and then by its other columns. Nulls lose; null keys group.

    This is an aggregate, so every task reduces a key to one row before the shuffle and a key with any
    number of copies costs no more than another. If ``hashed``, a leading hash lets its sorts compare
    integers; otherwise an order by the keys that the rows already have saves those sorts.

    Where most keys have one row, that only sorts them twice and scatters like rows. ``gather_by`` names one of
    the keys to partition by instead; the rows are then sorted once, and only its hot values are reduced first.

    Later filters on the keys reach the scan. For a result that is ``shared`` by branches with different
    filters they stay above the aggregate instead, so that the branches need only one scan and shuffle.
    Those on ``gather_by`` always pass, since later steps must know that the result is partitioned by it.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    if gather_by:
        grouped = repartition_by_key(
            df, gather_by, shrink=lambda hot_df: dedup_latest(hot_df, keys, order_by)
        ).groupBy(*keys)
    else:
        grouped = df.groupBy(xxhash64(*keys), *keys) if hashed else df.groupBy(*keys)
    latest_df = grouped.agg(F.max(struct(*order_by, *other_cols)).alias("_winner"))
    latest_row = col("_winner")
    if block_pushdown:
        latest_df = latest_df.withColumns(
            {
                key: when(latest_row.isNotNull(), col(key))
                for key in keys
                if key != gather_by
            }
        )
    return latest_df.select(
        *(name if name in keys else latest_row[name].alias(name) for name in df.columns)
    )


def get_latest_attributes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return the attributes of each key's latest row. Nulls are not filled from older rows.

    Input already sorted by the keys, as validated observations are by station, is not sorted again.
    """
    required_cols = dict.fromkeys([*keys, *order_by, *attributes])
    return dedup_latest(df.select(*required_cols), keys, order_by, hashed=False).select(
        *keys, *attributes
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``rank_col``. Each task shuffles only its local top rows."""
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_no)
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("bigint"))
    )


def get_latest_rows(
    df: DataFrame, period_col: str, n: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the ``n`` latest rows by ``period_col``, numbered in a leading ``row_no`` column."""
    order_by = [desc(period_col), *map(asc_nulls_last, tie_breakers)]
    row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_no.alias("row_no"), "*")


def with_period_change(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the relative change in ``value_col`` from the key's previous row, regardless of gaps between periods."""
    previous = lag(value_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return df.withColumn(
        output_col, when(previous > 0, safe_ratio(col(value_col) - previous, previous))
    )


def with_run_number(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Number each key's runs of consecutive rows with the same ``value_col``, starting at 1.

    Each key has one row per period, so the number of periods bounds the window partition size.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    continues_run = (row_number().over(window) > 1) & lag(value_col).over(
        window
    ).eqNullSafe(col(value_col))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(output_col, ~continues_run).withColumn(
        output_col, count_if(output_col).over(cumulative_window)
    )
