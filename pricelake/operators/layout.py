"""Repartitioning helpers that co-locate similar rows and size partitions by row count.

A station's rows repeat its name and address, so they compress very well when co-located. Spark sizes tasks
by compressed bytes, which can give a task more rows than it can sort in memory. These functions
therefore count the rows eagerly.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

MIN_ROWS_PER_TASK = 20_000
ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 1_500_000
# Up to this many partitions Spark skips the sort on shuffle write, which justifies larger tasks.
UNSORTED_PARTITIONS = 200
MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` rows."""
    usable_cores = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    target_partitions = min(math.ceil(n_rows / ROWS_PER_TASK), UNSORTED_PARTITIONS)
    return max(
        usable_cores, target_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1
    )


def repartition_by_key(
    df: DataFrame, key: str, shrink: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Repartition by ``key``, so that aggregations and windows whose keys include it need no further shuffle.

    If the key may be skewed, pass ``shrink``. It is applied to the rows of hot keys to reduce them
    before the repartition, while they are still distributed across the cluster.
    """
    n_rows, is_hot = _profile_key_skew(df, key) if shrink else (df.count(), None)
    if is_hot is not None:
        df = df.filter(~is_hot).unionByName(shrink(df.filter(is_hot)))
    return _repartition_for_row_count(df, key, n_rows)


def apply_per_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must process each value of ``key`` independently, to a materialised DataFrame.

    Non-skewed keys are repartitioned once for all of its aggregations and windows. Hot keys stay distributed.
    """
    n_rows, is_hot = _profile_key_skew(df, key)
    if is_hot is None:
        return transform(_repartition_for_row_count(df, key, n_rows))
    return transform(
        _repartition_for_row_count(df.filter(~is_hot), key, n_rows)
    ).unionByName(transform(df.filter(is_hot)))


def repartition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Repartition a materialised DataFrame into even ranges of ``order_by``.

    A write partitioned by the first of those columns then produces a few large files.
    """
    return df.repartitionByRange(
        estimate_partition_count(df.sparkSession, df.count()), *order_by
    )


@contextmanager
def scans_sized_for(df: DataFrame) -> Iterator[None]:
    """Temporarily split scans of the materialised ``df`` into partitions small enough to sort in memory."""
    spark = df.sparkSession
    original = spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None)
    min_partitions = max(
        estimate_partition_count(spark, df.count()),
        int(original or spark.sparkContext.defaultParallelism),
    )
    spark.conf.set(MIN_SCAN_PARTITIONS_CONF, min_partitions)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(MIN_SCAN_PARTITIONS_CONF)
        else:
            spark.conf.set(MIN_SCAN_PARTITIONS_CONF, original)


def _profile_key_skew(df: DataFrame, key: str) -> tuple[int, Column | None]:
    """Return the row count and a predicate for keys with over ``ROWS_PER_TASK`` rows (``None`` if there are none)."""
    key_hash = xxhash64(key)
    key_counts = df.groupBy(key_hash.alias("digest")).count()
    hash_if_hot = when(col("count") > ROWS_PER_TASK, col("digest"))
    n_rows, hot_hashes = key_counts.agg(
        zeroifnull(F.sum("count")), collect_list(hash_if_hot)
    ).first()
    return n_rows, key_hash.isin(hot_hashes) if hot_hashes else None


def _repartition_for_row_count(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    # With a single partition Spark would not track that the output is partitioned by the key.
    return df.repartition(
        max(estimate_partition_count(df.sparkSession, n_rows), 2), key
    )
