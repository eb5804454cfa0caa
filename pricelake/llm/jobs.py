"""Spark helpers shared by the operators."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from pricelake.llm.arrays import SLICE_BYTES, byte_lengths, iter_batch_slices
from pricelake.storage.scratch import Scratch

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_batched_udf(
    kernel: Callable[..., pa.Array], return_type: str, budget: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that processes slices of about ``budget`` bytes, sized by the first column.

    Results are streamed per slice, so neither Python nor the JVM buffers the output of a whole batch.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark does not wrap a single input column in a tuple.
            columns = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in iter_batch_slices(byte_lengths(columns[0]), budget):
                yield kernel(*(column[batch_slice] for column in columns))

    return arrow_udf(apply, return_type)


def compute_num_partitions(
    spark: SparkSession, total_size: int | None, max_partition_size: int
) -> int:
    """Return the partition count needed to stay within ``max_partition_size``, with at least one per core."""
    return max(
        math.ceil((total_size or 0) / max_partition_size),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so that AQE does not coalesce compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an integer column, assigning consecutive values to partitions round-robin.

    Hash partitioning would cause skew, with several heavy groups in some partitions and none in others.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and let Spark clean up its upstream shuffle files immediately.

    If ``scratch`` is omitted, the result stays readable until the application exits.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return (scratch or Scratch(spark)).keep(df)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of ``keys``, independent of partitioning.

    A plain limit would fetch ``max_rows`` from every partition. Prefiltering keeps only about twice that in total.
    """
    key_hash = xxhash64(*keys)
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(key_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and replacing null text with an empty string."""
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return texts.filter("doc_id IS NOT NULL")
