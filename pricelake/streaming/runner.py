"""Helpers for reading Parquet as a stream and running queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a folder that receives new files, as a stream.

    By default the backlog is one micro-batch, which is cheapest. Set ``max_bytes_per_batch`` to commit more often.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source requires a directory unless the path is a glob, so wrap the name in braces.
    glob_pattern = f"{parent or '.'}/{{{name}}}"
    options = {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)


def run_available_now(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of the data that arrived since the last run, then stop.

    Spark replays an unfinished micro-batch on restart, so ``process_batch`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    query = writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
