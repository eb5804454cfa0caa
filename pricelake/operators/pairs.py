"""Tiled self-joins that distribute hot keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricelake.operators.joins import join_group_aggregates

TILE_KEY = ("low_band", "high_band")


def with_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, band_size: int
) -> DataFrame:
    """Hash each key's rows into bands of about ``band_size`` and replicate them to their tiles (pairs of bands).

    Any two rows of a key are paired in exactly one tile, and tile size is bounded regardless of skew.
    A key that fits in one band has a single tile, and keys with only one row are dropped.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size")).filter("_size > 1")
    n_bands = ceil(col("_size") / band_size)
    return (
        join_group_aggregates(df, group_sizes, keys)
        .withColumn("band", pmod(xxhash64(id_col), n_bands))
        .withColumn("_facing", explode(sequence(lit(0), n_bands - 1)))
        .withColumns(
            {
                "low_band": least("band", "_facing"),
                "high_band": greatest("band", "_facing"),
            }
        )
        .drop("_size", "_facing")
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *keys,
            *TILE_KEY,
        )
    )


def self_join_on_key(
    df: DataFrame, keys: Sequence[str], id_col: str, band_size: int = 1000
) -> DataFrame:
    """Self-join on ``keys``, returning the keys and both rows' other columns as structs ``a`` and ``b``.

    ``id_col`` must be unique within a key and is smaller in ``a``. Use this when the pairs themselves
    are the result, since it produces one row per pair.
    """
    tiles = with_tiles(df, keys, id_col, band_size)
    attributes = struct(*(name for name in df.columns if name not in keys))
    left = tiles.filter("band = low_band").select(
        *keys, *TILE_KEY, attributes.alias("lower")
    )
    right = tiles.filter("band = high_band").select(
        *keys, *TILE_KEY, attributes.alias("upper")
    )
    is_ordered = col("lower")[id_col] < col("upper")[id_col]
    return (
        left.join(right, [*keys, *TILE_KEY])
        .filter((col("low_band") < col("high_band")) | is_ordered)
        .select(
            *keys,
            when(is_ordered, col("lower")).otherwise(col("upper")).alias("a"),
            when(is_ordered, col("upper")).otherwise(col("lower")).alias("b"),
        )
    )
