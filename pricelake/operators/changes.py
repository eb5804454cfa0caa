"""Change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pricelake.operators.joins import join_null_safe


def compare_versions(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either version, with the keys, ``old`` and ``new`` structs, and an ``action``.

    The action is ``insert``, ``delete``, ``update`` or ``unchanged``. Comparisons are null-safe for
    both key and non-key columns.
    """
    attributes = struct(*(name for name in before_df.columns if name not in keys))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("update")
    )
    joined = join_null_safe(
        before_df.select(*keys, attributes.alias("old")),
        after_df.select(*keys, attributes.alias("new")),
        keys,
        "full",
    )
    return joined.withColumn("action", action)


def net_changes(
    old_df: DataFrame, new_df: DataFrame, partition_col: str | None = None
) -> DataFrame:
    """Return the rows that occur more often in one version, with ``_side`` set to ``added`` or ``retired``.

    ``partition_col`` co-locates rows with the same value so that they compress well. It must have no hot keys.
    """
    deltas = old_df.withColumn("_vote", lit(-1)).unionByName(
        new_df.withColumn("_vote", lit(1))
    )
    deltas = deltas.repartition(partition_col) if partition_col else deltas
    changes = (
        deltas.groupBy(*new_df.columns)
        .agg(F.sum("_vote").alias("_vote"))
        .filter("_vote != 0")
    )
    return changes.withColumn(
        "_side", when(col("_vote") > 0, "added").otherwise("retired")
    ).drop("_vote")
