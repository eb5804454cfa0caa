"""Join and union helpers.

None of them uses a broadcast hint. Spark broadcasts a side when its runtime size allows it, and
otherwise shuffles both sides and splits skewed partitions. Until runtime statistics are available it
estimates from file sizes, which can make millions of prices look like a small table.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

MOST_ROWS_TO_BROADCAST = 250_000


def enrich_with_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add the lookup's other columns. Rows with a null or unlisted key stay, with nulls."""
    lookup_cols = [name for name in lookup.columns if name not in on]
    return df.join(lookup, list(on), "left").select(*df.columns, *lookup_cols)


def attach_dimension_key(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Look up the dimension's ``key`` by the natural key ``on``. It is null if any part of ``on`` is null."""
    return enrich_with_lookup(df, dimension.select(*on, key), on)


def join_dimension(
    fact: DataFrame, dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Add dimension attributes with an inner join, dropping unmatched fact rows.

    Uses a shuffle hash join with the dimension as the build side. The fact table is never broadcast.
    """
    return fact.join(
        dimension.select(key, *attributes).hint("shuffle_hash"), key
    ).select(*fact.columns, *attributes)


def find_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values with no match in ``parent_key``, with their counts in ``n_rows``.

    Aggregating first means that only distinct keys are joined, however many rows share one.
    """
    key_counts = (
        child.filter(col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(count("*").alias("n_rows"))
    )
    return key_counts.join(
        parent.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. Each join key appears once in the result, as in ``join(on=keys)``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key ``aggregates`` back to the rows without concentrating a hot key in one task.

    A plain join would reuse the aggregate's partitioning, and Spark only splits skewed partitions
    when both sides are shuffled. Null-safe keys force a shuffle of the final aggregates, so Spark also
    measures their actual size and broadcasts them if they are small enough.
    """
    return join_null_safe(df, aggregates, keys, how)


def hint_join_if_large(df: DataFrame, strategy: str = "merge") -> DataFrame:
    """Count a materialised DataFrame and add a ``strategy`` join hint if it is too large to broadcast."""
    return df.hint(strategy) if df.count() > MOST_ROWS_TO_BROADCAST else df


def filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``scope`` on all of its columns (null-safe semi join)."""
    return join_null_safe(df, scope, scope.columns, "left_semi")


def outside(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows that ``filter_to_scope`` excludes (null-safe anti join)."""
    return join_null_safe(df, scope, scope.columns, "left_anti")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
