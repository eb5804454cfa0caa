"""Deduplicate observations and filter out invalid ones.

Published files overlap and contain corrections, so only the latest version of each observation is kept.
Validation runs after deduplication: a correction with a price of zero removes the observation instead of
falling back to an older version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from pricelake.functions.keys import surrogate_key
from pricelake.marts.staging import STAGED_COLUMNS
from pricelake.operators.windows import dedup_latest
from pricelake.schemas import OBSERVATION_KEY

TAX_ID_DIGITS = 14
# Sale prices outside these bounds indicate a wrong unit or a conversion error.
MIN_PLAUSIBLE_PRICE = 0.5
MAX_PLAUSIBLE_PRICE = 25

# The highest-sorting version is kept. All remaining columns are tie-breakers, so deduplication is deterministic.
_PRIMARY_ORDER_COLUMNS = ("ingested_at", "source_file", "sale_price", "purchase_price")
VERSION_ORDER = _PRIMARY_ORDER_COLUMNS + tuple(
    name
    for name in STAGED_COLUMNS
    if name not in _PRIMARY_ORDER_COLUMNS + OBSERVATION_KEY
)


def has_valid_tax_id() -> Column:
    return length("tax_id") == TAX_ID_DIGITS


def has_valid_key() -> Column:
    """Check that a staged row has a valid tax id and a non-null observation date."""
    return has_valid_tax_id() & col("observed_on").isNotNull()


def has_valid_price() -> Column:
    return col("sale_price").isNotNull() & (col("sale_price") > 0)


def has_plausible_price() -> Column:
    return col("sale_price").between(MIN_PLAUSIBLE_PRICE, MAX_PLAUSIBLE_PRICE)


def get_version_order(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest prefix of ``VERSION_ORDER`` that determines the sale price and ``columns``.

    Versions that tie on this prefix are equal in all of those columns, so the remaining tie-breakers
    need not be read, cleaned or shuffled.
    """
    required_indices = [
        VERSION_ORDER.index(name)
        for name in ("sale_price", *columns)
        if name not in OBSERVATION_KEY
    ]
    return VERSION_ORDER[: max(required_indices) + 1]


def get_latest_versions(
    staged_df: DataFrame,
    columns: Sequence[str] = STAGED_COLUMNS,
    per: Sequence[str] = (),
    shared: bool = False,
    by_station: bool = True,
) -> DataFrame:
    """Return the latest version of each observation, valid or not, with at least ``columns``.

    ``per`` adds columns to the deduplication key.
    ``by_station`` eagerly counts rows per station and leaves the result partitioned by ``tax_id``.
    Disable it if the input is already partitioned that way or is expensive to recompute.
    """
    keys = (*per, *OBSERVATION_KEY)
    order_columns = get_version_order(columns)
    versions = staged_df.select(
        *(name for name in staged_df.columns if name in keys + order_columns)
    )
    return dedup_latest(
        versions,
        keys,
        order_columns,
        shared,
        gather_by="tax_id" if by_station else None,
    )


def filter_valid(versions: DataFrame) -> DataFrame:
    """Keep rows with a 14-digit tax id, a date and a positive sale price."""
    # A single predicate stops Spark from pushing down the key checks, which would clean every key twice to drop few rows.
    return versions.filter(when(has_valid_key(), col("sale_price")) > 0)


def with_observation_id(df: DataFrame) -> DataFrame:
    return df.select(surrogate_key(*OBSERVATION_KEY).alias("observation_id"), "*")


def with_margin_flags(df: DataFrame) -> DataFrame:
    """Add flags for whether the purchase price is positive and whether it exceeds the sale price."""
    purchase_price = col("purchase_price")
    return df.withColumns(
        {
            "has_margin": purchase_price.isNotNull() & (purchase_price > 0),
            "is_negative_margin": purchase_price.isNotNull()
            & (purchase_price > col("sale_price")),
        }
    )


def validate_versions(versions: DataFrame) -> DataFrame:
    """Filter deduplicated rows to valid ones and add their id, plus margin flags if ``purchase_price`` is present."""
    valid_df = with_observation_id(filter_valid(versions))
    return (
        with_margin_flags(valid_df)
        if "purchase_price" in versions.columns
        else valid_df
    )


def validated_observations(
    staged_df: DataFrame, columns: Sequence[str] = STAGED_COLUMNS, shared: bool = False
) -> DataFrame:
    """Return one valid row per station, product and date.

    Passing fewer ``columns`` allows column pruning in the scan. See ``dedup_latest`` for ``shared``.
    """
    return validate_versions(get_latest_versions(staged_df, columns, shared=shared))
