"""The price fact table: one row per valid observation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pricelake.functions.dates import month_start
from pricelake.functions.numbers import safe_ratio
from pricelake.marts.dimensions import has_locality, locality_key
from pricelake.marts.validation import with_observation_id
from pricelake.operators.layout import repartition_by_range

FACT_COLUMNS = (
    "observation_id",
    "tax_id",
    "product",
    "locality_id",
    "observed_on",
    "brand",
    "sale_price",
    "purchase_price",
    "gross_margin",
    "margin_ratio",
    "is_negative_margin",
    "source_file",
    "ingested_at",
)


def with_margins(valid_df: DataFrame) -> DataFrame:
    """Add the gross margin and its ratio to the purchase price. Both are null if the purchase price is missing."""
    margin = when(col("has_margin"), col("sale_price") - col("purchase_price"))
    return valid_df.withColumns(
        {"gross_margin": margin, "margin_ratio": safe_ratio(margin, "purchase_price")}
    )


def with_locality_id(valid_df: DataFrame) -> DataFrame:
    """Add the foreign key to the locality dimension, or null if the state or city is missing.

    The key is a hash of state and city, so computing it directly avoids a join that large cities would skew.
    """
    return valid_df.withColumn("locality_id", when(has_locality(), locality_key()))


def price_fact(valid_df: DataFrame) -> DataFrame:
    """Return every valid observation with its dimension keys, brand on the observation date, margins and lineage."""
    return with_margins(with_locality_id(valid_df)).select(*FACT_COLUMNS)


def build_price_fact_by_month(valid_df: DataFrame) -> DataFrame:
    """Build ``price_fact`` from stored observations, range-partitioned for a write partitioned by month.

    Hashed ids do not compress, so they are derived after the shuffle.
    """
    repartitioned = repartition_by_range(
        valid_df.drop("observation_id"), month_start("observed_on"), "tax_id"
    )
    return price_fact(with_observation_id(repartitioned))
