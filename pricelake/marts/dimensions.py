"""The product, locality and station dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, max_by, struct

from pricelake.functions.keys import surrogate_key
from pricelake.functions.text import map_to_category, is_filled
from pricelake.operators.aggregates import collapse_to_grain, distinct_keys
from pricelake.operators.joins import enrich_with_lookup
from pricelake.operators.windows import get_latest_attributes, with_run_number

# Product categories. Gas is sold by the cubic metre, so its prices are not comparable with the others.
GAS_CATEGORY = "Gás veicular"
LIQUID_CATEGORY = "Combustíveis líquidos"
PRODUCT_TO_CATEGORY = {"GNV": GAS_CATEGORY}

LOCALITY_COLUMNS = ("state", "city")
STATION_ATTRIBUTES = (
    "station_name",
    "street",
    "street_number",
    "district",
    "postcode",
    "city",
    "state",
)
RECENCY_ORDER = ("observed_on", "ingested_at", "observation_id")


def product_dim(valid_df: DataFrame) -> DataFrame:
    """Return one row per product with its unit and category, even if the unit has multiple spellings."""
    category = map_to_category("product", PRODUCT_TO_CATEGORY, LIQUID_CATEGORY)
    return collapse_to_grain(valid_df, ["product"], ["unit"]).withColumn(
        "category", category
    )


def locality_key() -> Column:
    return surrogate_key(*LOCALITY_COLUMNS)


def has_locality() -> Column:
    return col("state").isNotNull() & col("city").isNotNull()


def locality_dim(valid_df: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per state and city, with a surrogate key.

    The region comes from the lookup table because source files sometimes get it wrong.
    """
    localities = distinct_keys(valid_df, LOCALITY_COLUMNS).select(
        locality_key().alias("locality_id"), *LOCALITY_COLUMNS
    )
    return enrich_with_lookup(
        localities, states.select("state", "state_name", "region"), ["state"]
    )


def station_dim(valid_df: DataFrame) -> DataFrame:
    """Return the name, address and brand of each station as of its latest observation."""
    latest = get_latest_attributes(
        valid_df,
        ["tax_id"],
        RECENCY_ORDER,
        [*STATION_ATTRIBUTES, "brand", "observed_on"],
    )
    return latest.withColumnsRenamed(
        {"brand": "current_brand", "observed_on": "last_observed_on"}
    )


def station_brand_history(valid_df: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 brand history: contiguous periods from ``valid_from`` to ``valid_to`` (exclusive)."""
    daily_brands = (
        valid_df.filter(is_filled("brand"))
        .groupBy("tax_id", "observed_on")
        .agg(max_by("brand", struct("ingested_at", "observation_id")).alias("brand"))
    )
    periods = (
        with_run_number(daily_brands, ["tax_id"], "observed_on", "brand", "version_no")
        .groupBy("tax_id", "version_no", "brand")
        .agg(F.min("observed_on").alias("valid_from"), count("*").alias("n_dates"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("tax_id").orderBy("version_no")
    )
    return periods.select(
        "tax_id",
        "version_no",
        "brand",
        "valid_from",
        valid_to.alias("valid_to"),
        "n_dates",
    )
