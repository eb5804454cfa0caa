"""Data quality rules specific to fuel-price observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
    log10,
    struct,
    when,
)

from pricelake.functions.numbers import ratio
from pricelake.marts.staging import stage_observations
from pricelake.marts.validation import (
    MAX_PLAUSIBLE_PRICE,
    MIN_PLAUSIBLE_PRICE,
    has_plausible_price,
)
from pricelake.operators.aggregates import distinct_keys
from pricelake.operators.joins import join_group_aggregates
from pricelake.operators.quantiles import from_thousandths, group_median, to_thousandths
from pricelake.quality.checks import (
    check_accepted_values,
    check_range,
    check_share,
    check_unique,
)
from pricelake.schemas import OBSERVATION_KEY, STATE_MARKET_KEY
from pricelake.storage.scratch import keep

REQUIRED_COLUMNS = ("state", "city", "product", "observed_on", "sale_price")
# The fuels whose prices are collected.
ACCEPTED_PRODUCTS = (
    "GASOLINA",
    "GASOLINA ADITIVADA",
    "ETANOL",
    "DIESEL",
    "DIESEL S10",
    "GNV",
)


def find_missing_required_values(bronze: DataFrame) -> DataFrame:
    """Return one row per null required column in each staged row, with the raw value that failed to parse."""
    staged = stage_observations(bronze, carry=[struct(*REQUIRED_COLUMNS).alias("raw")])
    null_checks = (
        when(
            isnull(name),
            struct(lit(name).alias("column_name"), col("raw")[name].alias("raw_value")),
        )
        for name in REQUIRED_COLUMNS
    )
    violations = staged.withColumn("gap", explode(array(*null_checks))).filter(
        col("gap").isNotNull()
    )
    return violations.select("gap.*", "source_file", *OBSERVATION_KEY)


def find_duplicate_observations(staged: DataFrame) -> DataFrame:
    """Return duplicate observation keys with their row count, distinct file and price counts, and price range."""
    versions = staged.groupBy(*OBSERVATION_KEY, "source_file", "sale_price").agg(
        count("*").alias("n_copies")
    )
    key_counts = versions.groupBy(*OBSERVATION_KEY).agg(
        F.sum("n_copies").alias("n_rows")
    )
    # Distinct counts are expensive, so compute them only for the few duplicate keys.
    return (
        join_group_aggregates(
            versions, key_counts.filter("n_rows > 1").drop("n_rows"), OBSERVATION_KEY
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count_distinct("source_file").alias("n_files"),
            count_distinct("sale_price").alias("n_prices"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
        )
    )


def find_products_with_multiple_units(validated: DataFrame) -> DataFrame:
    """Return products with more than one unit after cleaning. Null counts as a distinct unit."""
    violations = check_unique(
        distinct_keys(validated, ["product", "unit"]),
        "product",
        F.min("unit").alias("min_unit"),
        F.max("unit").alias("max_unit"),
        bool_or(isnull("unit")).alias("has_null_unit"),
    )
    return violations.withColumnRenamed("n_rows", "n_units")


def find_unknown_products(validated: DataFrame) -> DataFrame:
    """Return product names not in ``ACCEPTED_PRODUCTS``, with their row count and date range."""
    date_range_aggs = F.min("observed_on").alias("first_observed_on"), F.max(
        "observed_on"
    ).alias("last_observed_on")
    return check_accepted_values(
        validated, "product", ACCEPTED_PRODUCTS, *date_range_aggs
    )


def find_implausible_prices(observations: DataFrame) -> DataFrame:
    """Return validated observations whose sale price is outside the plausible range."""
    violations = check_range(
        observations, "sale_price", MIN_PLAUSIBLE_PRICE, MAX_PLAUSIBLE_PRICE
    )
    return violations.select("observation_id", "product", "observed_on", "sale_price")


def suggest_price_corrections(
    observations: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return implausible prices, with a ``suggested_price`` where the decimal separator appears misplaced.

    The rescaled price is suggested only if it is within a relative ``tolerance`` of the market's median plausible price.
    """
    medians = group_median(
        observations.filter(has_plausible_price()), STATE_MARKET_KEY, "sale_price"
    )
    decimal_shift = F.round(log10(ratio("median_price", "sale_price"))).cast("int")
    multiplier, divisor = (
        F.pow(lit(10), greatest(exponent, lit(0)))
        for exponent in (decimal_shift, -decimal_shift)
    )
    rescaled_price = from_thousandths(
        to_thousandths("sale_price") * multiplier / divisor
    )
    within_tolerance = F.abs(ratio(rescaled_price, "median_price") - 1) <= tolerance
    return (
        join_group_aggregates(
            observations.filter(~has_plausible_price()),
            medians,
            STATE_MARKET_KEY,
            "left",
        )
        .select(*OBSERVATION_KEY, "source_file", "sale_price", "median_price")
        .withColumn(
            "suggested_price",
            when(within_tolerance & (decimal_shift != 0), rescaled_price),
        )
    )


def find_inconsistent_region_codes(staged: DataFrame) -> DataFrame:
    """Return, per file and state, the region codes that differ from that state's most frequent code."""
    counts = keep(
        staged.groupBy("source_file", "state", "region_code").agg(
            count("*").alias("n_rows")
        )
    ).dropna()
    most_frequent_codes = (
        counts.groupBy("state", "region_code")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("state")
        .agg(F.max(struct("n_rows", "region_code"))["region_code"].alias("usual_code"))
    )
    mismatches = join_group_aggregates(counts, most_frequent_codes, ["state"]).filter(
        "region_code != usual_code"
    )
    return mismatches.select(
        "source_file", "state", "region_code", "usual_code", "n_rows"
    )


def negative_margin_share(validated: DataFrame) -> DataFrame:
    """Check the share of negative margins among observations with a purchase price. They occur but should be rare."""
    result = check_share(validated, col("has_margin"), col("is_negative_margin"))
    return result.toDF("n_with_margin", "n_negative", "negative_share", "status")
