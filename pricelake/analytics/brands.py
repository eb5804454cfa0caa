"""Margins by brand and the effect of rebranding on prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    inline,
    lag,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from pricelake.marts.dimensions import has_locality
from pricelake.marts.fact import with_margins
from pricelake.marts.summary import with_relative_price
from pricelake.operators.joins import enrich_with_lookup
from pricelake.operators.quantiles import to_thousandths
from pricelake.schemas import STATE_MARKET_KEY


def margin_by_brand_region(valid_df: DataFrame, states: DataFrame) -> DataFrame:
    """Compute median margins and observation counts per region, brand and product."""
    group_keys = ["region", "brand", "product"]
    margins = with_margins(valid_df).withColumn(
        "state", when(has_locality(), col("state"))
    )
    margin_counts = (
        enrich_with_lookup(margins, states.select("state", "region"), ["state"])
        .groupBy(*group_keys, "gross_margin", "margin_ratio", "is_negative_margin")
        .agg(count("*").alias("frequency"))
    )
    frequency = col("frequency")
    return margin_counts.groupBy(*group_keys).agg(
        F.sum(frequency).alias("n_observations"),
        F.sum(when(col("gross_margin").isNotNull(), frequency).otherwise(0)).alias(
            "n_with_margin"
        ),
        F.sum(when(col("is_negative_margin"), frequency).otherwise(0)).alias(
            "n_negative"
        ),
        (percentile(to_thousandths("gross_margin"), 0.5, frequency) / 1000).alias(
            "median_margin"
        ),
        percentile("margin_ratio", 0.5, frequency).alias("median_margin_ratio"),
    )


def rebranding_price_effect(
    observations: DataFrame, brand_history: DataFrame, window_days: int = 56
) -> DataFrame:
    """Compare station prices, relative to the state median, in the ``window_days`` before and after each rebrand."""
    old_brand = lag("brand").over(Window.partitionBy("tax_id").orderBy("version_no"))
    rebrands = brand_history.select(
        "tax_id",
        col("valid_from").alias("switched_on"),
        old_brand.alias("old_brand"),
        col("brand").alias("new_brand"),
    ).filter(col("old_brand").isNotNull())

    # Bin rebrands by date to avoid matching each one against the station's entire history.
    def bin_id(date_col: str) -> Column:
        return floor(unix_date(date_col) / window_days)

    binned = rebrands.withColumn(
        "span", explode(sequence(bin_id("switched_on") - 1, bin_id("switched_on") + 1))
    )
    rebrand_lookup = (
        binned.groupBy("tax_id", "span")
        .agg(
            collect_list(struct("switched_on", "old_brand", "new_brand")).alias(
                "switches"
            )
        )
        .groupBy("tax_id")
        .agg(
            map_from_entries(collect_list(struct("span", "switches"))).alias("calendar")
        )
    )
    day_offset = datediff("observed_on", "switched_on")
    # Join on station only to avoid reshuffling the observations. Only rows near a rebrand are joined to the medians.
    near_rebrand = (
        observations.select(*STATE_MARKET_KEY, "tax_id", "observed_on", "sale_price")
        .join(rebrand_lookup.hint("shuffle_hash"), "tax_id")
        .select("*", inline(try_element_at("calendar", bin_id("observed_on"))))
        .filter(day_offset.between(-window_days, window_days - 1))
    )
    price_before = when(day_offset.between(-window_days, -1), col("relative_price"))
    price_after = when(day_offset.between(0, window_days - 1), col("relative_price"))
    return (
        with_relative_price(near_rebrand, among=observations)
        .groupBy("tax_id", "switched_on", "product", "old_brand", "new_brand")
        .agg(
            count(price_before).alias("n_before"),
            count(price_after).alias("n_after"),
            avg(price_before).alias("level_before"),
            avg(price_after).alias("level_after"),
        )
        .filter("n_before > 0 AND n_after > 0")
        .withColumn("effect_ratio", col("level_after") / col("level_before"))
    )
