"""Price history per station.

Validated data has at most one row per station, product and day, so every window partition in this
module is bounded by the number of days covered.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lag, lead, lit, when

from pricelake.functions.numbers import ratio
from pricelake.operators.windows import with_run_number, top_n_per_group
from pricelake.schemas import OBSERVATION_KEY, STATION_SERIES_KEY

PRICE_JUMP_THRESHOLD = Decimal("0.1")


def with_previous_visit(valid_df: DataFrame) -> DataFrame:
    """Add ``previous_on`` and ``previous_price``, dropping observations with a null product."""
    window = Window.partitionBy(*STATION_SERIES_KEY).orderBy("observed_on")
    return valid_df.filter(col("product").isNotNull()).withColumns(
        {
            "previous_on": lag("observed_on").over(window),
            "previous_price": lag("sale_price").over(window),
        }
    )


def latest_prices(valid_df: DataFrame) -> DataFrame:
    """Return the latest and previous price for each station and product."""
    columns = [*OBSERVATION_KEY, "sale_price", "brand", "state", "city"]
    latest_two = top_n_per_group(
        valid_df.select(*columns),
        STATION_SERIES_KEY,
        [desc("observed_on")],
        2,
        "recency",
    )
    return with_previous_visit(latest_two).filter("recency = 1").drop("recency")


def price_jumps(
    valid_df: DataFrame, threshold: Decimal = PRICE_JUMP_THRESHOLD
) -> DataFrame:
    """Return observations whose price changed by more than ``threshold``, as a fraction of the previous price."""
    price_change = col("sale_price") - col("previous_price")
    return (
        with_previous_visit(valid_df.select(*OBSERVATION_KEY, "sale_price"))
        .filter(F.abs(price_change) > col("previous_price") * lit(threshold))
        .withColumn("direction", when(price_change > 0, "up").otherwise("down"))
        .withColumn("price_ratio", ratio("sale_price", "previous_price"))
    )


def price_spells(valid_df: DataFrame) -> DataFrame:
    """Return each station's price spells (runs of constant price) with their initial price change and duration."""
    observations = valid_df.filter(col("product").isNotNull())
    spells = (
        with_run_number(
            observations, STATION_SERIES_KEY, "observed_on", "sale_price", "spell"
        )
        .groupBy(*STATION_SERIES_KEY, "spell", "sale_price")
        .agg(
            F.min("observed_on").alias("started_on"),
            F.max("observed_on").alias("last_seen_on"),
            count("*").alias("n_observations"),
        )
    )
    spell_window = Window.partitionBy(*STATION_SERIES_KEY).orderBy("spell")
    return spells.select(
        *STATION_SERIES_KEY,
        "started_on",
        "last_seen_on",
        "sale_price",
        "n_observations",
        (col("sale_price") - lag("sale_price").over(spell_window)).alias("price_step"),
        datediff(lead("started_on").over(spell_window), "started_on")
        .cast("bigint")
        .alias("days_held"),
    )
