"""Compare stations and chains with their local market (same city, week and product).

To avoid sorting or collecting all observations of a large market, ranking uses either distinct prices,
which are then joined back to the observations, or one price per station.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    max_by,
    percentile,
    row_number,
    struct,
    trunc,
    when,
)

from pricelake.functions.dates import month_start
from pricelake.functions.keys import company_of
from pricelake.functions.numbers import ratio
from pricelake.operators.joins import join_group_aggregates
from pricelake.operators.layout import apply_per_key
from pricelake.operators.quantiles import (
    from_thousandths,
    group_quantiles,
    histogram,
    to_thousandths,
)
from pricelake.schemas import CITY_MARKET_KEY, OBSERVATION_KEY
from pricelake.storage.scratch import keep


def get_latest_station_prices(
    observations: DataFrame, market_key: Sequence[str]
) -> DataFrame:
    """Return the latest price for each station and market."""
    return observations.groupBy(*market_key, "tax_id").agg(
        max_by("sale_price", "observed_on").alias("sale_price")
    )


def station_vs_local_market(observations: DataFrame) -> DataFrame:
    """Compute each observation's gap to the market median and the number of cheaper observations in its market."""
    market_window = Window.partitionBy(*CITY_MARKET_KEY)
    median = percentile(to_thousandths("sale_price"), 0.5, col("frequency")).over(
        market_window
    )
    price_levels = histogram(observations, CITY_MARKET_KEY, "sale_price").select(
        *CITY_MARKET_KEY,
        "sale_price",
        from_thousandths(median).alias("city_median"),
        F.sum("frequency").over(market_window).alias("n_market"),
        (
            F.sum("frequency").over(market_window.orderBy("sale_price"))
            - col("frequency")
        ).alias("n_cheaper"),
    )
    return join_group_aggregates(
        observations, price_levels, [*CITY_MARKET_KEY, "sale_price"]
    ).select(
        *OBSERVATION_KEY,
        "week",
        "state",
        "city",
        "sale_price",
        "city_median",
        (col("sale_price") - col("city_median")).alias("price_gap"),
        "n_market",
        "n_cheaper",
    )


def cheapest_stations(
    observations: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` cheapest stations per market, with current name and brand from the station dimension.

    Station attributes are joined while prices are still partitioned by station. Rows are then shuffled once, by city,
    product and quarter, so that repeated values compress well. A market has at most one price per station.
    """
    lookup = stations.groupBy("tax_id").agg(
        collect_list(struct("station_name", "current_brand")).alias("labels")
    )
    station_prices = get_latest_station_prices(observations, CITY_MARKET_KEY).dropna(
        subset=list(CITY_MARKET_KEY)
    )
    # Without an explicit count, AQE coalesces partitions by compressed size until they are too big to sort in memory.
    n_partitions = int(
        station_prices.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    window = Window.partitionBy(*CITY_MARKET_KEY, "quarter").orderBy(
        "sale_price", "tax_id"
    )
    frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    metrics = {
        "price_rank": row_number().over(window).cast("bigint"),
        "n_offers": count("sale_price").over(frame),
    }
    return (
        station_prices.join(lookup.hint("shuffle_hash"), "tax_id", "left")
        .withColumn("quarter", trunc("week", "quarter"))
        .repartition(n_partitions, "state", "city", "product", "quarter")
        .withColumns(metrics)
        .filter(col("price_rank") <= top_n)
        .select(
            *CITY_MARKET_KEY,
            "price_rank",
            "tax_id",
            "sale_price",
            "n_offers",
            inline("labels"),
        )
    )


def chain_vs_market(observations: DataFrame) -> DataFrame:
    """Compare each chain's prices with those of all other companies in the same markets, by month and product.

    The competitor mean is derived by subtracting the chain's totals from the market's, avoiding a pairwise self-join.
    """
    rows = keep(
        observations.select(*CITY_MARKET_KEY, "tax_id", "observed_on", "sale_price")
    )
    rows = rows.withColumn("company", company_of("tax_id"))
    chains = (
        rows.groupBy("company")
        .agg((F.min("tax_id") != F.max("tax_id")).alias("is_chain"))
        .filter("is_chain")
    )
    # Independent stations only contribute to the market aggregates, so filter them out here.
    chain_rows = keep(
        join_group_aggregates(
            rows, chains.hint("shuffle_hash"), ["company"], "left_semi"
        )
    )
    chain_totals = chain_rows.groupBy(*CITY_MARKET_KEY, "company").agg(
        count("*").alias("n_own"), F.sum("sale_price").alias("own_total")
    )
    price = col("sale_price")
    n_competitor_prices = col("n_market") - col("n_own")
    competitor_mean = ratio(col("market_total") - col("own_total"), n_competitor_prices)
    enriched = join_group_aggregates(
        chain_rows, chain_totals.hint("merge"), [*CITY_MARKET_KEY, "company"]
    )
    return (
        join_group_aggregates(
            enriched,
            apply_per_key(rows, "city", _aggregate_market_bounds).hint("merge"),
            CITY_MARKET_KEY,
        )
        .filter(n_competitor_prices > 0)
        .groupBy("company", month_start("observed_on").alias("month"), "product")
        .agg(
            count("*").alias("n_observations"),
            count_distinct("tax_id").alias("n_stations"),
            avg(ratio(price, competitor_mean)).alias("price_index"),
            count_if(price < col("contested_from")).alias("n_cheapest"),
            count_if(price > col("contested_to")).alias("n_dearest"),
        )
    )


def market_concentration(observations: DataFrame) -> DataFrame:
    """Compute ownership concentration and price spread of surveyed stations per month, city and product.

    ``hhi`` is the Herfindahl-Hirschman index of the companies' shares of stations; 1 is a monopoly.
    """
    keys = ["month", "state", "city", "product"]
    monthly = observations.withColumn("month", month_start("observed_on"))
    station_counts = monthly.groupBy(*keys, company_of("tax_id")).agg(
        count_distinct("tax_id").alias("owned")
    )
    n_owned = col("owned")
    n_stations = F.sum("owned")
    ownership = station_counts.groupBy(*keys).agg(
        n_stations.alias("n_stations"),
        count("*").alias("n_companies"),
        (F.sum(n_owned**2) / n_stations**2).alias("hhi"),
        (F.max(n_owned) / n_stations).alias("largest_share"),
    )
    spread = ratio(col("p75_price") - col("p25_price"), "median_price").alias(
        "relative_spread"
    )
    return ownership.join(
        group_quantiles(monthly, keys, "sale_price").select(
            *keys, "median_price", spread
        ),
        keys,
    )


def _aggregate_market_bounds(rows: DataFrame) -> DataFrame:
    """Compute each market's observation count, price total and competitive price bounds.

    Prices below ``contested_from`` all belong to a single company, as do prices above ``contested_to``.
    """
    price_levels = rows.groupBy(*CITY_MARKET_KEY, "sale_price").agg(
        count("*").alias("frequency"),
        F.min(col("company").cast("int")).alias("first_company"),
        F.max(col("company").cast("int")).alias("last_company"),
    )

    def price_if_multiple_companies(sort_order: Column) -> Column:
        window = Window.partitionBy(*CITY_MARKET_KEY).orderBy(sort_order)
        return when(
            F.min("first_company").over(window) != F.max("last_company").over(window),
            col("sale_price"),
        )

    return (
        price_levels.withColumn(
            "from_below", price_if_multiple_companies(asc("sale_price"))
        )
        .withColumn("from_above", price_if_multiple_companies(desc("sale_price")))
        .groupBy(*CITY_MARKET_KEY)
        .agg(
            F.sum("frequency").alias("n_market"),
            F.sum(col("sale_price") * col("frequency")).alias("market_total"),
            F.min("from_below").alias("contested_from"),
            F.max("from_above").alias("contested_to"),
        )
    )
