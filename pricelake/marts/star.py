"""Build the star schema marts and the reports that join them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pricelake.functions.dates import month_start
from pricelake.functions.keys import company_of
from pricelake.marts.dimensions import (
    LOCALITY_COLUMNS,
    locality_dim,
    product_dim,
    station_dim,
)
from pricelake.marts.fact import price_fact, build_price_fact_by_month
from pricelake.marts.summary import weekly_summary
from pricelake.marts.validation import with_observation_id
from pricelake.operators.joins import (
    attach_dimension_key,
    join_group_aggregates,
    join_dimension,
)
from pricelake.operators.layout import repartition_by_key
from pricelake.operators.quantiles import group_quantiles


def build_marts(valid_df: DataFrame, states: DataFrame) -> dict[str, DataFrame]:
    """Return the five marts keyed by name. They are independent, so they can be written in parallel."""
    return {
        "product_dim": product_dim(valid_df),
        "locality_dim": locality_dim(valid_df, states),
        "station_dim": station_dim(valid_df),
        "price_fact": price_fact(valid_df),
        "weekly_summary": weekly_summary(valid_df, states),
    }


def build_marts_for_write(
    stored_df: DataFrame, states: DataFrame
) -> dict[str, DataFrame]:
    """Run ``build_marts`` on validated observations read from files, partitioning the fact table by month.

    Scan partitions are too large to sort in memory, so rows are repartitioned by station, without the large observation ids.
    """
    stations = station_dim(
        with_observation_id(
            repartition_by_key(stored_df.drop("observation_id"), "tax_id")
        )
    )
    return build_marts(stored_df, states) | {
        "station_dim": stations,
        "price_fact": build_price_fact_by_month(stored_df),
    }


def build_station_directory(stations: DataFrame, localities: DataFrame) -> DataFrame:
    """Enrich the station dimension with the locality key, the company and that company's station count."""
    with_locality = attach_dimension_key(
        stations, localities, LOCALITY_COLUMNS, "locality_id"
    )
    companies = stations.groupBy(company_of("tax_id").alias("company")).agg(
        count("*").alias("company_stations")
    )
    return join_group_aggregates(
        with_locality.withColumn("company", company_of("tax_id")),
        companies,
        ["company"],
    )


def build_regional_price_report(
    fact_df: DataFrame, localities: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly price quartiles per region and product, with category and unit to show which are comparable.

    Fact rows without a locality or product have no matching dimension row and are excluded.
    """
    with_region = join_dimension(fact_df, localities, "locality_id", ["region"])
    with_month = with_region.withColumn("month", month_start("observed_on"))
    quartiles = group_quantiles(
        with_month, ["month", "region", "product"], "sale_price"
    )
    return join_dimension(quartiles, products, "product", ["category", "unit"])
