"""Grouping of tax ids that are connected through exact address matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, upper, when

from pricelake.functions.text import is_filled
from pricelake.operators.components import connected_components
from pricelake.operators.joins import join_group_aggregates
from pricelake.storage.scratch import keep

ADDRESS_KEY = ("state", "city", "street", "street_number")


def group_stations_by_site(valid_df: DataFrame) -> DataFrame:
    """Group tax ids by shared addresses, so that a station can be tracked across changes of owner and site.

    An address is used only if it is complete and its number has a digit; ``S/N`` (no number) never matches.
    """
    is_complete = (
        is_filled("state")
        & is_filled("city")
        & is_filled("street")
        & col("street_number").rlike("[0-9]")
    )
    address = when(
        is_complete,
        struct("state", "city", upper("street").alias("street"), "street_number"),
    )
    station_addresses = keep(
        valid_df.select("tax_id", address.alias("address")).distinct()
    )
    # Linking each tax id to the smallest one at its address connects them all with one edge each.
    anchors = (
        station_addresses.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("tax_id").alias("anchor"))
    )
    edges = join_group_aggregates(station_addresses, anchors, ["address"])
    components = connected_components(edges, "tax_id", "anchor").toDF(
        "tax_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    stations = station_addresses.groupBy("tax_id").agg(
        count("address").alias("n_addresses")
    )
    return stations.join(
        join_group_aggregates(components, group_sizes, ["group_id"]), "tax_id", "left"
    ).select(
        "tax_id",
        coalesce("group_id", "tax_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "n_addresses",
    )
