"""Predefined network analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.dataset import Dataset
from pricelake.networks import leaders, linkage, matching, sites
from pricelake.networks.districts import DISTRICT_KEY


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax ids that are connected through shared addresses."""
    return sites.group_stations_by_site(
        Dataset(spark, data_dir).validated(sites.ADDRESS_KEY)
    )


def price_matching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbouring stations of different companies that nearly always post identical prices."""
    return matching.price_matching_pairs(
        Dataset(spark, data_dir).market_observations("district")
    )


def price_matching_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by pairs of price-matching stations."""
    return matching.find_price_matching_rings(price_matching_pairs(spark, data_dir))


def price_leader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by how much their neighbours follow their price changes, directly or indirectly."""
    return leaders.price_leader_rank(Dataset(spark, data_dir).validated(DISTRICT_KEY))


def station_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recorded combination of tax id, name and address to a physical station."""
    return linkage.link_station_records(
        Dataset(spark, data_dir).validated(linkage.RECORD_COLUMNS)
    )
