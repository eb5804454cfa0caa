"""Detection of neighbouring stations of different companies that nearly always post the same prices."""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    size,
    struct,
)

from pricelake.analytics.competition import get_latest_station_prices
from pricelake.functions.keys import company_of
from pricelake.networks import agreement
from pricelake.networks.districts import DISTRICT_KEY, filter_known_districts
from pricelake.operators.components import connected_components
from pricelake.operators.joins import join_group_aggregates
from pricelake.operators.pairs import TILE_KEY, with_tiles
from pricelake.operators.quantiles import to_thousandths
from pricelake.storage.scratch import keep

# Pickle the helper module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(agreement)

STATIONS_PER_BAND = 4000
PAIR_SCHEMA = "state string, city string, district string, tax_id_a string, tax_id_b string, n_shared bigint, n_equal bigint"


def price_matching_pairs(
    observations: DataFrame,
    min_shared: int = 20,
    min_match_share: Fraction = Fraction(4, 5),
    band_size: int = STATIONS_PER_BAND,
) -> DataFrame:
    """Find station pairs with at least ``min_shared`` common product-weeks and ``min_match_share`` equal prices.

    Each station is aggregated to one price list, bounded by the number of product-weeks, and large
    districts are split into tiles of bounded size. Within a tile, candidates come from an index of
    equal prices, and only qualifying pairs are materialised as rows, one batch at a time.
    """

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("band")
        matches = agreement.find_matching_station_pairs(
            tile, min_shared, min_match_share
        )
        for indices_a, indices_b, n_shared, n_equal in agreement.batch_pairs(matches):
            pairs = {
                "tax_id_a": tile["tax_id"].take(indices_a),
                "tax_id_b": tile["tax_id"].take(indices_b),
            }
            district_cols = {name: tile[name].take(indices_a) for name in DISTRICT_KEY}
            yield from pa.table(
                {**district_cols, **pairs, "n_shared": n_shared, "n_equal": n_equal}
            ).to_batches()

    tiles = with_tiles(
        keep(_collect_price_lists(observations, min_shared)),
        DISTRICT_KEY,
        "tax_id",
        band_size,
    )
    id_cols = ("tax_id_a", "tax_id_b")
    return (
        tiles.groupBy(*DISTRICT_KEY, *TILE_KEY)
        .applyInArrow(match_tile, PAIR_SCHEMA)
        .withColumns({"tax_id_a": least(*id_cols), "tax_id_b": greatest(*id_cols)})
        .withColumn("match_share", col("n_equal") / col("n_shared"))
    )


def find_price_matching_rings(pairs: DataFrame) -> DataFrame:
    """Group the stations of matching pairs into rings (connected components) to be inspected together."""
    edges = keep(pairs.select("tax_id_a", "tax_id_b").distinct())
    edges_by_station = edges.select(
        explode(array(*edges.columns)).alias("tax_id")
    ).groupBy("tax_id")
    members = (
        connected_components(edges, "tax_id_a", "tax_id_b")
        .toDF("tax_id", "ring_id")
        .join(edges_by_station.agg(count("*").alias("n_partners")), "tax_id")
    )
    ring_stats = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), expr("sum(n_partners) DIV 2").alias("ring_links")
    )
    members_with_stats = join_group_aggregates(members, ring_stats, ["ring_id"])
    return members_with_stats.select(
        "tax_id", "ring_id", "ring_size", "ring_links", "n_partners"
    )


def _collect_price_lists(observations: DataFrame, min_length: int) -> DataFrame:
    """Collect parallel arrays of product-weeks (``slots``) and ``prices`` for each district and station."""
    entry = struct(
        concat_ws(" ", "week", "product").alias("slots"),
        to_thousandths("sale_price").alias("prices"),
    )
    return (
        get_latest_station_prices(
            filter_known_districts(observations), [*DISTRICT_KEY, "product", "week"]
        )
        .groupBy(*DISTRICT_KEY, "tax_id")
        .agg(collect_list(entry).alias("offers"))
        .filter(size("offers") >= min_length)
        .select(
            *DISTRICT_KEY,
            "tax_id",
            company_of("tax_id").cast("int").alias("company"),
            "offers.slots",
            "offers.prices"
        )
    )
