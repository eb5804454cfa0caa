"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from pricelake.operators.joins import join_group_aggregates
from pricelake.storage.scratch import Scratch, keep


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` in an edge list with the smallest node of its ``component``. Self-loops are ignored.

    The number of iterations is logarithmic in the size of the largest component, so long chains are cheap.
    High-degree nodes are also cheap, because neighbours are aggregated to their minimum and never collected.
    """
    with Scratch(df.sparkSession) as scratch:
        oriented = df.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        edges = scratch.keep(oriented.filter("high != low"))
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        members = edges.select(
            explode(array("high", "low")).alias("node"), col("low").alias("component")
        )
        return keep(members.distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbourhoods = join_group_aggregates(
        edges, _smallest_neighbours(edges).toDF("low", "smallest"), ["low"], "left"
    )
    return neighbourhoods.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbourhoods = join_group_aggregates(edges, _smallest_neighbours(edges), ["high"])
    new_edges = neighbourhoods.select(explode(array("high", "low")), "smallest").toDF(
        "high", "low"
    )
    return new_edges.filter("high != low").distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either the centre of a star or a leaf with a single edge to a centre."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_leaf", "node"))
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("n_links"), F.max("is_leaf").alias("is_leaf")
    )
    return node_stats.filter("is_leaf = 1 AND n_links > 1").isEmpty()
