"""Price leadership: PageRank over the graph of stations that follow each other's price changes.

A station follows another each time it changes a product's price in the same direction, in the same
district, within a week after it. In a dense district that would produce a nearly complete graph, so
scores are propagated through hub nodes: when many stations change a price on the same day, they share
one hub, and each follower has a single edge to it. The result is the same as with direct edges, but
the edge count stays proportional to the number of price changes.

Stations and hubs have numeric ids. A station's id is its tax id, which is also the id of its own hub.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from pricelake.analytics.histories import with_previous_visit
from pricelake.functions.text import is_filled
from pricelake.marts.validation import TAX_ID_DIGITS
from pricelake.networks.districts import DISTRICT_KEY, filter_known_districts
from pricelake.operators.joins import join_group_aggregates, union_by_name
from pricelake.storage.scratch import Scratch, cached, keep

FOLLOW_WINDOW_DAYS = 7
DAYS_PER_SPAN = 56
DAMPING = 0.85
SHARED_HUB_THRESHOLD = 16
SHARED_HUB_ID_OFFSET = 10**TAX_ID_DIGITS
STATIONS_PER_SPREAD_HUB = 1_000_000
ITERATIONS_PER_CHECKPOINT = 4

PRICE_CHANGE_KEY = (*DISTRICT_KEY, "product", "is_rise")
DAILY_PRICE_CHANGE_KEY = (*PRICE_CHANGE_KEY, "day")


def price_leader_rank(
    valid_df: DataFrame, iterations: int = 20, crowd_size: int = SHARED_HUB_THRESHOLD
) -> DataFrame:
    """Compute each station's outgoing and incoming follow counts and ``leader_score``. The scores sum to one."""
    with Scratch(valid_df.sparkSession) as scratch:
        changes = scratch.keep(detect_price_changes(valid_df))
        shared_hubs = scratch.keep(_build_shared_hubs(changes, crowd_size, scratch))
        changes = _with_hubs(changes, shared_hubs)
        edges = scratch.keep(_build_follow_edges(changes, shared_hubs))
        members = scratch.keep(
            changes.select(
                explode(array("hub", "station")).alias("hub"), "station"
            ).distinct()
        )
        stations = scratch.keep(_count_follows(edges, members))
        n_stations = max(stations.count(), 1)
        out_edges, in_edges = _build_transitions(stations, edges, members, n_stations)
        scores = stations.select("station", lit(1 / n_stations).alias("leader_score"))
        # Partition and cache the edges once, so each iteration shuffles only the scores.
        with cached(out_edges, "station") as out_edges, cached(
            in_edges, "hub"
        ) as in_edges:
            for iteration in range(1, iterations + 1):
                scores = _propagate_scores(scores, out_edges, in_edges, n_stations)
                if (
                    iteration % ITERATIONS_PER_CHECKPOINT == 0
                    and iteration < iterations
                ):
                    scores = scratch.keep(scores)
            tax_id = lpad(col("station").cast("string"), TAX_ID_DIGITS, "0").alias(
                "tax_id"
            )
            return keep(
                stations.join(scores, "station").select(
                    tax_id, "n_follows", "n_followed", "leader_score"
                )
            )


def detect_price_changes(valid_df: DataFrame) -> DataFrame:
    """Return the observations in a known district whose price differs from the station's previous one.

    ``n_own`` counts the station's own changes with the same ``PRICE_CHANGE_KEY`` in the preceding week.
    """
    price_delta = col("sale_price") - col("previous_price")
    prior_week = (
        Window.partitionBy("tax_id", *PRICE_CHANGE_KEY)
        .orderBy("day")
        .rangeBetween(-FOLLOW_WINDOW_DAYS, -1)
    )
    return (
        filter_known_districts(with_previous_visit(valid_df))
        .filter((price_delta != 0) & is_filled("state") & is_filled("city"))
        .withColumns(
            {"station": col("tax_id").cast("bigint"), "is_rise": price_delta > 0}
        )
        .withColumn("day", unix_date("observed_on"))
        .select(
            "station",
            *DAILY_PRICE_CHANGE_KEY,
            count("*").over(prior_week).alias("n_own"),
        )
    )


def _build_shared_hubs(
    changes: DataFrame, crowd_size: int, scratch: Scratch
) -> DataFrame:
    """Assign a ``hub`` and ``hub_size`` to each daily group of more than ``crowd_size`` price changes."""
    districts = changes.groupBy(*DISTRICT_KEY).agg(
        count_distinct("station").alias("n_stations")
    )
    large_districts = scratch.keep(districts.filter(col("n_stations") > crowd_size))
    daily_counts = (
        changes.join(large_districts, list(DISTRICT_KEY), "left_semi")
        .groupBy(*DAILY_PRICE_CHANGE_KEY)
        .agg(count("*").alias("hub_size"))
    )
    hub_id = SHARED_HUB_ID_OFFSET + monotonically_increasing_id()
    return daily_counts.filter(col("hub_size") > crowd_size).withColumn("hub", hub_id)


def _with_hubs(changes: DataFrame, shared_hubs: DataFrame) -> DataFrame:
    """Add each price change's hub: the day's shared hub if there is one, otherwise the station's own."""
    return changes.join(shared_hubs, list(DAILY_PRICE_CHANGE_KEY), "left").withColumns(
        {"hub": coalesce("hub", "station"), "hub_size": coalesce("hub_size", lit(1))}
    )


def _build_follow_edges(changes: DataFrame, shared_hubs: DataFrame) -> DataFrame:
    """Build station-to-hub edges, weighted by the number of ``times`` the station follows the hub.

    Following a hub that the station belongs to creates a self-loop. A negative-weight edge to the
    station's own hub cancels it exactly.
    """

    # Bucket the range join by date, so a leading change is duplicated only if its window crosses a bucket boundary.
    def date_bucket(offset_days: int) -> Column:
        return floor((col("day") + offset_days) / DAYS_PER_SPAN)

    leaders = (
        changes.filter("hub = station")
        .select(*shared_hubs.columns)
        .unionByName(shared_hubs)
    )
    bucketed_leaders = leaders.withColumn(
        "span", explode(sequence(date_bucket(1), date_bucket(FOLLOW_WINDOW_DAYS)))
    )
    follow_events = (
        changes.select("station", *DAILY_PRICE_CHANGE_KEY, date_bucket(0).alias("span"))
        .join(
            bucketed_leaders.withColumnRenamed("day", "lead_day").hint("merge"),
            [*PRICE_CHANGE_KEY, "span"],
        )
        .filter((col("day") - col("lead_day")).between(1, FOLLOW_WINDOW_DAYS))
    )
    self_loop_corrections = changes.withColumn("times", -col("n_own")).filter(
        "times != 0"
    )
    return (
        follow_events.selectExpr("station", "hub", "hub_size", "1 AS times")
        .unionByName(
            self_loop_corrections.selectExpr(
                "station", "station AS hub", "1 AS hub_size", "times"
            )
        )
        .groupBy("station", "hub", "hub_size")
        .agg(F.sum("times").alias("times"))
        .filter("times != 0")
    )


def _count_follows(edges: DataFrame, members: DataFrame) -> DataFrame:
    outgoing = edges.selectExpr("station", "times * hub_size AS n_follows")
    incoming = join_group_aggregates(
        members, edges.groupBy("hub").agg(F.sum("times").alias("n_followed")), ["hub"]
    )
    return (
        union_by_name([outgoing, incoming])
        .groupBy("station")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_follows", "n_followed")
            )
        )
        .filter("n_follows > 0 OR n_followed > 0")
    )


def _build_transitions(
    stations: DataFrame, edges: DataFrame, members: DataFrame, n_stations: int
) -> tuple[DataFrame, DataFrame]:
    """Return the station-to-hub edges, with each hub member's ``share`` of the score, and the hub-to-station edges.

    Dangling nodes (stations that follow no others) distribute their score uniformly, through a few hubs
    with negative ids that together cover every station.
    """
    n_spread_hubs = math.ceil(n_stations / STATIONS_PER_SPREAD_HUB)
    share = col("times") / col("n_follows")
    weighted_edges = edges.join(stations.filter("n_follows > 0"), "station").select(
        "station", "hub", share.alias("share")
    )
    spread_hub_ids = explode(sequence(lit(-n_spread_hubs), lit(-1))).alias("hub")
    dangling_edges = stations.filter("n_follows = 0").select(
        "station", spread_hub_ids, lit(1 / n_stations).alias("share")
    )
    spread_members = stations.select(
        (-1 - pmod(xxhash64("station"), n_spread_hubs)).alias("hub"), "station"
    )
    return weighted_edges.unionByName(dangling_edges), members.join(
        stations, "station", "left_semi"
    ).unionByName(spread_members)


def _propagate_scores(
    scores: DataFrame, out_edges: DataFrame, in_edges: DataFrame, n_stations: int
) -> DataFrame:
    contribution = F.sum(col("leader_score") * col("share")).alias("amount")
    hub_totals = (
        out_edges.hint("merge").join(scores, "station").groupBy("hub").agg(contribution)
    )
    score = (1 - DAMPING) / n_stations + DAMPING * coalesce(F.sum("amount"), lit(0.0))
    return (
        in_edges.hint("merge")
        .join(hub_totals, "hub", "left")
        .groupBy("station")
        .agg(score.alias("leader_score"))
    )
