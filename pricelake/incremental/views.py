"""Incrementally maintained views, each recomputing only what a change requires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, isnull

from pricelake.analytics.histories import latest_prices, price_jumps
from pricelake.functions.dates import month_start
from pricelake.incremental.maintenance import StationView, View
from pricelake.incremental.store import ObservationChange, month_of_week
from pricelake.marts import summary
from pricelake.marts.dimensions import LOCALITY_COLUMNS, station_dim
from pricelake.marts.fact import price_fact
from pricelake.operators.joins import (
    outside,
    hint_join_if_large,
    union_by_name,
    filter_to_scope,
)
from pricelake.operators.windows import dedup_latest
from pricelake.schemas import (
    CITY_MARKET_KEY,
    OBSERVATION_KEY,
    STATE_MARKET_KEY,
    STATE_SERIES_KEY,
    STATION_SERIES_KEY,
)
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import Table

Revision = tuple[DataFrame, DataFrame]


class PriceFact(View):
    """Price fact table. Each row depends on one observation, so a refresh does not read the stored table."""

    name = "price_fact"
    keys = OBSERVATION_KEY
    builds_arranged = True
    gather_by = "tax_id"

    def partition(self) -> Column:
        return month_start("observed_on")

    def build(self, valid_df: DataFrame) -> DataFrame:
        # The store is partitioned by week-start month, so each of its files maps to at most two output months.
        return price_fact(valid_df)

    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> Revision:
        return price_fact(change.removed), price_fact(change.added)


class WeeklySummary(View):
    """Recomputes quartiles for affected weeks only, then derives their series' price changes from the summary itself.

    The table is unpartitioned: it has one row per week, state and product regardless of the number of stations.
    """

    name = "weekly_summary"
    keys = STATE_MARKET_KEY
    needs = LOCALITY_COLUMNS

    def __init__(self, states: DataFrame):
        self._states = states

    def build(self, valid_df: DataFrame) -> DataFrame:
        return summary.weekly_summary(valid_df, self._states)

    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> Revision:
        markets_df = scratch.keep(
            summary.filter_located_observations(change.touched)
            .select(*STATE_MARKET_KEY)
            .distinct()
        )
        recomputed_df = summary.compute_weekly_stats(
            filter_to_scope(
                summary.filter_located_observations(change.same_weeks()), markets_df
            )
        )
        series_df = filter_to_scope(table.read(), markets_df.select(*STATE_SERIES_KEY))
        stats_df = (
            outside(series_df, markets_df)
            .select(*recomputed_df.columns)
            .unionByName(recomputed_df)
        )
        return series_df, summary.build_summary_from_stats(stats_df, self._states)


class CityWeeklyPrices(View):
    """Recomputes each affected (city, week, product) group. A correction that moves a row affects two groups."""

    name = "city_weekly_prices"
    keys = CITY_MARKET_KEY
    needs = LOCALITY_COLUMNS

    def partition(self) -> Column:
        return month_of_week("week")

    def build(self, valid_df: DataFrame) -> DataFrame:
        return summary.city_weekly_prices(summary.market_observations(valid_df))

    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> Revision:
        markets_df = scratch.keep(
            summary.market_observations(change.touched)
            .select(*CITY_MARKET_KEY)
            .distinct()
        )
        markets_df = hint_join_if_large(markets_df)
        observations_df = filter_to_scope(
            summary.market_observations(change.same_weeks()), markets_df
        )
        return filter_to_scope(
            table.near(markets_df), markets_df
        ), summary.city_weekly_prices(observations_df)


class StationDim(StationView):
    """Keeps the latest of the stored row and the affected days. Reads history only if a station's last day is removed."""

    name = "station_dim"
    keys = ("tax_id",)

    def build(self, valid_df: DataFrame) -> DataFrame:
        return station_dim(valid_df)

    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> Revision:
        station_days_df = scratch.keep(
            change.touched.groupBy("tax_id").agg(
                collect_set("observed_on").alias("days")
            )
        )
        matched_df = table.near(station_days_df).join(
            hint_join_if_large(station_days_df), "tax_id"
        )
        old_df = matched_df.drop("days")
        retained_df = matched_df.filter(
            ~array_contains("days", col("last_observed_on"))
        ).drop("days")
        candidates_df = retained_df.unionByName(
            self.build(change.same_days(station_days_df))
        )
        proposed_df = scratch.keep(
            dedup_latest(candidates_df, self.keys, ["last_observed_on"])
        )
        return old_df, _recompute_from_history(
            self, old_df, proposed_df, "last_observed_on", change, scratch
        )


class LatestPrices(StationView):
    """Merges new prices with the two stored per series. Reads history only for a series that had one of those removed."""

    name = "latest_prices"
    keys = STATION_SERIES_KEY

    def build(self, valid_df: DataFrame) -> DataFrame:
        return latest_prices(valid_df)

    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> Revision:
        old_df = filter_to_scope(
            table.near(change.touched),
            hint_join_if_large(change.touched.select(*self.keys)),
        )
        latest_df = old_df.drop("previous_on", "previous_price")
        previous_df = old_df.filter("previous_on IS NOT NULL").selectExpr(
            *self.keys, "previous_on AS observed_on", "previous_price AS sale_price"
        )
        removed_keys_df = hint_join_if_large(change.removed.select(*OBSERVATION_KEY))
        retained_df = outside(union_by_name([latest_df, previous_df]), removed_keys_df)
        proposed_df = scratch.keep(
            self.build(retained_df.unionByName(change.added.select(*latest_df.columns)))
        )
        return old_df, _recompute_from_history(
            self, old_df, proposed_df, "previous_on", change, scratch
        )


class PriceJumpAlerts(StationView):
    """Recomputes all alerts of each affected series, since a late-arriving row can fall between any two observations."""

    name = "price_jump_alerts"
    keys = OBSERVATION_KEY
    needs = ("sale_price",)

    def build(self, valid_df: DataFrame) -> DataFrame:
        return price_jumps(valid_df)

    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> Revision:
        series_df = hint_join_if_large(change.touched.select(*STATION_SERIES_KEY))
        return filter_to_scope(table.near(series_df), series_df), self.build(
            change.same_stations(series_df)
        )


def _recompute_from_history(
    view: View,
    old_df: DataFrame,
    proposed_df: DataFrame,
    date_col: str,
    change: ObservationChange,
    scratch: Scratch,
) -> DataFrame:
    """Return ``proposed_df``, rebuilding from full history any key whose ``date_col`` moved back or is now missing.

    A stored row only covers its key from that date onward. Earlier observations exist only in the store.
    """
    new_dates_df = proposed_df.select(*view.keys, col(date_col).alias("reached"))
    date_regressed = col(date_col).isNotNull() & (
        isnull("reached") | (col("reached") < col(date_col))
    )
    rebuild_keys_df = scratch.keep(
        old_df.join(new_dates_df, list(view.keys), "left")
        .filter(date_regressed)
        .select(*view.keys)
    )
    if rebuild_keys_df.isEmpty():
        return proposed_df
    return outside(proposed_df, rebuild_keys_df).unionByName(
        view.build(change.same_stations(rebuild_keys_df))
    )
