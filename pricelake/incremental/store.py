"""Storage for the latest version of each observation, used to maintain downstream tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    lag,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from pricelake.errors import PricelakeError
from pricelake.functions.dates import month_start, week_start
from pricelake.marts.staging import STAGED_COLUMNS, stage_observations
from pricelake.marts.validation import (
    validate_versions,
    has_valid_key,
    get_latest_versions,
    get_version_order,
)
from pricelake.operators.joins import (
    MOST_ROWS_TO_BROADCAST,
    hint_join_if_large,
    filter_to_scope,
)
from pricelake.operators.layout import repartition_by_key, repartition_by_range
from pricelake.schemas import OBSERVATION_KEY
from pricelake.storage.scratch import Scratch
from pricelake.storage.table import Snapshot, Table


def month_of_week(date: str) -> Column:
    """Return the month in which the date's week starts, so that a week never spans partitions."""
    return month_start(week_start(date))


def station_bucket(n_buckets: int) -> Column:
    """Return the hash bucket of ``tax_id``, so that all rows of a station share a bucket."""
    return pmod(xxhash64("tax_id"), lit(n_buckets))


class ObservationChange:
    """The changes that a single merge made to the validated observations.

    A stored version is only superseded by a higher one, so the highest version written is the current one.
    Deduplicating after filtering by station avoids joining entire partitions against their retired keys.
    """

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self.version = snapshot.version
        self.added = validate_versions(snapshot.added())
        self.removed = validate_versions(snapshot.retired())
        self.touched = self.added.unionByName(self.removed)

    def same_days(self, station_days_df: DataFrame) -> DataFrame:
        """Return valid post-merge observations for a materialized set of affected ``tax_id`` and ``days`` rows."""
        versions_df = self._sharing(lambda month, bucket: (month, bucket))
        joined_df = versions_df.join(
            hint_join_if_large(station_days_df, "shuffle_hash"), "tax_id"
        )
        return _get_latest_valid_versions(
            joined_df.filter(array_contains("days", col("observed_on"))).select(
                *versions_df.columns
            )
        )

    def same_weeks(self) -> DataFrame:
        """Return valid observations covering at least the affected weeks, without scanning other months."""
        return _get_latest_valid_versions(
            self._sharing(lambda month, bucket: month), by_station=True
        )

    def same_stations(self, scope_df: DataFrame) -> DataFrame:
        """Return the full history of the affected stations or series in ``scope_df``, without scanning other buckets."""
        return _get_latest_valid_versions(
            filter_to_scope(
                self._sharing(lambda month, bucket: bucket), scope_df
            ).repartition("tax_id")
        )

    def everything(self) -> DataFrame:
        """Return all valid observations after the merge."""
        return validate_versions(self._snapshot.rows())

    def _sharing(self, key_func: Callable[[str, str], object]) -> DataFrame:
        changed_keys = {
            key_func(*partition.split("_"))
            for partition in self._snapshot.changed_partitions()
        }
        partitions = {
            partition
            for partition in self._snapshot.partitions()
            if key_func(*partition.split("_")) in changed_keys
        }
        return self._snapshot.written(partitions)


def _get_latest_valid_versions(
    versions_df: DataFrame, by_station: bool = False
) -> DataFrame:
    return validate_versions(
        get_latest_versions(versions_df, versions_df.columns, by_station=by_station)
    )


class ObservationStore:
    """Stores the latest version of each observation, partitioned by week-start month and station bucket.

    The latest version is stored even if it is invalid, so that a late-arriving older valid version cannot
    become current. The contents depend only on the set of rows merged, never on their order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = STAGED_COLUMNS,
        n_buckets: int = 1,
    ):
        self._columns = columns
        self._n_buckets = n_buckets
        self._partition = concat_ws(
            "_", month_of_week("observed_on"), station_bucket(n_buckets)
        )
        self.table = Table(spark, path, OBSERVATION_KEY, self._partition)

    def merge(
        self,
        bronze_df: DataFrame,
        on_first_load: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Clean bronze rows and upsert those that are new or supersede the stored version of their observation.

        After the initial load commits, ``on_first_load`` may read all stored versions from a temporary copy
        that is still clustered by station.
        """
        incoming_df = get_latest_versions(
            stage_observations(bronze_df), self._columns, shared=True
        ).filter(has_valid_key())
        if not self.table.exists():
            with Scratch(self.table.spark) as scratch:
                by_station_df = scratch.keep(incoming_df)
                # With the bucket first, a task gets several months of the same stations, which compress well together.
                partitioned_df = repartition_by_range(
                    by_station_df,
                    station_bucket(self._n_buckets),
                    month_of_week("observed_on"),
                    "tax_id",
                )
                self.table.append(partitioned_df, note=self._n_buckets, arranged=True)
                if on_first_load:
                    on_first_load(by_station_df)
            return
        snapshot = self.table.snapshot()
        if (snapshot.schema.names, snapshot.note) != (
            incoming_df.columns,
            self._n_buckets,
        ):
            raise PricelakeError(
                "This store was built for views that need other columns or buckets; use a new folder"
            )
        with Scratch(self.table.spark) as scratch:
            updates_df = scratch.keep(incoming_df)
            existing_df = snapshot.written(self.table.partitions_of(updates_df))
            # Existing rows with no matching update produce no changes, so filter them out before the shuffle.
            if updates_df.count() <= MOST_ROWS_TO_BROADCAST:
                existing_df = filter_to_scope(
                    existing_df, broadcast(updates_df.select(*OBSERVATION_KEY))
                )
            self.table.apply(
                self._contest(existing_df, updates_df), note=self._n_buckets
            )

    def _contest(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return updates that rank first for their key as added, and the latest row each supersedes as retired."""
        order_by = [
            *map(desc_nulls_last, get_version_order(self._columns)),
            desc("is_holder"),
        ]
        window = Window.partitionBy(*OBSERVATION_KEY).orderBy(*order_by)
        is_existing = col("is_holder")
        old_df = existing_df.withColumn("is_holder", lit(True))
        new_df = updates_df.withColumn("is_holder", lit(False))
        return (
            repartition_by_key(old_df.unionByName(new_df), "tax_id")
            .withColumns(
                {
                    "place": row_number().over(window),
                    "follows_holder": lag(is_existing).over(window),
                }
            )
            .filter("place = 1 AND NOT is_holder OR place = 2 AND NOT follows_holder")
            .withColumn("_side", when(is_existing, "retired").otherwise("added"))
            .drop("is_holder", "place", "follows_holder")
        )
