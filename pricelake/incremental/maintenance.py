"""Incremental maintenance of tables derived from the observation store."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.incremental.store import (
    ObservationChange,
    ObservationStore,
    station_bucket,
)
from pricelake.marts.staging import STAGED_COLUMNS
from pricelake.marts.validation import validate_versions
from pricelake.operators.changes import compare_versions, net_changes
from pricelake.operators.joins import union_by_name
from pricelake.operators.layout import scans_sized_for
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import Scratch, keep
from pricelake.storage.table import Snapshot, Table

STATION_BUCKETS = 4


class View(ABC):
    """A materialized view over the validated observations that supports incremental refresh."""

    name: str
    keys: Sequence[str]
    needs: Sequence[str] = STAGED_COLUMNS
    n_buckets = 1
    # Whether the output of ``build`` is already clustered by ``partition``.
    builds_arranged = False
    # Column used to co-locate rows when diffing a revision, as in ``net_changes``.
    gather_by: str | None = None

    def partition(self) -> Column | None:
        """Return the partition expression, used to read and rewrite only the partitions that a change affects."""
        return None

    @abstractmethod
    def build(self, valid_df: DataFrame) -> DataFrame:
        """Build the full table from validated observations."""

    @abstractmethod
    def revise(
        self, table: Table, change: ObservationChange, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows that the change may affect, and their replacements."""


class StationView(View):
    """A view whose rows each depend on one station. Size ``n_buckets`` so that one month of a bucket fills a file."""

    def __init__(self, n_buckets: int = STATION_BUCKETS):
        self.n_buckets = n_buckets

    def partition(self) -> Column:
        return station_bucket(self.n_buckets)


class MaintainedTables:
    """An observation store and its downstream views, stored as tables under one directory.

    The store commits first, and each view commits the store version that it reflects together with its
    rows. After an interruption, a view resumes from that version, so each change is applied exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, views: Sequence[View]):
        self._spark = spark
        self._views = views
        columns = [name for view in views for name in view.needs]
        n_buckets = max(view.n_buckets for view in views)
        self._store = ObservationStore(
            spark, f"{root}/observations", columns, n_buckets
        )
        self._tables = {
            view.name: Table(spark, f"{root}/{view.name}", view.keys, view.partition())
            for view in views
        }
        self._bookmarks = Folder(spark, f"{root}/bookmarks")

    def apply(self, bronze_df: DataFrame) -> None:
        """Merge bronze rows and refresh every view. Rows may be late, duplicated or out of order."""
        self._store.merge(bronze_df, on_first_load=self._build_station_views)
        for view in self._views:
            self._catch_up(view, self._tables[view.name])
        self._store.table.compact_if_fragmented()

    def exists(self, name: str) -> bool:
        return self._tables[name].exists()

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def apply_once(self, bookmark: str, bronze_df: DataFrame) -> dict[str, Snapshot]:
        """Apply the rows unless ``bookmark`` already exists. Return each view's snapshot as of that bookmark."""
        if not self._bookmarks.has(bookmark):
            self.apply(bronze_df)
            current_versions = {
                name: table.snapshot().version for name, table in self._tables.items()
            }
            self._bookmarks.write_text(bookmark, json.dumps(current_versions))
        versions = json.loads(self._bookmarks.read_text(bookmark))
        return {
            name: self._tables[name].snapshot(version)
            for name, version in versions.items()
        }

    def changes_since(self, name: str, base_snapshot: Snapshot) -> DataFrame:
        """Return a view's net changes in ``compare_versions`` format, reading only commits after ``base_snapshot``."""
        table = self._tables[name]
        empty_df = base_snapshot.rows(partitions=())
        commits = table.changes_after(base_snapshot.version)
        change_dfs = (
            union_by_name([empty_df, *map(get_rows, commits)])
            for get_rows in (Snapshot.retired, Snapshot.added)
        )
        if len(commits) == 1:
            # A single commit already contains only net changes.
            return compare_versions(*change_dfs, table.keys)
        net_df = keep(net_changes(*change_dfs))
        old_df, new_df = (
            net_df.filter(col("_side") == side).drop("_side")
            for side in ("retired", "added")
        )
        return compare_versions(old_df, new_df, table.keys)

    def _build_station_views(self, versions_df: DataFrame) -> None:
        """Build station views from full histories, which reduce far more per task than the store's monthly partitions."""
        store_version = self._store.table.snapshot().version
        for view in self._views:
            table = self._tables[view.name]
            if isinstance(view, StationView) and not table.exists():
                with scans_sized_for(versions_df):
                    table.overwrite(
                        view.build(validate_versions(versions_df)),
                        note=store_version,
                        arranged=view.builds_arranged,
                    )

    def _catch_up(self, view: View, table: Table) -> None:
        if not table.exists():
            store_snapshot = self._store.table.snapshot()
            with scans_sized_for(store_snapshot.written()):
                view_df = view.build(ObservationChange(store_snapshot).everything())
                table.overwrite(
                    view_df, note=store_snapshot.version, arranged=view.builds_arranged
                )
            return
        table.compact_if_fragmented()
        for snapshot in self._store.table.changes_after(table.snapshot().note):
            change = ObservationChange(snapshot)
            with Scratch(self._spark) as scratch:
                table.revise(
                    *view.revise(table, change, scratch),
                    note=change.version,
                    gather_by=view.gather_by,
                )
