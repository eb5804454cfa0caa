"""A versioned Parquet table that supports upserts by key without rewriting other rows (merge-on-read).

Each change is one Spark write containing the added rows and tombstones for the deleted ("retired") rows.
Reads scan the added rows once and anti-join only the partitions that have tombstones. The cost of a change
therefore scales with the partitions it touches, and it also serves as the change feed for downstream tables.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit
from pyspark.sql.types import StructType

from pricelake.errors import NoInputError
from pricelake.operators.changes import net_changes
from pricelake.operators.joins import hint_join_if_large, union_by_name
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import resolve_output_folder
from pricelake.storage.versions import Version, VersionedFolder

CHANGE_TYPES = ("added", "retired")
MAX_VERSIONS = 24
# Used for large tables. It halves the size of hexadecimal ids, which Spark's default codec cannot compress.
DENSE_CODEC = "zstd"


class Snapshot:
    """An immutable view of a table as of one commit."""

    def __init__(self, folder: Folder, version: Version):
        self._folder = folder
        self.version = version.name
        self._info = version.info
        self.note = version.info["note"]
        self.schema = StructType.fromJson(version.info["schema"])

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the live rows, optionally pruned to ``partitions`` if the table is partitioned."""
        added_parts, tombstone_parts = (
            self._parts_in(change_type, partitions) for change_type in CHANGE_TYPES
        )
        if not tombstone_parts:
            return self._scan(added_parts).drop("_version")
        partitions_to_merge = set(map(_parse_partition_value, tombstone_parts))
        added_df = self._scan(
            [
                part
                for part in added_parts
                if _parse_partition_value(part) in partitions_to_merge
            ]
        )
        tombstones_df = hint_join_if_large(
            self._scan(tombstone_parts).select(*self._info["keys"], "_version")
        )
        key_conditions = [
            col(f"row.{key}").eqNullSafe(col(f"later.{key}"))
            for key in self._info["keys"]
        ]
        is_older = coalesce("row._version", lit("")) < col("later._version")
        live_df = added_df.alias("row").join(
            tombstones_df.alias("later"), [*key_conditions, is_older], "left_anti"
        )
        unaffected_df = self._scan(
            [
                part
                for part in added_parts
                if _parse_partition_value(part) not in partitions_to_merge
            ]
        )
        return live_df.union(unaffected_df).drop("_version")

    def written(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``rows``, but skip the tombstone anti-join, so deleted rows are included."""
        return self._scan(self._parts_in("added", partitions)).drop("_version")

    def added(self) -> DataFrame:
        """Return the rows added by this commit."""
        return self._scan(self._own_parts("added")).drop("_version")

    def retired(self) -> DataFrame:
        """Return this commit's tombstones: the deleted rows, or only their keys."""
        return self._scan(self._own_parts("retired")).drop("_version")

    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self._info["added"]))

    def changed_partitions(self) -> set[str]:
        return {
            _parse_partition_value(part)
            for change_type in CHANGE_TYPES
            for part in self._own_parts(change_type)
        }

    def versions_in_use(self) -> set[str]:
        """Return the version folders required to read this snapshot."""
        return {self.version} | {
            part.partition("/")[0]
            for change_type in CHANGE_TYPES
            for part in self._info[change_type]
        }

    def _parts_in(
        self, change_type: str, partitions: Collection[str] | None
    ) -> list[str]:
        return [
            part
            for part in self._info[change_type]
            if partitions is None or _parse_partition_value(part) in partitions
        ]

    def _own_parts(self, change_type: str) -> list[str]:
        return [
            part for part in self._info[change_type] if part.startswith(self.version)
        ]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths = [part if ":/" in part else self._folder.child(part) for part in parts]
        schema = StructType(list(self.schema.fields)).add("_version", "string")
        if not paths:
            return empty_table(self._folder.spark, schema)
        return self._folder.spark.read.schema(schema).parquet(*paths)


class Table:
    """A versioned Parquet table. Reads need only its path; writing changes also requires its ``keys``.

    If a ``partition`` expression is given, rows are partitioned by its string value to enable
    partition pruning. The expression must depend only on the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._partition = partition
        self._versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def snapshot(self, version_name: str | None = None) -> Snapshot:
        """Return the snapshot at ``version_name``, defaulting to the latest commit."""
        version = (
            self._versions.version(version_name)
            if version_name
            else self._versions.latest()
        )
        if version is None:
            raise NoInputError(f"No table has been written to {self._versions.uri}")
        return Snapshot(self._versions, version)

    def read(self) -> DataFrame:
        return self.snapshot().rows()

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return self.read() if self.exists() else empty_table(self.spark, schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return set(df.agg(collect_set(self._partition.cast("string"))).first()[0])

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in ``df`` map to."""
        return self.snapshot().rows(
            None if self._partition is None else self.partitions_of(df)
        )

    def changes_after(self, version_name: str) -> list[Snapshot]:
        """Return the changes committed after ``version_name``, oldest first. Full table rewrites are excluded."""
        newer_versions = list(
            takewhile(
                lambda version: version.name > version_name, self._versions.history()
            )
        )
        return [
            Snapshot(self._versions, version)
            for version in reversed(newer_versions)
            if version.info["is_change"]
        ]

    def overwrite(
        self, df: DataFrame, note: Any = None, arranged: bool = False
    ) -> Snapshot:
        """Overwrite the table. ``note`` is JSON commit metadata, or a callable that builds it from the new snapshot.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        version_name = self._versions.begin()
        self._write(df, version_name, [], arranged)
        return self._commit(
            version_name,
            df.schema,
            {"added": self._parts(version_name), "retired": []},
            False,
            note,
        )

    def adopt(self, parquet_path: str) -> Snapshot:
        """Register existing Parquet files as the table's data, in place. The files are never modified."""
        schema = (
            self.spark.read.option("mergeSchema", True).parquet(parquet_path).schema
        )
        parts = {"added": [Folder(self.spark, parquet_path).uri], "retired": []}
        return self._commit(self._versions.begin(), schema, parts, False, None)

    def append(
        self, df: DataFrame, note: Any = None, arranged: bool = False
    ) -> Snapshot:
        """Append ``df``, whose keys must not already exist in the table."""
        return self.apply(df.withColumn("_side", lit("added")), note, arranged)

    def replace(self, keys: DataFrame, df: DataFrame, note: Any = None) -> Snapshot:
        """Delete all rows matching ``keys`` and insert ``df``, which may add columns to the schema."""
        change_dfs = [
            df.withColumn("_side", lit("added")),
            keys.withColumn("_side", lit("retired")),
        ]
        return self.apply(union_by_name(change_dfs), note)

    def upsert(self, df: DataFrame) -> Snapshot:
        """Upsert ``df`` by key, evaluating it only once."""
        return self.apply(df.withColumn("_side", explode(lit(list(CHANGE_TYPES)))))

    def revise(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        note: Any = None,
        gather_by: str | None = None,
    ) -> Snapshot:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the diff. Keys must be unique."""
        return self.apply(net_changes(old_df, new_df, gather_by), note)

    def apply(
        self, changes_df: DataFrame, note: Any = None, arranged: bool = False
    ) -> Snapshot:
        """Commit a change set whose ``_side`` column marks each row as ``added`` or ``retired``."""
        previous = self._versions.latest()
        version_name = self._versions.begin()
        self._write(changes_df, version_name, ["_side"], arranged)
        schema = (
            StructType.fromJson(previous.info["schema"]) if previous else StructType()
        )
        for field in changes_df.drop("_side").schema:
            if field.name not in schema.names:
                schema.add(field)
        parts = {
            change_type: (previous.info[change_type] if previous else [])
            + self._parts(f"{version_name}/_side={change_type}")
            for change_type in CHANGE_TYPES
        }
        return self._commit(version_name, schema, parts, True, note)

    def compact_if_fragmented(self, max_versions: int = MAX_VERSIONS) -> None:
        """Compact each partition whose files span more than ``max_versions`` commits."""
        snapshot = self.snapshot()
        latest = self._versions.latest()
        partition_versions = {
            (_parse_partition_value(part), part.partition("/")[0])
            for change_type in CHANGE_TYPES
            for part in latest.info[change_type]
        }
        fragmented = {
            partition
            for partition, count in Counter(
                partition for partition, _ in partition_versions
            ).items()
            if count > max_versions
        }
        if fragmented:
            version_name = self._versions.begin()
            self._write(snapshot.rows(fragmented), version_name, [])
            parts = {
                change_type: [
                    part
                    for part in latest.info[change_type]
                    if _parse_partition_value(part) not in fragmented
                ]
                for change_type in CHANGE_TYPES
            }
            parts["added"] += self._parts(version_name)
            self._commit(version_name, snapshot.schema, parts, False, snapshot.note)

    def superseded_folders(self) -> list[str]:
        """List the version folders the latest snapshot no longer references, for use by a retention policy."""
        in_use = self.snapshot().versions_in_use()
        return [
            self._versions.child(version.name)
            for version in self._versions.history()
            if version.name not in in_use
        ]

    def _write(
        self,
        df: DataFrame,
        version_name: str,
        partition_cols: list[str],
        arranged: bool = False,
    ) -> None:
        df = df.withColumn("_version", lit(version_name))
        codec = None
        if self._partition is not None:
            df = df.withColumn("_partition", self._partition)
            partition_cols = [*partition_cols, "_partition"]
            codec = DENSE_CODEC
            # Rebalancing avoids small files while still splitting skewed partitions.
            df = df if arranged else df.hint("rebalance", "_partition")
        df.write.mode("append").partitionBy(*partition_cols).parquet(
            self._versions.child(version_name), compression=codec
        )

    def _parts(self, relative_path: str) -> list[str]:
        return self._versions.find(
            relative_path
            if self._partition is None
            else f"{relative_path}/_partition=*"
        )

    def _commit(
        self,
        version_name: str,
        schema: StructType,
        parts: dict,
        is_change: bool,
        note: Any,
    ) -> Snapshot:
        metadata = {
            "keys": self.keys,
            "is_change": is_change,
            "note": note,
            **parts,
            "schema": schema.jsonValue(),
        }
        if callable(note):
            metadata["note"] = note(
                Snapshot(self._versions, Version(version_name, metadata))
            )
        return Snapshot(self._versions, self._versions.commit(version_name, metadata))


def save_table(
    df: DataFrame,
    out_dir: str | None,
    name: str,
    partition: Column | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Overwrite the table ``name`` in ``out_dir`` with ``df`` and read it back."""
    spark = df.sparkSession
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/{name}", partition=partition
    )
    return table.overwrite(df, arranged=arranged).rows()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def _parse_partition_value(part: str) -> str:
    return part.partition("/_partition=")[2]
