"""Table writes are atomic, and scratch space is created under the shared checkpoint folder."""

import shutil
from itertools import islice
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import substring

from pricelake.errors import NoInputError, PricelakeError
from pricelake.storage.folders import Folder
from pricelake.storage.scratch import Scratch, get_checkpoint_folder
from pricelake.storage.table import Table, save_table
from pricelake.storage.versions import VersionedFolder
from tests.builders import read_folder_files, table
from tests.comparing import assert_same_rows

SCHEMA = "key string, value int"


def test_save_table_overwrites_without_affecting_existing_readers(spark, tmp_path):
    original_df = save_table(table(spark, [("a", 1)], SCHEMA), str(tmp_path), "t")
    save_table(table(spark, [("b", 2)], SCHEMA), str(tmp_path), "t")
    assert_same_rows(Table(spark, f"{tmp_path}/t").read(), [("b", 2)])
    assert_same_rows(original_df, [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), ["key"])
    with pytest.raises(NoInputError):
        target_table.read()
    target_table.overwrite(table(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "int(if(id = 7, raise_error('stopped'), id)) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        target_table.upsert(failing_df)
    assert_same_rows(target_table.read(), [("a", 1)])
    assert_same_rows(
        target_table.upsert(table(spark, [("a", 2)], SCHEMA)).rows(), [("a", 2)]
    )


def test_replace_by_key_does_not_modify_adopted_files(spark, tmp_path):
    table(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], SCHEMA).write.parquet(
        f"{tmp_path}/given"
    )
    original_files = read_folder_files(tmp_path / "given")
    target_table = Table(spark, f"{tmp_path}/t", ["key"])
    target_table.adopt(f"{tmp_path}/given")
    keys_df = table(spark, [("a",), (None,)], "key string")
    target_table.replace(
        keys_df, table(spark, [("a", "x")], "key string, extra string")
    )
    assert_same_rows(target_table.read(), [("a", None, "x"), ("b", 3, None)])
    assert read_folder_files(tmp_path / "given") == original_files


def test_revise_writes_only_changed_rows(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), ["key"])
    initial_snapshot = target_table.overwrite(
        table(spark, [("same", 1), ("moved", 2), ("gone", 3)], SCHEMA)
    )
    expected = [("same", 1), ("moved", None), ("new", 4)]
    target_table.revise(target_table.read(), table(spark, expected, SCHEMA))
    (change,) = target_table.changes_after(initial_snapshot.version)
    assert_same_rows(change.added(), [("moved", None), ("new", 4)])
    assert_same_rows(change.retired(), [("moved", 2), ("gone", 3)])
    assert_same_rows(target_table.read(), expected)


def test_partition_pruning_before_and_after_compaction(spark, tmp_path):
    target_table = Table(
        spark, str(tmp_path), ["key"], partition=substring("key", 1, 1)
    )
    target_table.append(table(spark, [("a1", 1), ("b1", 2)], SCHEMA))
    target_table.upsert(table(spark, [("a1", 3), ("a2", 4)], SCHEMA))
    partition_df = target_table.snapshot().rows({"a"})
    assert_same_rows(partition_df, [("a1", 3), ("a2", 4)])
    assert all("_partition=a" in path for path in partition_df.inputFiles())
    target_table.compact_if_fragmented(max_versions=1)
    assert_same_rows(target_table.read(), [("a1", 3), ("a2", 4), ("b1", 2)])
    assert [folder[-9:] for folder in target_table.superseded_folders()] == [
        "v00000002"
    ]
    assert all(
        "v00000001" in path for path in target_table.snapshot().rows({"b"}).inputFiles()
    )


def test_version_history_skips_uncommitted_and_deleted_versions(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    for number in range(1, 21):
        name = versions.begin()
        if number % 5:
            versions.commit(name, {"number": number})
    shutil.rmtree(tmp_path / "v00000016")
    assert [version.info["number"] for version in islice(versions.history(), 4)] == [
        19,
        18,
        17,
        14,
    ]
    assert versions.begin() == "v00000021"


def test_scratch_uses_checkpoint_folder_and_deletes_only_its_subfolder(spark):
    with Scratch(spark) as scratch:
        assert scratch.uri.startswith(Folder(spark, get_checkpoint_folder(spark)).uri)
        assert scratch.keep(spark.range(3)).count() == 3
    folder = Path(scratch.uri.removeprefix("file:"))
    assert folder.parent.exists() and not folder.exists()


def test_cluster_without_checkpoint_folder_raises():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(PricelakeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
