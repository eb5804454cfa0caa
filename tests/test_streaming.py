"""Streaming jobs match the batch results regardless of input order, batching or restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pricelake.schemas import ARRIVAL_SCHEMA, BRONZE_SCHEMA
from pricelake.storage.versions import VersionedFolder
from pricelake.streaming import queries
from pricelake.streaming.runner import run_available_now, read_stream
from tests import brute_force
from tests.builders import (
    INGESTED_AT,
    make_arrow_table,
    make_csv_bytes,
    append_to_table,
    make_visit,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect

BRONZE_JOBS = {
    "price_fact": queries.stream_fact_upsert,
    "city_weekly_prices": queries.stream_city_weekly_prices,
    "latest_prices": queries.stream_latest_prices,
    "price_jump_alerts": queries.stream_price_jump_alerts,
    "quality_counts": queries.stream_quality_monitor,
    "station_presence": queries.stream_station_presence,
}


def run_until_first_commit(monkeypatch, job, *args):
    """Fail the job right after its first table commit, before Spark checkpoints the micro-batch as complete."""
    original_commit = VersionedFolder.commit

    def commit_and_fail(*commit_args):
        original_commit(*commit_args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(VersionedFolder, "commit", commit_and_fail)
        job(*args)


@pytest.mark.parametrize("statement", BRONZE_JOBS)
def test_out_of_order_batches_with_restarts_match_sql(
    spark, small_dir, tmp_path, monkeypatch, statement
):
    rows = brute_force.read_table(small_dir, "bronze_prices")
    random.Random(5).shuffle(rows)
    job = BRONZE_JOBS[statement]
    args = (spark, f"{tmp_path}/data", f"{tmp_path}/out")
    for batch in (rows[:1000], rows[1000:]):
        append_to_table(
            tmp_path / "data", "bronze_prices", make_arrow_table(batch, BRONZE_SCHEMA)
        )
        run_until_first_commit(monkeypatch, job, *args)
        resumed_df = job(*args)
    assert assert_matches_sql(resumed_df, connect(small_dir), statement)


def test_backlog_is_split_into_micro_batches(spark, tmp_path):
    for station in range(3):
        append_to_table(
            tmp_path, "rows", make_arrow_table([make_visit(station)], BRONZE_SCHEMA)
        )
    batch_sizes = []
    stream_df = read_stream(
        spark, f"{tmp_path}/rows.parquet", BRONZE_SCHEMA, max_bytes_per_batch=1
    )
    run_available_now(
        stream_df,
        f"{tmp_path}/checkpoint",
        lambda batch_df: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [1, 1, 1]


def test_out_of_order_arrivals_are_applied_in_event_order(spark, tmp_path, monkeypatch):
    one_row_csv = make_csv_bytes([make_visit(1)])
    two_row_csv = make_csv_bytes([make_visit(1), make_visit(2)])
    empty_csv = make_csv_bytes([])
    versions_by_file = {
        "back.csv": [one_row_csv, two_row_csv, one_row_csv],
        "repeated.csv": [two_row_csv, one_row_csv, one_row_csv],
        "emptied.csv": [one_row_csv, empty_csv],
        "once.csv": [one_row_csv],
        "notes.txt": [one_row_csv],
    }
    batches = [[], []]
    for file_no, (name, contents) in enumerate(versions_by_file.items()):
        for version, content in enumerate(contents):
            batches[version % 2].append(
                (
                    10 * file_no + version,
                    INGESTED_AT + timedelta(version),
                    name,
                    content,
                )
            )
    args = spark, f"{tmp_path}/data", f"{tmp_path}/out"
    for batch in batches:
        append_to_table(
            tmp_path / "data", "file_arrivals", make_arrow_table(batch, ARRIVAL_SCHEMA)
        )
        run_until_first_commit(monkeypatch, queries.stream_files_to_bronze, *args)
        ingest_times_df = queries.stream_files_to_bronze(*args).select(
            "source_file", "ingested_at"
        )
    expected_versions = {"back.csv": 2, "repeated.csv": 1, "once.csv": 0}
    assert_same_rows(
        ingest_times_df,
        [
            (name, INGESTED_AT + timedelta(version))
            for name, version in expected_versions.items()
        ],
    )


def test_streamed_bronze_matches_reference_model(spark, odd_dir):
    model = brute_force.Installation().receive(
        brute_force.read_table(odd_dir, "file_arrivals")
    )
    assert_same_rows(
        queries.stream_files_to_bronze(spark, odd_dir),
        [tuple(row.values()) for row in model.rows()],
    )


def test_marts_are_rebuilt_only_on_new_arrivals(spark, small_dir, tmp_path):
    arrivals = brute_force.read_table(small_dir, "file_arrivals")
    random.Random(6).shuffle(arrivals)
    append_to_table(
        tmp_path,
        "states",
        make_arrow_table(
            brute_force.read_table(small_dir, "states"), "state string, region string"
        ),
    )
    for batch in (arrivals[:7], arrivals[7:]):
        append_to_table(
            tmp_path, "file_arrivals", make_arrow_table(batch, ARRIVAL_SCHEMA)
        )
        queries.refresh_on_arrival(spark, str(tmp_path), f"{tmp_path}/out")
    summary_df = queries.refresh_on_arrival(spark, str(tmp_path), f"{tmp_path}/out")
    reference_conn = brute_force.connect_with_bronze_rows(
        small_dir, brute_force.Installation().receive(arrivals).rows()
    )
    assert assert_matches_sql(summary_df, reference_conn, "weekly_summary")
    assert len(list((tmp_path / "out" / "warehouse").glob("v*"))) == 2
