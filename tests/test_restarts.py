"""Tests that a job that crashes and restarts after each commit produces the same rows as an uninterrupted run."""

from datetime import timedelta

import pytest

from pricelake.incremental import queries as incremental
from pricelake.plans import queries as plans
from pricelake.schemas import ARRIVAL_SCHEMA, BRONZE_SCHEMA, STATES_SCHEMA
from pricelake.storage.versions import VersionedFolder
from tests.builders import (
    INGESTED_AT,
    LATER_INGESTED_AT,
    make_arrow_table,
    make_csv_bytes,
    day,
    append_to_table,
    make_visit,
)
from tests.comparing import collect_sorted_rows


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def data_dir(tmp_path):
    append_to_table(
        tmp_path,
        "states",
        make_arrow_table([("SP", "São Paulo", "Sudeste")], STATES_SCHEMA),
    )
    return tmp_path


def crash_after_commits(monkeypatch, n_commits: int, job, *job_args) -> None:
    original_commit = VersionedFolder.commit
    commit_results = []

    def commit_and_maybe_crash(*commit_args):
        commit_results.append(original_commit(*commit_args))
        if len(commit_results) == n_commits:
            raise SimulatedCrash
        return commit_results[-1]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedFolder, "commit", commit_and_maybe_crash)
        job(*job_args)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            incremental.incremental_fact_merge,
            ["new_price"],
            [("delete", None), ("insert", 8), ("update", 7)],
        ),
        (
            incremental.incremental_weekly_summary,
            ["new_median"],
            [("delete", None), ("insert", 8), ("update", 7)],
        ),
        (
            incremental.station_dim_upsert,
            ["previous_brand"],
            [("delete", "A"), ("insert", None), ("update", "A")],
        ),
    ],
)
def test_incremental_updates_recover_from_crashes(
    spark, data_dir, monkeypatch, job, columns, expected
):
    rows = [make_visit(n, 7 * n, 5, brand="A") for n in range(2)]
    rows += [
        make_visit(n, 7 * n, price, brand="B", ingested_at=LATER_INGESTED_AT)
        for n, price in enumerate([7, 0, 8])
    ]
    append_to_table(data_dir, "bronze_prices", make_arrow_table(rows, BRONZE_SCHEMA))
    job_args = spark, str(data_dir), f"{data_dir}/out", LATER_INGESTED_AT
    # A restart recommits its merge, so these crash after the store and view commits of the build, then of the update.
    for n_commits in (1, 2, 3, 2):
        crash_after_commits(monkeypatch, n_commits, job, *job_args)
    assert collect_sorted_rows(job(*job_args), "action", *columns) == expected


def test_weekly_runs_recover_from_crashes(spark, data_dir, monkeypatch):
    weekly_batches = [[make_visit(1)], [make_visit(1), make_visit(2, price=99)]]
    arrivals = [
        (n, INGESTED_AT + timedelta(7 * n), "a.csv", make_csv_bytes(rows))
        for n, rows in enumerate(weekly_batches)
    ]
    append_to_table(
        data_dir, "file_arrivals", make_arrow_table(arrivals, ARRIVAL_SCHEMA)
    )
    job_args = spark, str(data_dir), f"{data_dir}/out"
    # For each week, crash after the bronze commit, the ledger commit and the build commit.
    for n_commits in (1, 2, 2) * len(weekly_batches):
        crash_after_commits(monkeypatch, n_commits, plans.publish_if_clean, *job_args)
    runs = collect_sorted_rows(plans.publish_if_clean(*job_args))
    assert runs == [
        (day(147), 1, 0, 0, True, day(147), 1),
        (day(154), 2, 1, 0, False, day(147), 1),
    ]
