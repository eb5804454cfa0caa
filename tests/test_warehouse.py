"""Tests for warehouse builds, quality gates and refreshes."""

from datetime import timedelta

import pytest

from pricelake.dataset import RUN_TIME
from pricelake.errors import MissingColumnsError, NoInputError, QualityError
from pricelake.locations import Locations
from pricelake.plans import queries
from pricelake.plans.refresh import refresh
from pricelake.plans.report import read_latest_report
from pricelake.plans.warehouse import Warehouse
from pricelake.schemas import MANIFEST_SCHEMA
from tests import brute_force
from tests.builders import bronze, make_csv_bytes, put_files, table, make_visit
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows


def test_errors_and_crashes_block_publishing_but_warnings_do_not(
    spark, states, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def run_build(name, rows):
        bronze(spark, rows).write.parquet(f"{tmp_path}/{name}")
        return warehouse.build(f"{tmp_path}/{name}", states)

    with pytest.raises(NoInputError):
        warehouse.open()
    duplicates_build = run_build("repetitive", [make_visit(1), make_visit(1)])
    assert duplicates_build.published and len(duplicates_build.warnings) == 1
    assert spark.table("staging_stage_observations").count() == 2

    out_of_range_build = run_build(
        "implausible", [make_visit(1), make_visit(2, price=99)]
    )
    with pytest.raises(QualityError, match=r"range on price_fact\(sale_price\): 1"):
        out_of_range_build.raise_if_blocked()
    assert out_of_range_build.table("price_fact").count() == 2

    monkeypatch.setattr("pricelake.plans.warehouse.failed_checks", lambda report: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_build("stopped", [make_visit(1), make_visit(2), make_visit(3)])
    assert warehouse.latest().path == out_of_range_build.path
    assert warehouse.open().path == duplicates_build.path
    assert warehouse.open().table("price_fact").count() == 1


def test_build_fails_when_column_is_missing_from_all_files(spark, states, tmp_path):
    bronze(spark, [make_visit()]).drop("brand").write.parquet(f"{tmp_path}/bronze")
    with pytest.raises(MissingColumnsError, match="brand"):
        Warehouse(spark, f"{tmp_path}/warehouse").build(f"{tmp_path}/bronze", states)


def test_landing_failure_aborts_refresh(spark, states, tmp_path):
    locations = Locations.under(str(tmp_path))
    put_files(locations.downloads, {"a.csv": make_csv_bytes([make_visit()])})
    manifest_df = table(
        spark, [(1, "a", "csv", f"{tmp_path}/nowhere.csv")], MANIFEST_SCHEMA
    )
    with pytest.raises(NoInputError):
        refresh(spark, locations, "real", RUN_TIME, states, manifest_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["downloads", "reports"]
    assert_same_rows(
        read_latest_report(spark, locations),
        [("land", "a", 1, "error", "unreachable", None, None)],
    )


def test_run_report_with_existing_bronze(spark, odd_dir):
    landing_results, landed_files = brute_force.land(odd_dir)
    entries = {
        entry["entry_no"]: entry
        for entry in brute_force.read_table(odd_dir, "source_manifest")
    }
    responses = {
        response["uri"]: response
        for response in brute_force.read_table(odd_dir, "portal_files")
    }

    def get_failure_reason(entry_no):
        response = responses.get(entries[entry_no]["uri"])
        if response is None or response["status_code"] >= 400:
            return f"http_{response['status_code']}" if response else "unreachable"
        return (
            "unreadable"
            if brute_force.read_csv_members(response["file_bytes"]) is None
            else "no_csv"
        )

    expected = [
        (
            "land",
            name[:-4],
            entry_no,
            status,
            get_failure_reason(entry_no) if status == "error" else None,
            None,
            None,
        )
        for entry_no, name, status, *_ in landing_results
    ]
    model = brute_force.Installation(odd_dir)
    for name, action in model.load(landed_files, "real", RUN_TIME).items():
        encoding = (
            ("utf-8" if brute_force.is_utf8(landed_files[name]) else "latin-1")
            if action == "loaded"
            else None
        )
        expected.append(
            ("load", name, None, action, None, encoding, len(model.bronze[name]))
        )
    status_expr = "CASE WHEN n_errors > 0 THEN 'error' WHEN n_warnings > 0 THEN 'warn' ELSE 'pass' END"
    columns = f"'build', table_name, NULL, {status_expr}, NULL, NULL, n_rows"
    expected += fetch_sql_rows(
        brute_force.connect_with_bronze_rows(odd_dir, model.rows()),
        "build_warehouse",
        columns,
    )
    expected.append(("publish", "marts", None, "blocked", None, None, None))
    assert_same_rows(queries.refresh_run_report(spark, odd_dir), expected)


def test_weekly_refresh_is_idempotent(spark, odd_dir, tmp_path):
    model = brute_force.Installation()
    model.load(brute_force.land(odd_dir)[1], "real", RUN_TIME)
    reference_conn = brute_force.connect_with_bronze_rows(odd_dir, model.rows())
    published = not fetch_sql_rows(
        reference_conn, "quality_report", where="status = 'error'"
    )
    expected = fetch_sql_rows(reference_conn, "weekly_summary", f"*, {published}")
    for _ in range(2):
        assert_same_rows(
            queries.refresh_warehouse(spark, odd_dir, str(tmp_path)), expected
        )


def test_switch_to_sample_mode(spark, odd_dir):
    model = brute_force.Installation(odd_dir)
    model.load(
        brute_force.read_table_as_dict(odd_dir, "sample_files"), "sample", RUN_TIME
    )
    reference_conn = brute_force.connect_with_bronze_rows(odd_dir, model.rows())
    assert assert_matches_sql(
        queries.refresh_sample_mode(spark, odd_dir), reference_conn, "price_fact"
    )


def test_weekly_runs_publish_only_without_quality_errors(spark, small_dir):
    arrivals = brute_force.read_table(small_dir, "file_arrivals")

    def get_week_start(arrival):
        return arrival["arrived_at"].date() - timedelta(arrival["arrived_at"].weekday())

    expected, last_published = [], (None, None)
    for week in sorted(set(map(get_week_start, arrivals))):
        model = brute_force.Installation().receive(
            arrival for arrival in arrivals if get_week_start(arrival) <= week
        )
        reference_conn = brute_force.connect_with_bronze_rows(small_dir, model.rows())
        statuses = [
            status
            for (status,) in fetch_sql_rows(reference_conn, "quality_report", "status")
        ]
        n_facts = len(fetch_sql_rows(reference_conn, "price_fact"))
        published = "error" not in statuses
        last_published = (week, n_facts) if published else last_published
        expected.append(
            (
                week,
                n_facts,
                statuses.count("error"),
                statuses.count("warn"),
                published,
                *last_published,
            )
        )
    assert {run[4] for run in expected} == {True, False}
    assert_same_rows(queries.publish_if_clean(spark, small_dir), expected)
