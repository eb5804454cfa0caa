"""Tests that incrementally maintained tables always match a full rebuild."""

import random

import pytest

from pricelake.dataset import LAST_BUILD_TIME, Dataset
from pricelake.errors import PricelakeError
from pricelake.incremental import queries, views
from pricelake.incremental.maintenance import MaintainedTables
from pricelake.storage.table import MAX_VERSIONS, Table
from tests import brute_force
from tests.builders import INGESTED_AT, LATER_INGESTED_AT, bronze, tax_id, make_visit
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)


def make_high_churn_rows(seed, count):
    """Generate many versions of a few observations: price and location updates, retractions, restores and duplicates."""
    rng = random.Random(seed)
    return [
        make_visit(
            rng.randrange(25),
            on=rng.choice([0, 2, 30, 32, 70]),
            price=rng.choice([5.0, 5.2, 6.0, 0, None]),
            product=rng.choice(["GASOLINA", "GASOLINA", "GASOLINA", None]),
            city=rng.choice(["A", "B", None]),
            state=rng.choice(["TV", "FZ", "??"]),
            brand=rng.choice(["X", "Y"]),
            ingested_at=INGESTED_AT.replace(day=rng.randint(1, 5)),
        )
        for _ in range(count)
    ]


def test_all_views_match_full_rebuild_with_out_of_order_rows(
    spark, small_dir, tmp_path
):
    summary = views.WeeklySummary(Dataset(spark, small_dir).states())
    view_classes = [
        views.PriceFact,
        views.StationDim,
        views.CityWeeklyPrices,
        views.LatestPrices,
        views.PriceJumpAlerts,
    ]
    maintained_views = [summary, *(view_class() for view_class in view_classes)]
    tables = MaintainedTables(spark, str(tmp_path), maintained_views)
    applied_rows = []
    for batch in (
        make_high_churn_rows(1, 100),
        make_high_churn_rows(2, 150),
        make_high_churn_rows(3, 30),
    ):
        tables.apply(bronze(spark, batch))
        applied_rows += batch
        reference_conn = brute_force.connect_with_bronze_rows(small_dir, applied_rows)
        for view in maintained_views:
            assert assert_matches_sql(tables.read(view.name), reference_conn, view.name)


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    tables = MaintainedTables(spark, str(tmp_path), [views.PriceFact()])
    initial_version = tables.apply_once(
        "built", bronze(spark, [make_visit(1, price=5), make_visit(2, price=6)])
    )["price_fact"]
    new_prices = {1: 0, 2: 7, 3: 8}
    corrections = bronze(
        spark,
        [
            make_visit(n, price=price, ingested_at=LATER_INGESTED_AT)
            for n, price in new_prices.items()
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(views.PriceFact, "revise", lambda *args: 1 / 0)
        tables.apply(corrections)
    assert collect_sorted_rows(tables.read("price_fact"), "sale_price") == [(5,), (6,)]

    tables.apply(corrections)
    assert collect_sorted_rows(tables.read("price_fact"), "sale_price") == [(7,), (8,)]
    assert collect_sorted_rows(
        tables.changes_since("price_fact", initial_version), "action"
    ) == [("delete",), ("insert",), ("update",)]
    replay_snapshot = Table(spark, f"{tmp_path}/price_fact").snapshot()
    assert replay_snapshot.added().isEmpty() and replay_snapshot.retired().isEmpty()


def test_small_batches_do_not_read_or_rewrite_unaffected_partitions(
    spark, small_dir, tmp_path
):
    tables = MaintainedTables(spark, str(tmp_path), [views.PriceFact()])
    rows = [make_visit(n, day_offset) for n in range(3) for day_offset in (0, 70)]
    tables.apply(bronze(spark, rows))
    january_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*2024-01-01*/*.parquet")
    }
    assert len(january_files) == 2
    for path in january_files:
        path.write_bytes(b"damaged on purpose")
    for batch in range(MAX_VERSIONS + 1):
        rows.append(
            make_visit(
                batch % 5,
                70,
                batch % 7,
                ingested_at=LATER_INGESTED_AT.replace(minute=batch),
            )
        )
        tables.apply(bronze(spark, rows[-1:]))
    assert set(tmp_path.rglob("*2024-01-01*/*.parquet")) == set(january_files)
    for path, content in january_files.items():
        path.write_bytes(content)
    assert (
        len(Table(spark, f"{tmp_path}/observations").snapshot().versions_in_use()) < 5
    )
    assert assert_matches_sql(
        tables.read("price_fact"),
        brute_force.connect_with_bronze_rows(small_dir, rows),
        "price_fact",
    )


def test_single_station_batch_reads_only_its_bucket(spark, tmp_path):
    maintained_views = [
        views.LatestPrices(n_buckets=3),
        views.PriceJumpAlerts(n_buckets=3),
    ]
    tables = MaintainedTables(spark, str(tmp_path), maintained_views)
    tables.apply(
        bronze(
            spark,
            [
                make_visit(n, day_offset, 5 + day_offset / 35)
                for n in range(12)
                for day_offset in (0, 35, 70)
            ],
        )
    )
    retraction = bronze(spark, [make_visit(1, 70, 0, ingested_at=LATER_INGESTED_AT)])
    station_bucket = str(retraction.select(maintained_views[0].partition()).first()[0])
    for path in tmp_path.rglob("*.parquet"):
        if not path.parent.name.endswith(station_bucket):
            path.write_bytes(b"damaged on purpose")
    tables.apply(retraction)
    for view in maintained_views:
        bucket_df = (
            Table(spark, f"{tmp_path}/{view.name}").snapshot().rows({station_bucket})
        )
        assert collect_sorted_rows(
            bucket_df.filter(f"tax_id = '{tax_id(1)}'"), "previous_price", "sale_price"
        ) == [(5, 6)]


def test_store_rejects_view_that_requires_missing_columns(spark, tmp_path):
    MaintainedTables(spark, str(tmp_path), [views.PriceJumpAlerts()]).apply(
        bronze(spark, [make_visit()])
    )
    with pytest.raises(PricelakeError, match="other columns"):
        MaintainedTables(spark, str(tmp_path), [views.PriceFact()]).apply(
            bronze(spark, [make_visit()])
        )


@pytest.fixture(scope="module")
def earlier_sql(odd_dir):
    rows = brute_force.read_table(odd_dir, "bronze_prices")
    return brute_force.connect_with_bronze_rows(
        odd_dir, [row for row in rows if row["ingested_at"] < LAST_BUILD_TIME]
    )


def diff_rebuilds(before_conn, after_conn, table_name, key_columns):
    """Yield (key, action, old row, new row) for every key in either rebuild. A missing row is an empty dict."""
    before, after = (
        {
            tuple(row[column] for column in key_columns): row
            for (row,) in fetch_sql_rows(conn, table_name, "struct_pack(*COLUMNS(*))")
        }
        for conn in (before_conn, after_conn)
    )
    for key in before.keys() | after.keys():
        old, new = before.get(key, {}), after.get(key, {})
        yield key, (
            "insert"
            if not old
            else "delete" if not new else "unchanged" if old == new else "update"
        ), old, new


def test_incremental_fact_merge_matches_full_rebuild(
    spark, odd_dir, odd_sql, earlier_sql, tmp_path
):
    expected = [
        ((new or old)["observation_id"], *key, action)
        + tuple(
            row.get(column)
            for column in ("sale_price", "source_file")
            for row in (old, new)
        )
        for key, action, old, new in diff_rebuilds(
            earlier_sql, odd_sql, "price_fact", views.PriceFact.keys
        )
        if action != "unchanged"
    ]
    assert {row[4] for row in expected} == {"insert", "update", "delete"}
    assert_same_rows(
        queries.incremental_fact_merge(spark, odd_dir, str(tmp_path)), expected
    )
    assert_matches_sql(
        Table(spark, f"{tmp_path}/merges/price_fact/price_fact").read(),
        odd_sql,
        "price_fact",
    )


def test_incremental_weekly_summary_matches_full_rebuild(
    spark, odd_dir, odd_sql, earlier_sql, tmp_path
):
    metrics = ("n_observations", "median_price", "median_change")
    expected = [
        (*key, action, *(row.get(column) for column in metrics for row in (old, new)))
        for key, action, old, new in diff_rebuilds(
            earlier_sql, odd_sql, "weekly_summary", views.WeeklySummary.keys
        )
        if action != "unchanged"
    ]
    assert_same_rows(
        queries.incremental_weekly_summary(spark, odd_dir, str(tmp_path)), expected
    )
    summary_table = Table(spark, f"{tmp_path}/merges/weekly_summary/weekly_summary")
    assert_matches_sql(summary_table.read(), odd_sql, "weekly_summary")


def test_station_dim_upsert_matches_full_rebuild(spark, odd_dir, odd_sql, earlier_sql):
    expected = [
        (*(new or old).values(), action, old.get("current_brand"))
        for _, action, old, new in diff_rebuilds(
            earlier_sql, odd_sql, "station_dim", views.StationDim.keys
        )
    ]
    assert {row[-2] for row in expected} == {"insert", "update", "delete", "unchanged"}
    assert_same_rows(queries.station_dim_upsert(spark, odd_dir), expected)
