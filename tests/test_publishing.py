"""Tests that catalog names and pinned views never expose failed, blocked or purged loads to consumers."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import SparkSession

from pricelake.errors import MissingColumnsError, PricelakeError
from pricelake.locations import Locations
from pricelake.plans.catalog import publish_catalog_names
from pricelake.plans.refresh import publish_week_by_week, refresh
from pricelake.plans.report import read_latest_report
from pricelake.plans.warehouse import Warehouse
from pricelake.schemas import ARRIVAL_SCHEMA
from pricelake.sources.bronze import scan_bronze
from tests.builders import (
    INGESTED_AT,
    LATER_INGESTED_AT,
    bronze,
    make_csv_bytes,
    day,
    put_files,
    table,
    make_visit,
)
from tests.comparing import collect_sorted_rows


def rename_price_header(content: bytes) -> bytes:
    return content.replace(b"Valor de Venda", b"Preco de Venda")


def test_renamed_header_fails_refresh_and_leaves_live_tables_unchanged(
    spark, states, tmp_path
):
    locations = Locations.under(str(tmp_path))
    content = make_csv_bytes([make_visit(n, 31 * n) for n in range(5)])
    put_files(locations.samples, {"a.csv": content})
    refresh(spark, locations, "sample", INGESTED_AT, states)
    put_files(
        locations.samples,
        {"a.csv": rename_price_header(content), "header only.csv": make_csv_bytes([])},
    )
    with pytest.raises(MissingColumnsError, match=r"sale_price \(Valor de Venda\)"):
        refresh(spark, locations, "sample", LATER_INGESTED_AT, states)
    report_rows = collect_sorted_rows(
        read_latest_report(spark, locations), "stage", "item", "n_rows"
    )
    assert report_rows == [("load", "a.csv", 5), ("load", "header only.csv", 0)]

    live_build = Warehouse(spark, locations.warehouse).open()
    assert (
        live_build.table("price_fact").count()
        == live_build.table("validated_observations").count()
        == 5
    )
    with pytest.raises(PricelakeError, match="purged rows"):
        scan_bronze(spark, f"{locations.bronze}/v*/*added/*.parquet")


def test_monthly_fact_read_scans_only_requested_partition(spark, states, tmp_path):
    bronze(spark, [make_visit(1, 0), make_visit(1, 40)]).write.parquet(
        f"{tmp_path}/bronze"
    )
    build = Warehouse(spark, f"{tmp_path}/warehouse").build(
        f"{tmp_path}/bronze", states
    )
    (january_file,) = tmp_path.glob(
        "warehouse/*/marts/price_fact/month=2024-01-01/*.parquet"
    )
    january_file.write_bytes(b"damaged on purpose")
    assert collect_sorted_rows(
        build.month_of("price_fact", day(45)), "observed_on"
    ) == [(day(40),)]


def test_strict_build_fails_on_malformed_date(spark, states, tmp_path):
    bronze(spark, [make_visit(observed_on="31/02/2024", price=0)]).write.parquet(
        f"{tmp_path}/bronze"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with pytest.raises(Exception, match="Malformed date"):
        warehouse.build(f"{tmp_path}/bronze", states, strict=True)
    assert warehouse.latest() is None


def test_catalog_updates_only_on_clean_build_and_later_arrivals_still_load(
    spark, states, tmp_path
):
    one_row_csv = make_csv_bytes([make_visit(1)])
    two_row_csv = make_csv_bytes([make_visit(1), make_visit(2, 9)])
    contents = [
        rename_price_header(one_row_csv),
        one_row_csv,
        make_csv_bytes([make_visit(1, 20, 99)]),
        two_row_csv,
    ]
    arrivals = [
        (n, INGESTED_AT + timedelta(7 * n), "a.csv", content)
        for n, content in enumerate(contents)
    ]
    publish_history_df = publish_week_by_week(
        table(spark, arrivals, ARRIVAL_SCHEMA),
        Locations.under(f"{tmp_path}/it's"),
        states,
    )
    assert collect_sorted_rows(
        publish_history_df.filter("mart_name = 'marts.price_fact'").drop("mart_name")
    ) == [
        (day(147), None, None, None),
        (day(154), day(154), 1, day(0)),
        (day(161), day(154), 1, day(0)),
        (day(168), day(168), 2, day(9)),
    ]
    reader_session = spark.newSession()
    assert collect_sorted_rows(
        reader_session.sql("SELECT * FROM marts.weekly_summary"), "week"
    ) == [(day(0),), (day(7),)]
    assert (
        publish_history_df.count() == 20
        and reader_session.table("apoio.states").count() == 2
    )


def test_catalog_names_switch_atomically(spark, states, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    builds = []
    for name, rows in (("empty", []), ("filled", [make_visit()])):
        bronze(spark, rows).write.parquet(f"{tmp_path}/{name}")
        builds.append(warehouse.build(f"{tmp_path}/{name}", states))
    publish_catalog_names(spark, warehouse, builds[0])
    original_sql = SparkSession.sql
    row_counts = []
    statement_counter = count()

    def run_sql_and_sample_counts(session: SparkSession, statement: str) -> None:
        original_sql(session, statement)
        if next(statement_counter) % 3 == 0:
            row_counts.append(
                tuple(
                    len(spark.table(f"marts.{mart_name}").collect())
                    for mart_name in ("product_dim", "price_fact")
                )
            )

    monkeypatch.setattr(SparkSession, "sql", run_sql_and_sample_counts)
    publish_catalog_names(spark, warehouse)
    assert set(row_counts) == {(0, 0), (1, 1)} and row_counts == sorted(row_counts)
    assert (
        spark.table("marts.price_fact").dtypes == builds[1].table("price_fact").dtypes
    )
