"""Tests that physical query plans are suitable for large and skewed data."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col

from pricelake.analytics import queries as analytics
from pricelake.analytics.screening import price_outliers
from pricelake.dataset import LAST_BUILD_TIME, Dataset
from pricelake.marts import queries as marts
from pricelake.marts.star import build_marts

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def settings(spark, conf):
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_marts_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, small_dir, capsys
):
    dataset = Dataset(spark, small_dir)
    for mart_df in build_marts(dataset.validated(), dataset.states()).values():
        plan = get_query_plan(mart_df, capsys)
        assert "partial_max(struct(" in plan
        assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_summary_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_query_plan(marts.latest_summary_rows(spark, small_dir), capsys)
    (read_schema,) = re.findall("ReadSchema: (.*sale_price.*)", plan)
    assert not re.search(
        "address_extra|station_name|street|district|postcode|unit|brand", read_schema
    )


def test_key_filter_is_pushed_below_deduplication_but_price_filter_is_not(
    spark, small_dir, capsys
):
    marts.validated_observations(spark, small_dir).filter("product = 'GNV'").explain()
    post_shuffle_filters, pre_shuffle_filters = (
        re.findall("Filter (.*)", part)
        for part in capsys.readouterr().out.split("Exchange")
    )
    assert len(post_shuffle_filters) == len(pre_shuffle_filters) == 1
    assert (
        "GNV" in pre_shuffle_filters[0]
        and "sale_price" not in pre_shuffle_filters[0]
        and "sale_price" in post_shuffle_filters[0]
    )


def test_ingestion_time_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    _, new_rows_df = Dataset(spark, small_dir).bronze_around(LAST_BUILD_TIME)
    assert "GreaterThanOrEqual(ingested_at" in get_query_plan(new_rows_df, capsys)


@pytest.mark.parametrize(
    "query",
    [
        analytics.chain_vs_market,
        analytics.cheapest_stations,
        analytics.monthly_price_rollup,
    ],
)
def test_query_branches_share_one_bronze_scan(spark, small_dir, capsys, query):
    assert (
        len(
            re.findall(
                "FileScan.*observed_on",
                get_executed_plan(query(spark, small_dir), capsys),
            )
        )
        == 1
    )


def test_price_outliers_uses_skew_join_when_stats_are_too_large_to_broadcast(
    spark, capsys
):
    observations_df = spark.range(40_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS tax_id",
        "'GNV' AS product",
        "DATE '2024-01-01' AS observed_on",
        "if(id % 3 = 0, string(id % 500), 'hot') AS state",
        "'A' AS city",
        "CAST(5 + id % 7 AS decimal(10,3)) AS sale_price",
    )
    with settings(spark, LARGE_DATA_CONF):
        outliers_df = price_outliers(
            observations_df.withColumn("week", col("observed_on"))
        )
        assert "skew=true" in get_executed_plan(outliers_df, capsys)


def test_regional_report_does_not_broadcast_fact_table_or_aggregates(
    spark, small_dir, capsys
):
    marts.regional_price_report(spark, small_dir).explain()
    assert re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out) == [
        "state"
    ]
