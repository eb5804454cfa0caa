"""Scalability tests that guard against excessive shuffles and sorts when no table can be broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from pricelake.analytics.brands import rebranding_price_effect
from pricelake.analytics.competition import cheapest_stations
from pricelake.incremental import views
from pricelake.incremental.maintenance import MaintainedTables
from pricelake.incremental.store import ObservationStore
from pricelake.marts import dimensions
from pricelake.marts.star import build_station_directory
from pricelake.marts.summary import market_observations
from pricelake.marts.validation import validated_observations
from pricelake.storage.table import Table
from tests.builders import bronze, staged, table, tax_id, make_visit
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_query_plans import settings
from tests.test_shuffles import extract_shuffle_keys

ROWS = [
    make_visit(n, day_offset, 5 + n / 10 + day_offset / 100)
    for n in range(1, 5)
    for day_offset in (0, 30, 31)
]
SIX_MONTH_ROWS = [
    make_visit(n, 35 * month, 5 + month) for n in range(8) for month in range(6)
]


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_plan


def spy_on_writes(monkeypatch, inspect_df):
    """Return a list that collects the result of ``inspect_df`` for each DataFrame just before it is written."""
    results = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        results.append(inspect_df(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return results


def test_initial_fact_is_partitioned_by_month_without_extra_shuffle(
    spark, tmp_path, monkeypatch, plan_of
):
    plans = spy_on_writes(monkeypatch, plan_of)
    MaintainedTables(spark, str(tmp_path), [views.PriceFact()]).apply(
        bronze(spark, ROWS)
    )
    assert "md5" in plans[-1] and "Exchange" not in plans[-1]
    # The last two visits fall in the same week but in different months.
    fact = Table(spark, f"{tmp_path}/price_fact").snapshot()
    assert {month: fact.rows([month]).count() for month in fact.partitions()} == {
        "2024-01-01": 8,
        "2024-02-01": 4,
    }


def test_cheapest_stations_shuffles_by_market_only_once(spark, plan_of):
    valid_df = validated_observations(staged(spark, ROWS), shared=True)
    cheapest_df = cheapest_stations(
        market_observations(valid_df), dimensions.station_dim(valid_df)
    )
    keys = extract_shuffle_keys(plan_of(cheapest_df))
    assert keys[0] == "state, city, product, quarter" and set(keys[1:]) == {"tax_id"}


def test_missing_and_duplicate_dimension_rows_do_not_affect_ranks(spark):
    observations = market_observations(validated_observations(staged(spark, ROWS[::3])))
    station_rows = [
        (tax_id(2), "a", None),
        (tax_id(2), "b", None),
        (tax_id(3), "c", "X"),
        (tax_id(4), "d", "X"),
    ]
    stations = table(
        spark, station_rows, "tax_id string, station_name string, current_brand string"
    )
    ranks = collect_sorted_rows(
        cheapest_stations(observations, stations),
        "price_rank",
        "station_name",
        "n_offers",
    )
    assert ranks == [(2, "a", 4), (2, "b", 4), (3, "c", 4)]


def test_station_directory_avoids_extra_sort_by_hash(spark, states, plan_of):
    valid_df = validated_observations(staged(spark, ROWS), shared=True)
    directory = build_station_directory(
        dimensions.station_dim(valid_df), dimensions.locality_dim(valid_df, states)
    )
    assert "xxhash64" not in plan_of(directory)
    assert collect_sorted_rows(directory, "tax_id", "company_stations") == [
        (tax_id(n), 1) for n in range(1, 5)
    ]


def test_station_dim_uses_single_sort(spark, plan_of):
    stations = dimensions.station_dim(
        validated_observations(staged(spark, ROWS), shared=True)
    )
    assert plan_of(stations).count("Sort [") == 1


def test_initial_latest_prices_build_sizes_tasks_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pricelake.operators.layout.ROWS_PER_TASK", 2)
    conf_key = "spark.sql.files.minPartitionNum"
    store = Table(spark, f"{tmp_path}/observations")
    task_counts = spy_on_writes(
        monkeypatch, lambda _: store.exists() and store.read().rdd.getNumPartitions()
    )
    tables = MaintainedTables(spark, str(tmp_path), [views.LatestPrices()])
    with settings(spark, {conf_key: "1"}):
        tables.apply(bronze(spark, ROWS))
        assert spark.conf.get(conf_key) == "1"
    assert task_counts[-1] >= 4 and tables.read("latest_prices").count() == 4


def test_initial_latest_prices_build_keeps_each_station_in_one_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pricelake.operators.layout.ROWS_PER_TASK", 6)
    station_partition_counts = []
    original_build = views.LatestPrices.build

    def build_spy(view, valid_df):
        station_partition_counts.append(
            valid_df.select("tax_id", spark_partition_id()).distinct().count()
        )
        return original_build(view, valid_df)

    monkeypatch.setattr(views.LatestPrices, "build", build_spy)
    tables = MaintainedTables(spark, str(tmp_path), [views.LatestPrices()])
    tables.apply(bronze(spark, SIX_MONTH_ROWS))
    assert station_partition_counts == [8]
    assert (
        collect_sorted_rows(
            tables.read("latest_prices"), "previous_price", "sale_price"
        )
        == [(9, 10)] * 8
    )


def test_initial_load_colocates_station_rows_across_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pricelake.operators.layout.ROWS_PER_TASK", 12)
    station_partition_counts = spy_on_writes(
        monkeypatch,
        lambda df: df.select("tax_id", spark_partition_id()).distinct().count(),
    )
    ObservationStore(spark, str(tmp_path), n_buckets=4).merge(
        bronze(spark, SIX_MONTH_ROWS)
    )
    # Range partitioning by month would spread each of the eight stations across four partitions.
    assert station_partition_counts[-1] <= 8 * 3


def test_interrupted_initial_latest_prices_build_recovers_from_store(
    spark, tmp_path, monkeypatch
):
    tables = MaintainedTables(spark, str(tmp_path), [views.LatestPrices()])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(views.LatestPrices, "build", lambda *args: 1 / 0)
        tables.apply(bronze(spark, SIX_MONTH_ROWS))
    tables.apply(bronze(spark, SIX_MONTH_ROWS[:1]))
    assert (
        collect_sorted_rows(
            tables.read("latest_prices"), "previous_price", "sale_price"
        )
        == [(9, 10)] * 8
    )


def test_only_visits_in_rebranding_window_are_joined_with_medians(spark, plan_of):
    prices = {43: 9, 44: 4, 99: 5, 100: 6, 155: 7, 156: 9}
    rows = [
        make_visit(1, day_offset, price, brand="A" if day_offset < 100 else "B")
        for day_offset, price in prices.items()
    ]
    valid_df = validated_observations(
        staged(
            spark,
            rows + [make_visit(n, day_offset) for n in (2, 3) for day_offset in prices],
        ),
        shared=True,
    )
    effects = rebranding_price_effect(
        market_observations(valid_df), dimensions.station_brand_history(valid_df)
    )
    plan = plan_of(effects)
    assert not [key for key in extract_shuffle_keys(plan) if "span" in key]
    assert re.findall(r"Join \[(?:coalesce\()?(\w+)", plan) == ["week", "tax_id"]
    assert_same_rows(
        effects.select("n_before", "n_after", "level_before", "level_after"),
        [(2, 2, 0.9, 1.3)],
    )
