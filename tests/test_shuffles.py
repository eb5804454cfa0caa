"""Observations are shuffled by station or city, never by observation-level keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pricelake.analytics import brands, competition
from pricelake.incremental import views
from pricelake.incremental.maintenance import MaintainedTables
from pricelake.marts import dimensions, star, summary
from pricelake.marts import queries as marts
from pricelake.marts.validation import validated_observations
from pricelake.models.expected_price import predict_expected_prices
from pricelake.networks import leaders, linkage, matching
from pricelake.plans.warehouse import build_warehouse
from pricelake.quality import suite
from pricelake.schemas import BRONZE_SCHEMA
from pricelake.streaming import queries as streaming
from tests.builders import (
    LATER_INGESTED_AT,
    make_arrow_table,
    bronze,
    append_to_table,
    staged,
    table,
    tax_id,
    make_visit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

ROWS = [
    make_visit(n, day_offset, 5 + day_offset / 10, city="A" if n < 4 else "B")
    for n in range(1, 5)
    for day_offset in (0, 1, 7)
]


@pytest.fixture
def valid(spark):
    return validated_observations(staged(spark, ROWS), shared=True)


@pytest.fixture
def observations(valid):
    return summary.market_observations(valid)


@pytest.fixture
def data_dir(tmp_path):
    append_to_table(
        tmp_path / "data", "bronze_prices", make_arrow_table(ROWS, BRONZE_SCHEMA)
    )
    return str(tmp_path / "data")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written(monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame the test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def extract_shuffle_keys(*plans):
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), [A-Z_]+",
        re.sub(r"#\d+L?", "", "\n".join(plans)),
    )


def assert_no_shuffle_on(plans, *columns):
    keys = extract_shuffle_keys(*plans)
    assert keys and not [
        key for key in keys if set(columns) <= set(re.findall(r"\w+", key))
    ]


def test_upsert_does_not_shuffle_on_observation_date(
    spark, tmp_path, written, monkeypatch
):
    for module in ("operators.joins", "incremental.store"):
        monkeypatch.setattr(f"pricelake.{module}.MOST_ROWS_TO_BROADCAST", 0)
    tables = MaintainedTables(spark, str(tmp_path), [views.StationDim()])
    corrections = [
        make_visit(1, 1, 0, ingested_at=LATER_INGESTED_AT),
        make_visit(2, 7, brand="X", ingested_at=LATER_INGESTED_AT),
    ]
    latest_load = {"ingested_at": LATER_INGESTED_AT, "source_file": "z.csv"}
    for batch in (
        ROWS,
        corrections,
        [
            make_visit(1, 7, 0, **latest_load),
            make_visit(2, 7, brand="Y", **latest_load),
        ],
    ):
        tables.apply(bronze(spark, batch))
    stations_df = tables.read("station_dim").selectExpr(
        "tax_id", "current_brand", "day(last_observed_on)"
    )
    assert [row[1:] for row in collect_sorted_rows(stations_df)] == [
        ("BRANCA", 1),
        ("Y", 8),
        ("BRANCA", 8),
        ("BRANCA", 8),
    ]
    assert_no_shuffle_on(written, "observed_on")


def test_fact_merge_does_not_shuffle_on_observation_date(spark, tmp_path, written):
    tables = MaintainedTables(spark, str(tmp_path), [views.PriceFact()])
    initial_version = tables.apply_once("built", bronze(spark, ROWS))["price_fact"]
    tables.apply(
        bronze(
            spark,
            [
                make_visit(1, price=9, ingested_at=LATER_INGESTED_AT),
                make_visit(9),
                ROWS[-1],
            ],
        )
    )
    assert collect_sorted_rows(
        tables.changes_since("price_fact", initial_version), "action"
    ) == [("insert",), ("update",)]
    assert_no_shuffle_on(written, "observed_on")


def test_screened_uniqueness_check_counts_exactly_on_duplicate_hashes(spark):
    ids = {
        "clean": ["a", "b", None, None],
        "faulty": ["a", "a", "a", "b", "b", "c", None, None],
    }
    tables = {
        name: table(spark, zip(values), "id string") for name, values in ids.items()
    }
    report_df = suite.quality_report(
        tables, [suite.unique(name, "id", screened=True) for name in tables]
    )
    assert collect_sorted_rows(report_df, "table_name", "failures") == [
        ("clean", 0),
        ("faulty", 2),
    ]
    assert [check.target for check in suite.warehouse_checks() if check.screened] == [
        "observation_id"
    ] * 2


def test_leader_rank_matches_across_time_buckets_without_daily_shuffle(spark, written):
    # Over more than one time bucket, station 2 changes price a week after station 1, which changes again a day later.
    rows = [
        make_visit(n, 8 * cycle + lag, 5 + cycle / 10)
        for cycle in range(11)
        for n, lag in ((1, 0), (2, 7))
    ]
    ranks_df = leaders.price_leader_rank(
        validated_observations(staged(spark, rows)), iterations=1
    )
    assert collect_sorted_rows(ranks_df, "tax_id", "n_follows", "n_followed") == [
        (tax_id(1), 9, 10),
        (tax_id(2), 10, 9),
    ]
    assert_no_shuffle_on(
        [plan for plan in written if "times" in plan], "district", "day"
    )


def test_streaming_fact_upsert_does_not_shuffle_observation_ids(
    spark, data_dir, written
):
    assert streaming.stream_fact_upsert(spark, data_dir).count() == len(ROWS)
    assert extract_shuffle_keys(*written) == ["tax_id"]
    assert "md5" not in written[-1].partition("Exchange")[2]


def test_warehouse_build_does_not_shuffle_observation_ids(
    spark, data_dir, states, tmp_path, monkeypatch, plan_of
):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    build = build_warehouse(
        spark, f"{data_dir}/bronze_prices.parquet", str(tmp_path / "warehouse"), states
    )
    assert build.published and build.row_counts["price_fact"] == len(ROWS)
    (fact_df,) = [df for df in written_dfs if "observation_id" in df.columns]
    assert "md5" not in plan_of(fact_df).partition("Exchange")[2]


def test_latest_offers_need_no_extra_shuffle(valid, observations, plan_of):
    cheapest_df = competition.cheapest_stations(
        observations, dimensions.station_dim(valid)
    )
    assert_no_shuffle_on([plan_of(cheapest_df)], "tax_id", "product")


def test_expected_prices_use_shuffled_hash_join(observations, plan_of, written):
    assert "ShuffledHashJoin" in plan_of(
        predict_expected_prices(observations, sweeps=1)
    )
    assert_no_shuffle_on(written, "observed_on")


def test_station_directory_shuffles_observations_by_station_only(
    valid, states, plan_of
):
    directory_df = star.build_station_directory(
        dimensions.station_dim(valid), dimensions.locality_dim(valid, states)
    )
    assert {
        key for key in extract_shuffle_keys(plan_of(directory_df)) if "tax_id" in key
    } == {"tax_id"}


def test_fact_ids_are_computed_after_last_shuffle(spark, data_dir, written):
    assert marts.price_fact(spark, data_dir).count() == len(ROWS)
    after_shuffle, _, before_shuffle = written[-1].partition("Exchange")
    assert "md5" in after_shuffle and "md5" not in before_shuffle


def test_station_dimension_uses_single_shuffle(valid, plan_of):
    assert extract_shuffle_keys(plan_of(dimensions.station_dim(valid))) == ["tax_id"]


def test_streaming_latest_prices_do_not_shuffle_on_observation_date(
    spark, data_dir, written
):
    assert streaming.stream_latest_prices(spark, data_dir).count() == 4
    assert_no_shuffle_on(written, "observed_on")


def test_station_record_counts_reuse_station_partitioning(valid, written):
    assert linkage.link_station_records(valid).count() == 4
    assert set(extract_shuffle_keys(written[0])) == {"tax_id"}


def test_rebranding_effect_does_not_shuffle_on_observation_date(
    valid, observations, plan_of
):
    effects_df = brands.rebranding_price_effect(
        observations, dimensions.station_brand_history(valid)
    )
    assert_no_shuffle_on([plan_of(effects_df)], "observed_on")


def test_chain_vs_market_is_unchanged_by_city_skew_handling(
    spark, monkeypatch, plan_of
):
    rows = ROWS + [
        make_visit(tax_id=tax_id(1, 2), price=4, city="A"),
        make_visit(tax_id=tax_id(1, 3), price=6, city="B"),
    ]
    observations_df = summary.market_observations(
        validated_observations(staged(spark, rows))
    )
    baseline_df = competition.chain_vs_market(observations_df)
    assert_no_shuffle_on([plan_of(baseline_df)], "sale_price")
    assert collect_sorted_rows(
        baseline_df, "n_observations", "n_stations", "n_cheapest", "n_dearest"
    ) == [(5, 3, 1, 1)]
    monkeypatch.setattr("pricelake.operators.layout.ROWS_PER_TASK", 5)
    assert_same_rows(competition.chain_vs_market(observations_df), baseline_df)


def test_deduplicates_before_station_shuffle_only_when_skewed(
    spark, valid, monkeypatch, plan_of
):
    assert extract_shuffle_keys(plan_of(valid)) == ["tax_id"]
    monkeypatch.setattr("pricelake.operators.layout.ROWS_PER_TASK", 50)
    superseded_rows = [make_visit(1, price=1 + version / 100) for version in range(100)]
    skewed_df = validated_observations(staged(spark, ROWS + superseded_rows))
    station_key, observation_key = extract_shuffle_keys(plan_of(skewed_df))
    assert station_key == "tax_id" and "observed_on" in observation_key
    assert_same_rows(skewed_df, valid)


def test_ring_detection_does_not_shuffle_on_observation_date(observations, written):
    rings_df = matching.find_price_matching_rings(
        matching.price_matching_pairs(observations, min_shared=2)
    )
    assert collect_sorted_rows(rings_df, "tax_id", "ring_size") == [
        (tax_id(n), 3) for n in (1, 2, 3)
    ]
    assert_no_shuffle_on(written, "observed_on")


def test_price_lists_use_single_shuffle(observations, written):
    assert matching.price_matching_pairs(observations, min_shared=2).count() == 3
    assert extract_shuffle_keys(*written) == ["tax_id"]


def test_city_weekly_prices_shuffle_on_price_only_when_skewed(
    observations, monkeypatch, plan_of
):
    baseline_df = summary.city_weekly_prices(observations)
    assert_no_shuffle_on([plan_of(baseline_df)], "sale_price")
    monkeypatch.setattr("pricelake.operators.layout.ROWS_PER_TASK", 5)
    skewed_df = summary.city_weekly_prices(observations)
    assert any("sale_price" in key for key in extract_shuffle_keys(plan_of(skewed_df)))
    assert_same_rows(skewed_df, baseline_df)


def test_brand_history_uses_single_shuffle(valid, plan_of):
    assert extract_shuffle_keys(plan_of(dimensions.station_brand_history(valid))) == [
        "tax_id"
    ]
