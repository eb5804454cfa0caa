"""Approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pricelake.schemas import RAW_COLUMNS
from pricelake.sketches import queries, summaries
from tests.builders import bronze, make_visit
from tests.comparing import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def observations(odd_sql):
    return fetch_sql_rows(
        odd_sql,
        "validated_observations",
        "observed_on, state, city, product, tax_id, sale_price",
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_ranks_within_one_percent(stats, prices):
    n, min_price, *quartiles, max_price = stats
    assert (n, min_price, max_price) == (len(prices), min(prices), max(prices))
    assert stats[1:] == tuple(sorted(stats[1:]))
    for q, value in zip((0.25, 0.5, 0.75), quartiles):
        assert sum(price < value for price in prices) <= (q + 0.01) * n + 1
        assert sum(price <= value for price in prices) >= (q - 0.01) * n - 1


def assert_common_prices(result_df, counts_by_group):
    reported = {
        (month, product, price): (n, count)
        for month, product, price, n, count in collect_sorted_rows(result_df)
    }
    for group, counts in counts_by_group.items():
        total = counts.total()
        for price, count in counts.items():
            n, estimate = reported.pop((*group, price), (None, None))
            if n is None:
                assert count < 0.02 * total
            else:
                assert (
                    n == total
                    and count >= 0.01 * total
                    and abs(estimate - count) <= 0.01 * total
                )
    assert not reported


def test_weekly_quartiles(spark, odd_dir, observations):
    groups = defaultdict(list)
    for observed_on, state, city, product, _, price in observations:
        if state is not None and city is not None:
            groups[
                observed_on - timedelta(observed_on.weekday()), state, product
            ].append(price)
    result = collect_sorted_rows(queries.approx_weekly_quartiles(spark, odd_dir))
    assert len(result) == len(groups)
    for row in result:
        assert_ranks_within_one_percent(row[3:], groups[row[:3]])


def test_station_counts(spark, odd_dir, observations):
    groups = defaultdict(list)
    for observed_on, state, _, _, tax_id, _ in observations:
        for month in (observed_on.replace(day=1), None) if state is not None else ():
            groups[month, state].append(tax_id)
            groups[month, None].append(tax_id)
    result = collect_sorted_rows(queries.approx_station_counts(spark, odd_dir))
    assert len(result) == len(groups)
    for month, state, n, estimate in result:
        assert n == len(groups[month, state]) and is_within_tolerance(
            estimate, len(set(groups[month, state]))
        )


def test_common_prices(spark, odd_dir, observations):
    groups = defaultdict(Counter)
    for observed_on, _, _, product, _, price in observations:
        if product is not None:
            groups[observed_on.replace(day=1), product][price] += 1
    assert_common_prices(queries.approx_common_prices(spark, odd_dir), groups)


def test_error_bounds_hold_for_group_exceeding_sketch_capacity(spark):
    # Three prices each account for exactly 2% of rows, one for just under 1%, and the rest form a long tail.
    thousandths_expr = (
        "if(id % 50 < 3, id % 50, if(id % 101 = 0, 7, 10 + id * 7919 % 20000))"
    )
    large_group_df = spark.range(100_000).selectExpr(
        "DATE '2024-01-01' AS week",
        "DATE '2024-01-01' AS observed_on",
        "'SP' AS state",
        "'GNV' AS product",
        "string(id) AS tax_id",
        f"CAST({thousandths_expr} / 1000 AS decimal(10,3)) AS sale_price",
    )
    prices = [price for (price,) in collect_sorted_rows(large_group_df, "sale_price")]
    ((month, _, product, *stats),) = collect_sorted_rows(
        summaries.approx_weekly_quartiles(large_group_df)
    )
    assert_ranks_within_one_percent(tuple(stats), prices)
    assert_common_prices(
        summaries.approx_common_prices(large_group_df),
        {(month, product): Counter(prices)},
    )
    estimates = collect_sorted_rows(
        summaries.estimate_station_counts(summaries.station_sketches(large_group_df)),
        "approx_stations",
    )
    assert [is_within_tolerance(estimate, 100_000) for (estimate,) in estimates] == [
        True
    ] * 4


def test_bronze_profile(spark, odd_dir, odd_sql):
    result = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_bronze_profile(spark, odd_dir))
    }
    for column in RAW_COLUMNS:
        agg_exprs = f"count(*), count(*) - count({column}), max(length({column})), count(DISTINCT {column})"
        file_stats = odd_sql.execute(
            f"SELECT source_file, {agg_exprs} FROM bronze_prices GROUP BY 1"
        ).fetchall()
        for source_file, *exact, n_distinct in file_stats:
            *reported, estimate = result.pop((source_file, column))
            assert reported == exact and is_within_tolerance(estimate, n_distinct)
    assert not result


def test_profile_distinguishes_empty_string_from_null(spark):
    profile_df = summaries.approx_bronze_profile(
        bronze(spark, [make_visit(brand="", unit=None)])
    )
    stats_by_column = {
        column: tuple(stats) for _, column, *stats in collect_sorted_rows(profile_df)
    }
    assert (stats_by_column["brand"], stats_by_column["unit"]) == (
        (1, 0, 0, 1),
        (1, 1, None, 0),
    )
