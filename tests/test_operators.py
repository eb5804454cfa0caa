"""Tests for the generic operators against brute-force results on random and edge-case input."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from pricelake.operators import joins
from pricelake.operators.aggregates import reconcile_counts
from pricelake.operators.changes import compare_versions
from pricelake.operators.components import connected_components
from pricelake.operators.pairs import self_join_on_key
from pricelake.operators.quantiles import continuous_median, group_quantiles, histogram
from pricelake.operators.windows import (
    dedup_latest,
    with_run_number,
    with_period_change,
)
from tests.builders import table
from tests.comparing import assert_same_rows


def group_values_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_quantiles_are_interpolated_and_truncated(spark):
    rng = random.Random(1)
    rows = [
        (key or None, Decimal(rng.randint(5000, 5012)) / 1000)
        for key in range(60)
        for _ in range(key % 13 + 1)
    ]
    rows += [(99, Decimal("0.001")), (99, Decimal("9999999.999"))]

    def compute_quartile(prices, quartile):
        position = Fraction((len(prices) - 1) * quartile, 4)
        low = Fraction(prices[math.floor(position)])
        high = Fraction(prices[math.ceil(position)])
        return Decimal(math.floor((low + (high - low) * (position % 1)) * 1000)) / 1000

    expected = [
        (key, len(prices), *(compute_quartile(prices, q) for q in range(5)))
        for key, prices in group_values_by_key(rows).items()
    ]
    assert_same_rows(
        group_quantiles(
            table(spark, rows, "key int, price decimal(10,3)"), ["key"], "price"
        ),
        expected,
    )


@pytest.mark.parametrize("step", [0.01, 10.0])
def test_continuous_median_is_exact_regardless_of_step(spark, step):
    rng = random.Random(2)
    rows = [
        (key or None, rng.choice([0.25, rng.uniform(-1, 1)]))
        for key in range(40)
        for _ in range(key + 1)
    ]
    histogram_df = histogram(
        table(spark, rows, "key int, value double"), ["key"], "value"
    )
    expected = [
        (key, statistics.median(values))
        for key, values in group_values_by_key(rows).items()
    ]
    assert_same_rows(
        continuous_median(histogram_df, ["key"], "value", step, "median"), expected
    )


def test_tiled_self_join_emits_each_pair_once_for_hot_key(spark):
    rows = [("hot", member) for member in range(90)] + [
        ("two", 7),
        ("two", 3),
        ("alone", 1),
    ]
    pairs_df = self_join_on_key(
        table(spark, rows, "key string, member int"), ["key"], "member", band_size=8
    )
    expected = [
        (key, *pair)
        for key, members in group_values_by_key(rows).items()
        for pair in itertools.combinations(members, 2)
    ]
    assert_same_rows(
        pairs_df.select("key", "a.member", "b.member").toDF("key", "a", "b"), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(100, 400), 300)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    edges_df = table(
        spark,
        [*itertools.pairwise(path_nodes), *star_edges, *cycle_edges],
        "a int, b int",
    )
    expected = [(node, 100) for node in path_nodes] + [
        (node, 500) for node in [*range(500, 600), 999]
    ]
    assert_same_rows(
        connected_components(edges_df, "a", "b"), [*expected, (1, 1), (2, 1), (3, 1)]
    )


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        table(spark, [], "a string, b string"), "a", "b"
    ).isEmpty()


def test_dedup_prefers_values_to_nulls_and_groups_null_keys(spark):
    df = table(
        spark,
        [(None, 1, None), (None, 1, "a"), ("k", None, "z"), ("k", 0, "a")],
        "k string, n int, t string",
    )
    assert_same_rows(
        dedup_latest(df, ["k"], ["n", "t"]), [(None, 1, "a"), ("k", 0, "a")]
    )


def test_run_number_and_period_change_compare_with_previous_row(spark):
    values = [None, None, 2.0, 2.0, 0.0, 2.0, 3.0]
    series_df = table(
        spark,
        [(1, 10 * i, value) for i, value in enumerate(values)],
        "key int, at int, value double",
    )
    result_df = with_period_change(
        with_run_number(series_df, ["key"], "at", "value", "run"),
        ["key"],
        "at",
        "value",
        "change",
    )
    expected = zip([1, 1, 2, 2, 3, 4, 5], [None, None, None, 0.0, -1.0, None, 0.5])
    assert result_df.orderBy("at").select("run", "change").collect() == list(expected)


def test_joins_handle_null_and_unmatched_keys(spark):
    fact_df = table(
        spark, [("a", 1), ("x", 2), ("x", 3), (None, 4)], "key string, n int"
    )
    dim_df = table(spark, [("a", 10), (None, 20)], "key string, id int")
    expected_with_keys = [("a", 1, 10), ("x", 2, None), ("x", 3, None), (None, 4, None)]
    assert_same_rows(
        joins.attach_dimension_key(fact_df, dim_df, ["key"], "id"), expected_with_keys
    )
    assert_same_rows(
        joins.join_dimension(fact_df, dim_df, "key", ["id"]), [("a", 1, 10)]
    )
    assert_same_rows(joins.find_orphans(fact_df, "key", dim_df, "key"), [("x", 2)])
    assert_same_rows(
        joins.filter_to_scope(fact_df, dim_df.select("key")), [("a", 1), (None, 4)]
    )
    assert_same_rows(joins.outside(fact_df, dim_df.select("key")), [("x", 2), ("x", 3)])
    assert_same_rows(reconcile_counts(fact_df, dim_df), [(4, 2, 2)])


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    old_df = table(spark, [("1", "2")] * 2, "a string, b string")
    new_df = table(spark, [("3", "4")], "c string, a string")
    assert_same_rows(
        joins.union_by_name([old_df, new_df]),
        [("1", "2", None), ("1", "2", None), ("4", None, "3")],
    )


def test_compare_versions_is_null_safe(spark):
    before_df = table(
        spark, [(None, None), ("gone", 1), ("moved", None)], "key string, value int"
    )
    after_df = table(
        spark, [(None, None), ("new", None), ("moved", 2)], "key string, value int"
    )
    actions_df = compare_versions(before_df, after_df, ["key"]).select("key", "action")
    assert_same_rows(
        actions_df,
        [
            (None, "unchanged"),
            ("gone", "delete"),
            ("new", "insert"),
            ("moved", "update"),
        ],
    )
