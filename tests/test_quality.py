"""Tests that each data quality check passes on clean tables and fails on an injected violation."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from pricelake.errors import QualityError
from pricelake.marts.star import build_marts
from pricelake.quality import checks, exclusions, queries, rules
from pricelake.quality.suite import quality_report, warehouse_checks
from pricelake.storage.scratch import keep
from tests.builders import (
    INGESTED_AT,
    LATER_INGESTED_AT,
    bronze,
    staged,
    table,
    validated,
    make_visit,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def clean_tables(spark, states):
    rows = [make_visit(n, on=7 * (n % 2), purchase_price="4,00") for n in range(4)]
    valid_df = validated(spark, rows)
    marts = {
        name: keep(mart_df) for name, mart_df in build_marts(valid_df, states).items()
    }
    return {
        "states": states,
        "stage_observations": staged(spark, rows),
        "validated_observations": valid_df,
        **marts,
    }


def test_clean_tables_pass_all_checks(clean_tables):
    assert (
        collect_sorted_rows(quality_report(clean_tables), "failures", "status")
        == [(0, "pass")] * 29
    )


def test_every_check_can_fail(clean_tables):
    def inject_violations(name, **overrides):
        """Return the table with every row duplicated, plus an all-null row and a row with the overrides applied."""
        df = clean_tables[name]
        null_row_df = df.limit(1).withColumns(
            {column: lit(None).cast(dtype) for column, dtype in df.dtypes}
        )
        invalid_row_df = df.limit(1).withColumns(
            {column: lit(value) for column, value in overrides.items()}
        )
        return keep(df.union(df).union(null_row_df).union(invalid_row_df))

    invalid_values = {
        "validated_observations": {"is_negative_margin": True},
        "product_dim": {"category": "other"},
        "price_fact": {
            "tax_id": "lost",
            "product": "lost",
            "locality_id": "lost",
            "sale_price": 99,
        },
    }
    tables = {
        name: inject_violations(name, **invalid_values.get(name, {}))
        for name in clean_tables
    }
    tables["stage_observations"] = tables["stage_observations"].union(
        clean_tables["stage_observations"]
    )
    results = collect_sorted_rows(
        quality_report(tables), "table_name", "check_kind", "target", "status"
    )
    expected_failures = [
        (check.counted.table, check.kind, check.target, check.severity)
        for check in warehouse_checks()
    ]
    assert results == sorted(expected_failures)


def test_quality_report_raises_when_fail_on_error_is_set(spark, odd_dir):
    with pytest.raises(
        QualityError, match=r"not_null on stage_observations\(observed_on\)"
    ):
        queries.quality_report(spark, odd_dir, fail_on_error=True)


def test_row_checks_return_violations(spark):
    df = table(
        spark,
        [("a", 1), ("a", 2), ("b", 1), (None, 3), (None, 3)],
        "name string, n int",
    )
    assert collect_sorted_rows(checks.check_not_null(df, "name")) == [
        (None, 3),
        (None, 3),
    ]
    assert collect_sorted_rows(checks.check_unique(df, "name")) == [("a", 2)]
    assert collect_sorted_rows(checks.check_unique_combination(df, ["name", "n"])) == [
        (None, 3, 2)
    ]
    assert collect_sorted_rows(checks.check_accepted_values(df, "name", ["b"])) == [
        ("a", 2)
    ]


def test_price_range_bounds_are_inclusive(spark):
    valid_df = validated(
        spark,
        [
            make_visit(n, price=price)
            for n, price in enumerate([0.499, 0.5, 25, 25.001])
        ],
    )
    assert [
        float(price)
        for (price,) in collect_sorted_rows(
            rules.find_implausible_prices(valid_df), "sale_price"
        )
    ] == [0.499, 25.001]


@pytest.mark.parametrize(
    ("n_rows", "n_bad", "share", "status"),
    [
        (100, 5, 0.05, "pass"),
        (100, 6, 0.06, "warn"),
        (100_000, 5001, 0.05, "warn"),
        (0, 0, None, "pass"),
    ],
)
def test_share_checks_warn_above_five_percent_before_rounding(
    spark, n_rows, n_bad, share, status
):
    df = spark.range(n_rows)
    assert collect_sorted_rows(
        checks.check_share(df, lit(True), col("id") < n_bad)
    ) == [(n_rows, n_bad, share, status)]
    exclusion_rate_df = checks.check_exclusion_rate(df, spark.range(n_rows - n_bad))
    assert collect_sorted_rows(exclusion_rate_df) == [
        (n_rows, n_rows - n_bad, n_bad, share, status)
    ]


def test_freshness_status_changes_only_when_thresholds_are_exceeded(spark):
    epsilon = timedelta(microseconds=1)
    ages = [
        timedelta(-1),
        timedelta(45),
        timedelta(45) + epsilon,
        timedelta(120),
        timedelta(120) + epsilon,
    ]
    result_df = checks.check_freshness(
        bronze(spark, [make_visit()]),
        "ingested_at",
        [INGESTED_AT + age for age in ages],
    )
    assert [
        status for _, status in collect_sorted_rows(result_df, "as_of", "status")
    ] == ["pass", "pass", "warn", "warn", "error"]
    empty_input_result_df = checks.check_freshness(
        bronze(spark, []), "ingested_at", [INGESTED_AT]
    )
    assert collect_sorted_rows(empty_input_result_df) == [
        (INGESTED_AT, None, None, "error")
    ]


def test_excluded_rows_get_first_matching_reason(spark, monkeypatch):
    monkeypatch.setattr(exclusions, "COPIES_PER_ROW", 3)
    rows = [
        *[make_visit(1)] * 8,
        *(
            make_visit(2),
            make_visit(2, price=0, ingested_at=LATER_INGESTED_AT),
            make_visit(2, price=0, ingested_at=LATER_INGESTED_AT),
        ),
        *[make_visit(tax_id="ISENTO", observed_on=None, price=None)] * 2,
        make_visit(3, observed_on="sem data", price=None),
    ]
    reason_counts_df = (
        exclusions.find_excluded_rows(staged(spark, rows)).groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("bad_date", 1),
        ("bad_price", 1),
        ("bad_tax_id", 2),
        ("superseded", 9),
    ]
