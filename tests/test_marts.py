"""Tests for validation and the marts against hand-calculated expected values."""

import random
from decimal import Decimal

import pytest

from pricelake.errors import MissingColumnsError
from pricelake.marts import dimensions
from pricelake.marts.fact import price_fact
from pricelake.marts.staging import stage_observations
from pricelake.marts.summary import weekly_summary
from pricelake.marts.validation import validated_observations
from tests.builders import (
    LATER_INGESTED_AT,
    bronze,
    day,
    staged,
    tax_id,
    validated,
    make_visit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def prices(*values):
    return tuple(map(Decimal, values))


def test_staging_reports_missing_bronze_columns(spark):
    with pytest.raises(MissingColumnsError, match="city, sale_price"):
        stage_observations(
            bronze(spark, [make_visit()]).drop("sale_price", "city", "address_extra")
        )


def test_deduplication_selects_latest_version_even_if_invalid(spark):
    rows = [
        *(
            make_visit(1, price=5.9),
            make_visit(1, price=5.1, ingested_at=LATER_INGESTED_AT),
        ),
        *(
            make_visit(2, price=5.9),
            make_visit(2, price=0, ingested_at=LATER_INGESTED_AT),
        ),
        *(make_visit(3, price=5.9), make_visit(3, price=5.3, source_file="b.csv")),
        *(
            make_visit(4, price=5.1),
            make_visit(4, price=5.4),
            make_visit(4, price="n/d"),
            make_visit(4, price=5.4),
        ),
        *(
            make_visit(tax_id="123"),
            make_visit(tax_id=None),
            make_visit(5, observed_on="31/02/2024"),
            make_visit(6, price="0,0004"),
        ),
    ]
    expected = zip(map(tax_id, [1, 3, 4]), prices("5.1", "5.3", "5.4"))
    assert_same_rows(validated(spark, rows).select("tax_id", "sale_price"), expected)


def test_tie_breaking_is_independent_of_row_order_and_column_pruning(spark):
    rng = random.Random(4)
    choices = {
        "region_code": ["N", "S", None],
        "state": ["SP", "BA"],
        "city": ["A", "É", None],
        "brand": ["X", "Y"],
    }
    rows = [
        make_visit(
            n % 20, **{name: rng.choice(values) for name, values in choices.items()}
        )
        for n in range(200)
    ]
    full_df = validated(spark, rows)
    assert_same_rows(validated(spark, rows[::-1] * 2), full_df)
    pruned_df = validated_observations(staged(spark, rows), ["city"])
    assert "brand" not in pruned_df.columns
    assert_same_rows(pruned_df, full_df.select(*pruned_df.columns))


def test_margins_require_positive_purchase_price(spark):
    purchase_prices = ["4,00", "5,25", "5,00", "0", "-1", None]
    fact_df = price_fact(
        validated(
            spark,
            [
                make_visit(n, purchase_price=raw_price)
                for n, raw_price in enumerate(purchase_prices)
            ],
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            fact_df, "tax_id", "gross_margin", "margin_ratio", "is_negative_margin"
        )
    ] == [
        (Decimal("1.000"), 0.25, False),
        (Decimal("-0.250"), -0.0476, True),
        (Decimal("0.000"), 0.0, False),
        *[(None, None, False)] * 3,
    ]


def test_product_dim_normalizes_unit_spellings(spark):
    units = ["R$ / litro", "R$/litro", "R$/l", None]
    rows = [make_visit(n, unit=unit) for n, unit in enumerate(units)] + [
        make_visit(product=" gnv", unit="R$/m³")
    ]
    expected = [
        ("GASOLINA", "R$ / LITRO", "Combustíveis líquidos"),
        ("GNV", "R$ / M³", "Gás veicular"),
    ]
    assert_same_rows(dimensions.product_dim(validated(spark, rows)), expected)


def test_unknown_and_null_localities_are_preserved(spark, states):
    valid_df = validated(
        spark,
        [
            make_visit(1, city="a"),
            make_visit(2, city="a", state="sp"),
            make_visit(3, city=None),
        ],
    )
    localities_df = dimensions.locality_dim(valid_df, states)
    assert collect_sorted_rows(localities_df, "state", "city", "region") == [
        ("SP", "A", "Sudeste"),
        ("SP", None, "Sudeste"),
        ("sp", "A", None),
    ]
    joined_df = price_fact(valid_df).join(localities_df, "locality_id", "left")
    assert collect_sorted_rows(joined_df, "tax_id", "state") == [
        (tax_id(1), "SP"),
        (tax_id(2), "sp"),
        (tax_id(3), None),
    ]


def test_station_dim_has_latest_brand_and_history_tracks_all_changes(spark):
    brands = ["Azul", "azul", None, "Verde", "Azul"]
    rows = [
        make_visit(on=7 * week, brand=brand, street=None if week == 4 else "Rua")
        for week, brand in enumerate(brands)
    ]
    valid_df = validated(spark, rows)
    assert collect_sorted_rows(
        dimensions.station_dim(valid_df), "current_brand", "street"
    ) == [("AZUL", None)]
    assert collect_sorted_rows(
        dimensions.station_brand_history(valid_df).drop("tax_id")
    ) == [
        (1, "AZUL", day(0), day(21), 2),
        (2, "VERDE", day(21), day(28), 1),
        (3, "AZUL", day(28), None, 1),
    ]


def test_weekly_summary_truncates_quartiles_and_computes_change_across_gaps(
    spark, states
):
    price_by_day = {0: 5.001, 6: 5.002, 7: 5.0, 8: 5.2, 9: 5.4, 10: 6.0, 23: 5.83}
    summary_df = weekly_summary(
        validated(
            spark,
            [
                make_visit(on=day_offset, price=price)
                for day_offset, price in price_by_day.items()
            ],
        ),
        states,
    )
    assert collect_sorted_rows(summary_df.drop("state", "region", "product")) == [
        (day(0), 2, *prices("5.001", "5.001", "5.001", "5.001", "5.002"), None),
        (day(7), 4, *prices("5.300", "5.150", "5.550", "5.000", "6.000"), 0.0598),
        (day(21), 1, *prices("5.830", "5.830", "5.830", "5.830", "5.830"), 0.1),
    ]
