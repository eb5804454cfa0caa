"""Tests for the cleaning rules on hand-picked values. The dirty input text is synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, md5

from pricelake.functions import text
from pricelake.functions.dates import utc_literal, week_start
from pricelake.functions.keys import NULL_KEY_PART, surrogate_key
from pricelake.functions.numbers import safe_ratio
from pricelake.functions.parsing import parse_comma_decimal, parse_day_first
from tests.builders import table

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
ARABIC_FIVE = "\N{ARABIC-INDIC DIGIT FIVE}"

CASES = {
    text.clean_text: {
        " a b ": "a b",
        f"{NO_BREAK} é{WIDE}": "é",
        "\ta\t": "\ta\t",
        "  ": "",
        None: None,
    },
    text.clean_label: {" Ipuã  óleos ": "IPUÃ  ÓLEOS", "gnv\t": "GNV\t", None: None},
    text.clean_place: {
        "\tsão \n paulo ": "SÃO PAULO",
        f"{NO_BREAK}a{NO_BREAK}b": f"A{NO_BREAK}B",
        "a\vb": "A\vB",
    },
    text.clean_unit: {
        "R$/litro": "R$ / LITRO",
        " r$ \t /  m³ ": "R$ / M³",
        "a//b": "A /  / B",
        None: None,
    },
    text.digits_only: {
        " 01.234.567/0001-89": "01234567000189",
        "ISENTO": "",
        ARABIC_FIVE: "",
        None: "",
    },
    text.strip_accents: {
        "AÇÚ": "ACU",
        "SA\N{COMBINING TILDE}O": "SAO",
        "Ø": "Ø",
        None: None,
    },
    parse_day_first: {
        "07/01/2024": date(2024, 1, 7),
        f" 1/2/2024{NO_BREAK}": date(2024, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "29/02/2023",
                "1/13/2024",
                "2024-01-07",
                "7/1/24",
                "007/1/2024",
                "1/1/0000",
                "1/1/2024\n",
            ]
        ),
        **dict.fromkeys(["", "sem data", None]),
    },
    parse_comma_decimal: {
        "5,89": Decimal("5.890"),
        f" 5.899{NO_BREAK}": Decimal("5.899"),
        "\t+5,\t": Decimal("5.000"),
        ",5e1": Decimal("5.000"),
        "1,2345": Decimal("1.235"),
        "-1,2345": Decimal("-1.235"),
        "0,0004": Decimal("0.000"),
        **dict.fromkeys(
            ["0e50", "1e-10000", "-1e-99999999999", "0e99999999999"], Decimal("0.000")
        ),
        f"0,{'0' * 9999}5e10000": Decimal("5.000"),
        **dict.fromkeys(["1e2147483647", "1e99999999999"]),
        "9999999,9994": Decimal("9999999.999"),
        **dict.fromkeys(
            [
                "9999999,9995",
                "1.234,56",
                "R$ 5,00",
                "n/d",
                "NaN",
                "5d",
                "1e99",
                ARABIC_FIVE,
                " ",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    df = table(spark, [(raw,) for raw in CASES[rule]], "raw string").repartition(1)
    assert dict(df.select("raw", rule("raw")).collect()) == CASES[rule]


def test_strict_date_parsing_rejects_malformed_text_but_allows_null(spark):
    parsed_date = parse_day_first("raw", strict=True)
    valid_df = table(spark, [("1/2/2024",), (None,)], "raw string")
    assert valid_df.select(parsed_date).collect() == [(date(2024, 2, 1),), (None,)]
    with pytest.raises(Exception, match="Malformed date: '31/02/2024'"):
        table(spark, [("31/02/2024",)], "raw string").select(parsed_date).collect()


def test_map_to_category_uses_default_for_null_and_unmapped_values(spark):
    df = table(spark, [("GNV",), ("gnv",), (None,)], "product string")
    categories = df.select(
        text.map_to_category("product", {"GNV": "gas"}, "liquid")
    ).collect()
    assert categories == [("gas",), ("liquid",), ("liquid",)]


def test_surrogate_key_serializes_dates_and_nulls(spark):
    df = table(spark, [("ã", None, date(2024, 1, 7))], "a string, b string, c date")
    key, expected_key = df.select(
        surrogate_key("a", "b", "c"), md5(lit(f"ã-{NULL_KEY_PART}-2024-01-07"))
    ).first()
    assert key == expected_key


def test_weeks_run_from_monday_to_sunday(spark):
    df = table(spark, [(date(2024, 1, 7),), (date(2024, 1, 8),)], "day date")
    assert df.select(week_start("day")).collect() == [
        (date(2024, 1, 1),),
        (date(2024, 1, 8),),
    ]


def test_safe_ratio_rounds_binary_value_and_returns_null_on_division_by_zero(spark):
    df = table(
        spark,
        [(1.005, 1.0), (-1.0, 8.0), (1.0, 0.0), (1.0, None)],
        "a double, b double",
    )
    assert df.select(safe_ratio("a", "b", places=2)).collect() == [
        (1.0,),
        (-0.13,),
        (None,),
        (None,),
    ]


def test_timezone_aware_datetimes_are_converted_to_utc(spark):
    timestamp = datetime(2025, 8, 11, 7, tzinfo=timezone(timedelta(hours=-3)))
    assert spark.range(1).select(utc_literal(timestamp)).first()[0] == datetime(
        2025, 8, 11, 10
    )
