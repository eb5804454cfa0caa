"""Check built-in queries against hand-computed results. Stations are given by number, dates as days after ``BASE_MONDAY``."""

import hashlib
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from pricelake.cli import discover_queries
from pricelake.schemas import BRONZE_SCHEMA, LEDGER_SCHEMA, STATES_SCHEMA
from tests.builders import (
    LATER_INGESTED_AT,
    BASE_MONDAY,
    make_arrow_table,
    append_to_table,
    tax_id,
    make_visit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

QUERIES = discover_queries()
STATES = [("SP", "São Paulo", "Sudeste"), ("BA", "Bahia", "Nordeste")]
LEDGER = [("real:a.csv", ""), ("real:b.csv", ""), ("sample:b.csv", "")]

# Covers a price tie, two visits in one week, the same city name in two states, missing weeks, and a station changing city.
CITY_ROWS = [
    make_visit(1, 0, 5, city="A"),
    make_visit(2, 0, 5, city="A"),
    make_visit(3, 0, 4, city="A"),
    make_visit(3, 6, 6.001, city="A"),
    make_visit(4, 0, 5, city="A", state="BA"),
    make_visit(1, 7, 5, city="A"),
    make_visit(1, 28, 5.5, city="A"),
    make_visit(2, 28, 6, city="B", brand="Nova"),
]


def make_withdrawn_visit(station: int, day_offset: int, **overrides: object) -> dict:
    return make_visit(
        station, day_offset, 0, ingested_at=LATER_INGESTED_AT, **overrides
    )


def readable(value: object) -> object:
    if isinstance(value, date):
        return (value - BASE_MONDAY).days
    if isinstance(value, str) and re.fullmatch(r"\d{8}000100", value):
        return int(value[:8])
    return float(value) if isinstance(value, Decimal) else value


@pytest.fixture
def expect(spark, tmp_path, request):
    """Return a helper that runs the query matching the test's name on bronze rows and checks the given columns."""

    def assert_query_result(rows: list[dict], columns: str, *expected: tuple) -> None:
        for name in ("bronze_prices", "reissued_prices"):
            append_to_table(tmp_path, name, make_arrow_table(rows, BRONZE_SCHEMA))
        append_to_table(tmp_path, "states", make_arrow_table(STATES, STATES_SCHEMA))
        append_to_table(
            tmp_path, "ingest_ledger", make_arrow_table(LEDGER, LEDGER_SCHEMA)
        )
        result_df = QUERIES[request.node.name.removeprefix("test_")](
            spark, str(tmp_path)
        )
        assert_same_rows(
            [
                tuple(map(readable, row))
                for row in collect_sorted_rows(result_df, *columns.split())
            ],
            expected,
        )

    return assert_query_result


def test_latest_summary_rows(expect):
    rows = [make_visit(1, 7 * week, 4 if week < 2 else 5) for week in range(10)]
    rows += [make_visit(2, 63, product=None), make_visit(3, 63, state="BA")]
    expect(
        rows,
        "row_no week state product median_change",
        *[
            (1, 63, "BA", "GASOLINA", None),
            (2, 63, "SP", "GASOLINA", 0.0),
            (3, 63, "SP", None, None),
        ],
        *[
            (row_no, week, "SP", "GASOLINA", 0.0)
            for row_no, week in enumerate([56, 49, 42, 35, 28, 21], 4)
        ],
        (10, 14, "SP", "GASOLINA", 0.25),
    )


def test_station_directory(expect):
    rows = [
        make_visit(1, city="A"),
        make_visit(tax_id=tax_id(1, branch=2), city=None),
        make_visit(2, city="A"),
    ]
    locality_id = hashlib.md5(b"SP-A").hexdigest()
    expected = [
        ("00000001", 2, locality_id),
        ("00000001", 2, None),
        ("00000002", 1, locality_id),
    ]
    expect(rows, "company company_stations locality_id", *expected)


def test_regional_price_report(expect):
    rows = [
        *CITY_ROWS,
        make_visit(5, 31, 7),
        make_visit(6, city=None),
        make_visit(7, product=None),
    ]
    expected = [
        (0, "Sudeste", 7, 5.0, 5.75),
        (0, "Nordeste", 1, 5.0, 5.0),
        (31, "Sudeste", 1, 7.0, 7.0),
    ]
    expect(rows, "month region n_observations median_price p75_price", *expected)


def test_summary_source_lineage(expect):
    rows = [
        make_visit(1, 0, 4),
        make_visit(2, 0, 5),
        make_visit(3, 0, 9),
        make_visit(3, 0, 6, source_file="b.csv"),
    ]
    rows += [
        make_visit(4, 6, 7, source_file="A.csv"),
        make_visit(5, product=None),
        make_visit(6, city=None),
    ]
    expect(
        rows,
        "product source_file file_mode n_observations share min_price max_price",
        ("GASOLINA", "a.csv", "real", 2, 0.5, 4.0, 5.0),
        ("GASOLINA", "b.csv", "sample", 1, 0.25, 6.0, 6.0),
        ("GASOLINA", "A.csv", "unrecorded", 1, 0.25, 7.0, 7.0),
        (None, "a.csv", "real", 1, 1.0, 5.0, 5.0),
    )


def test_check_tax_id_digits(expect):
    valid_rows = [
        make_visit(tax_id=raw_tax_id)
        for raw_tax_id in (
            "00000001000136",
            "00.000.001/0001-36",
            "0" * 14,
            "00000000000604",
        )
    ]
    invalid_rows = [
        make_visit(1, 0),
        make_visit(1, 7, product=None, city=None),
        make_visit(tax_id="00000000000614", city="A"),
    ]
    expect(
        valid_rows + invalid_rows,
        "expected_digits city n_observations last_observed_on",
        ("36", None, 2, 7),
        ("04", "A", 1, 0),
    )


def test_check_required_values(expect):
    rows = [
        make_visit(1, price="n/d", city=None),
        *[make_visit(2, observed_on="31/02/2024")] * 2,
        make_visit(3, state=" ", price=0),
    ]
    expected = [
        ("sale_price", "n/d", 1),
        ("city", None, 1),
        *[("observed_on", "31/02/2024", 2)] * 2,
    ]
    expect(rows, "column_name raw_value tax_id", *expected)


def test_check_repeated_observations(expect):
    rows = [
        make_visit(1, 0, "5,0"),
        make_visit(1, 0, "5.00", product="gasolina", source_file="b.csv"),
        make_visit(1, 0, 6),
    ]
    rows += [*[make_visit(2, 0, None, product=None)] * 2, make_visit(3)]
    expected = [(1, 3, 2, 2, 5.0, 6.0), (2, 2, 1, 0, None, None)]
    expect(rows, "tax_id n_rows n_files n_prices min_price max_price", *expected)


def test_check_product_units(expect):
    rows = [
        make_visit(1),
        make_visit(2, unit="r$/LITRO"),
        make_visit(3, product=None),
        make_visit(4, product=None, unit="kg"),
    ]
    rows += [
        make_visit(n, product="GNV", unit=unit)
        for n, unit in enumerate(["m3", "kg", None])
    ]
    expect(
        rows,
        "product n_units min_unit max_unit has_null_unit",
        ("GNV", 3, "KG", "M3", True),
    )


def test_file_quality_scorecard(expect):
    bad_rows = [
        make_visit(0),
        make_visit(tax_id="12"),
        make_visit(1, observed_on=None),
        make_visit(1, 9, 0),
    ]
    expect(
        [make_visit(n) for n in range(20)]
        + [row | {"source_file": "b.csv"} for row in bad_rows],
        "source_file n_valid n_superseded n_bad_tax_id n_bad_date n_bad_price exclusion_rate status last_observed_on",
        ("a.csv", 19, 1, 0, 0, 0, 0.05, "pass", 0),
        ("b.csv", 1, 0, 1, 1, 1, 0.75, "warn", 9),
    )


def test_check_region_codes(expect):
    rows = [
        make_visit(region_code=code) for code in ("SE", "SE", "S", None, None, None)
    ] + [make_visit(state=None)]
    expect(rows, "state region_code usual_code n_rows", ("SP", "S", "SE", 1))


def test_reporting_lag(expect):
    later_load = {"source_file": "b.csv", "ingested_at": LATER_INGESTED_AT}
    rows = [
        make_visit(1, 150),
        make_visit(1, 141),
        make_visit(1, 141, **later_load),
        make_visit(2, 182, **later_load),
        make_visit(tax_id="12"),
    ]
    expected = [("a.csv", 2, 2, 6.5, 11), ("b.csv", 1, 0, 0.0, 0)]
    expect(
        rows, "source_file n_new min_lag_days median_lag_days max_lag_days", *expected
    )


def test_summary_vintages(expect):
    loads = [(1, 5, 2), (2, 6, 3), (1, 0, 4), (2, 0, 4), (2, 7, 5)]
    rows = [
        make_visit(station, 0, price, ingested_at=datetime(2024, 1, load_day))
        for station, price, load_day in loads
    ]
    expected = [
        (1, 1, 5.0, None),
        (2, 2, 5.5, 0.5),
        (3, 0, None, None),
        (4, 1, 7.0, None),
    ]
    expect(rows, "loaded_on n_observations median_price revision", *expected)


def test_inspection_priority(expect):
    baseline_rows = [
        make_visit(100 + n, day_offset, 5) for n in range(50) for day_offset in (0, 7)
    ]
    outlier_rows = [make_visit(n, 0, 6) for n in range(1, 13)] + [
        make_visit(12, 7, 6),
        make_visit(11, 1, 6),
        make_visit(1, 7, 4),
    ]
    expected = [(12, 1, 2, 2, 1.0), (11, 2, 2, 1, 1.0), (1, 3, 1, 1, 0.5)]
    expected += [(n, n + 2, 1, 1, 1.0) for n in range(2, 9)]
    expect(
        baseline_rows + outlier_rows,
        "tax_id priority n_high n_high_weeks high_share",
        *expected,
    )


def test_station_vs_local_market(expect):
    expect(
        CITY_ROWS[:5],
        "tax_id city_median price_gap n_market n_cheaper",
        *[
            (1, 5.0, 0.0, 4, 1),
            (2, 5.0, 0.0, 4, 1),
            (3, 5.0, -1.0, 4, 0),
            (3, 5.0, 1.001, 4, 3),
            (4, 5.0, 0.0, 1, 0),
        ],
    )


def test_cheapest_stations(expect):
    expect(
        [*CITY_ROWS, make_visit(5, 0, 5.9, city="A")],
        "week state city price_rank tax_id n_offers current_brand",
        *[
            (0, "SP", "A", 1, 1, 4, "BRANCA"),
            (0, "SP", "A", 2, 2, 4, "NOVA"),
            (0, "SP", "A", 3, 5, 4, "BRANCA"),
        ],
        *[(0, "BA", "A", 1, 4, 1, "BRANCA"), (7, "SP", "A", 1, 1, 1, "BRANCA")],
        *[(28, "SP", "A", 1, 1, 1, "BRANCA"), (28, "SP", "B", 1, 2, 1, "NOVA")],
    )


def test_market_concentration(expect):
    rows = [make_visit(price=price, tax_id=tax_id(1, price)) for price in (3, 4, 5)] + [
        make_visit(2, 0, 6),
        make_visit(2, 7, 7),
    ]
    expect(
        rows,
        "n_stations n_companies hhi largest_share median_price relative_spread",
        (4, 2, 0.625, 0.75, 5.0, 0.4),
    )


def test_margin_by_brand_region(expect):
    rows = [
        make_visit(n, 0, 5, purchase_price=cost)
        for n, cost in enumerate(["4", "10", "0", None])
    ]
    expect(
        [*rows, make_visit(0, 7, brand=None, city=None)],
        "region brand n_observations n_with_margin n_negative median_margin median_margin_ratio",
        ("Sudeste", "BRANCA", 4, 2, 1, -2.0, -0.125),
        (None, None, 1, 0, 0, None, None),
    )


def test_atypical_weekly_moves(expect):
    series = {
        "BEYOND": [100, 100, 101, 99.99, 98.99, 103.95],
        "ON THE LIMIT": [100, 100, 101, 99.99, 98.99, 103.94],
        "FLAT": [5, 5, 5, 5, 9],
    }
    rows = [
        make_visit(1, 7 * n, price, product=name)
        for name, prices in series.items()
        for n, price in enumerate(prices)
    ]
    columns = "product week median_change usual_change usual_deviation direction"
    expect(rows, columns, ("BEYOND", 35, 0.0501, 0.0, 0.01, "up"))


def test_state_price_ranking(expect):
    expect(
        [*CITY_ROWS, make_visit(4, 28, 7, state="BA")],
        "week state national_median price_gap price_rank previous_rank",
        *[
            (0, "SP", 5.0, 0.0, 1, None),
            (0, "BA", 5.0, 0.0, 1, None),
            (7, "SP", 5.0, 0.0, 1, 1),
        ],
        *[(28, "SP", 6.0, -0.25, 2, 1), (28, "BA", 6.0, 1.0, 1, 1)],
    )


def test_rolling_four_week_prices(expect):
    expect(
        CITY_ROWS,
        "week state n_observations n_weeks p25_price median_price p75_price",
        *[(0, "SP", 4, 1, 4.75, 5.0, 5.25), (0, "BA", 1, 1, 5.0, 5.0, 5.0)],
        *[(7, "SP", 5, 2, 5.0, 5.0, 5.0), (28, "SP", 3, 2, 5.25, 5.5, 5.75)],
    )


def test_price_spells(expect):
    expect(
        [
            make_visit(1, 0, 5),
            make_visit(1, 70, 5),
            make_visit(1, 77, 5.5),
            make_visit(1, 78, 5),
            make_visit(1, 1, 9, product=None),
        ],
        "started_on last_seen_on sale_price n_observations price_step days_held",
        *[
            (0, 70, 5.0, 2, None, 77),
            (77, 77, 5.5, 1, 0.5, 1),
            (78, 78, 5.0, 1, -0.5, None),
        ],
    )


def test_monthly_price_rollup(expect):
    expect(
        [
            make_visit(1, 0, 4, city="A"),
            make_visit(1, 7, 5, city="B"),
            make_visit(2, 30, 5.001, city="B"),
            make_visit(3, 0, 9, state="X"),
        ],
        "geo_level region state city n_observations n_stations median_price",
        *[
            ("city", "Sudeste", "SP", "A", 1, 1, 4.0),
            ("city", "Sudeste", "SP", "B", 2, 2, 5.0),
        ],
        *[
            ("state", "Sudeste", "SP", None, 3, 2, 5.0),
            ("region", "Sudeste", None, None, 3, 2, 5.0),
        ],
        *[
            ("city", None, "X", "SÃO PAULO", 1, 1, 9.0),
            ("state", None, "X", None, 1, 1, 9.0),
        ],
        *[
            ("region", None, None, None, 1, 1, 9.0),
            ("country", None, None, None, 4, 3, 5.0),
        ],
    )


def test_survey_coverage(expect):
    expect(
        CITY_ROWS,
        "week state n_stations n_cities n_new n_continuing n_returning n_last_seen",
        *[(0, "SP", 3, 1, 3, 0, 0, 1), (0, "BA", 1, 1, 1, 0, 0, 1)],
        *[(7, "SP", 1, 1, 0, 1, 0, 0), (28, "SP", 2, 2, 0, 0, 2, 2)],
    )


def test_city_spelling_variants(expect):
    rows = [
        make_visit(n, city=city)
        for n, city in enumerate(["Açu", "Acu", "Jau", "Jau", "Jaú", "Itu"])
    ]
    expected = [
        ("AÇU", 1, 2, "AÇU"),
        ("ACU", 1, 2, "AÇU"),
        ("JAU", 2, 2, "JAU"),
        ("JAÚ", 1, 2, "JAU"),
    ]
    expect(
        [*rows, make_visit(9, city="Itú", state="BA")],
        "city n_observations n_variants preferred_city",
        *expected,
    )


def test_station_site_groups(expect):
    linked_rows = [
        make_visit(3, 0),
        make_visit(2, 7, street="RUA UM"),
        make_visit(2, 14, street="Rua B"),
        make_visit(1, 21, street="Rua B"),
    ]
    expected = [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (4, 4, 1, 0), (5, 5, 1, 0)]
    expect(
        linked_rows + [make_visit(n, street_number="S/N") for n in (4, 5)],
        "tax_id group_id group_size n_addresses",
        *expected,
    )


def test_price_matching_rings(expect):
    links = {"A": (1, 2), "B": (2, 3), "C": (3, 2), "D": (5, 4)}
    rows = [
        make_visit(n, 7 * week, district=link_id, product=link_id)
        for link_id in links
        for n in links[link_id]
        for week in range(20)
    ]
    expected = [
        (1, 1, 3, 2, 1),
        (2, 1, 3, 2, 2),
        (3, 1, 3, 2, 1),
        (4, 4, 2, 1, 1),
        (5, 4, 2, 1, 1),
    ]
    expect(rows, "tax_id ring_id ring_size ring_links n_partners", *expected)


def test_price_leader_rank(expect):
    price_changes = [(1, 1, 6), (2, 8, 6), (3, 16, 6), (4, 2, 4)]
    rows = [
        row
        for station, day_offset, price in price_changes
        for row in (make_visit(station, 0, 5), make_visit(station, day_offset, price))
    ]
    follower_score = 20 / 57 + (1 / 2 - 20 / 57) * 0.425**20
    expect(
        rows,
        "tax_id n_follows n_followed leader_score",
        (1, 0, 1, 1 - follower_score),
        (2, 1, 0, follower_score),
    )


def test_station_price_effects(expect):
    rows = [
        make_visit(1, 0, 4),
        make_visit(2, 0, 9),
        make_visit(3, 7, 25),
        make_visit(3, 0, 25.001),
    ]
    expect(
        rows,
        "tax_id n_observations price_factor",
        (1, 1, 2 / 3),
        (2, 1, 1.5),
        (3, 1, 1.0),
    )


def test_cost_pass_through(expect):
    linear_rows = [
        make_visit(n, 0, 1 + 2 * n, purchase_price=str(n)) for n in range(1, 11)
    ]
    small_sample_rows = [row | {"product": "GNV"} for row in linear_rows[:9]]
    constant_price_rows = [
        row | {"product": "ETANOL", "sale_price": "5"} for row in linear_rows
    ]
    columns = "product n_observations slope intercept r_squared"
    expect(
        [*linear_rows, *small_sample_rows, *constant_price_rows, make_visit(11)],
        columns,
        ("GASOLINA", 10, 2.0, 1.0, 1.0),
    )


def test_asymmetric_pass_through(expect):
    def make_price_steps(
        product: str, noise: float, first_station_gap_days: int = 28
    ) -> list[dict]:
        rows = []
        for n in range(30):
            cost_change = n % 3 - 1
            sale_price = (
                6
                + (cost_change if cost_change > 0 else cost_change / 2)
                + noise * (-1) ** n
            )
            rows.append(
                make_visit(n, 0, 6, purchase_price="4", product=product, state="BA")
            )
            rows.append(
                make_visit(
                    n,
                    28 if n else first_station_gap_days,
                    sale_price,
                    purchase_price=str(4 + cost_change),
                    product=product,
                )
            )
        return rows

    t_statistic = 0.5 / (0.3 / 27 * 0.6) ** 0.5
    expected = [
        ("NOISY", 30, 1.0, 0.5, t_statistic, "rises_faster"),
        ("EXACT", 30, 1.0, 0.5, None, "undecided"),
    ]
    expect(
        make_price_steps("NOISY", 0.1)
        + make_price_steps("EXACT", 0)
        + make_price_steps("TOO FEW", 0.1, first_station_gap_days=29),
        "state product n_steps rise_slope fall_slope t_statistic verdict",
        *((state, *row) for state in ("SP", None) for row in expected),
    )


def test_stream_city_weekly_prices(expect):
    expect(
        [
            *CITY_ROWS,
            *CITY_ROWS,
            make_withdrawn_visit(4, 0),
            make_withdrawn_visit(1, 7),
            make_withdrawn_visit(1, 28),
        ],
        "week city n_observations n_stations min_price median_price max_price",
        *[(0, "A", 4, 3, 4.0, 5.0, 6.001), (28, "B", 1, 1, 6.0, 6.0, 6.0)],
    )


def test_stream_latest_prices(expect):
    expect(
        [
            *CITY_ROWS,
            make_withdrawn_visit(4, 0),
            make_withdrawn_visit(3, 6),
            make_visit(1, 1, 9, ingested_at=LATER_INGESTED_AT),
        ],
        "tax_id observed_on sale_price city previous_on previous_price",
        *[
            (1, 28, 5.5, "A", 7, 5.0),
            (2, 28, 6.0, "B", 0, 5.0),
            (3, 0, 4.0, "A", None, None),
        ],
    )


def test_stream_quality_monitor(expect):
    rows = [
        make_visit(1, 124, 25),
        *[make_visit(1, 123, 0.499)] * 2,
        make_visit(tax_id="12", observed_on="x", price=0, state=None),
    ]
    expect(
        rows,
        "ingested_on state n_rows n_bad_tax_id n_bad_date n_bad_price n_implausible n_late",
        *[(152, "SP", 3, 0, 0, 0, 2, 2), (152, None, 1, 1, 1, 1, 0, 0)],
    )
