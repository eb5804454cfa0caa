"""Tests for price matching, leader ranking and record linkage on small synthetic districts."""

import random
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from pricelake.networks import agreement, leaders
from pricelake.networks.linkage import link_station_records
from pricelake.networks.matching import price_matching_pairs
from tests import brute_force
from tests.builders import make_market_observations, tax_id, validated, make_visit
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_price_matching_thresholds_are_inclusive(spark):
    def make_pair_visits(
        first_station, district, n_shared, n_equal, **second_overrides
    ):
        first_visits = [
            make_visit(first_station, 7 * week, 5, district=district)
            for week in range(25)
        ]
        prices = [5] * n_equal + [6] * (n_shared - n_equal)
        second_fields = {"district": district.lower(), **second_overrides}
        return first_visits + [
            make_visit(first_station + 1, 7 * week + 1, price, **second_fields)
            for week, price in enumerate(prices)
        ]

    rows = [
        *make_pair_visits(10, "JUST", 20, 16),
        *make_pair_visits(20, "SHORT", 19, 19),
        *make_pair_visits(30, "LOOSE", 21, 16),
        *make_pair_visits(40, "CHAIN", 25, 25, tax_id=tax_id(40, branch=2)),
        *make_pair_visits(50, "", 25, 25),
    ]
    assert collect_sorted_rows(
        price_matching_pairs(make_market_observations(spark, rows))
    ) == [("SP", "SÃO PAULO", "JUST", tax_id(10), tax_id(11), 20, 16, 0.8)]


def test_tiled_price_matching_equals_brute_force_in_large_district(spark, small_dir):
    rng = random.Random(10)
    rows = [
        make_visit(
            on=7 * week,
            price=5 + n % 3 + (rng.random() < 0.1),
            product=product,
            tax_id=tax_id(n // 4, n),
        )
        for n in range(40)
        for product in ("GASOLINA", "ETANOL")
        for week in rng.sample(range(20), 15)
    ]
    pairs_df = price_matching_pairs(make_market_observations(spark, rows), band_size=6)
    assert (
        assert_matches_sql(
            pairs_df,
            brute_force.connect_with_bronze_rows(small_dir, rows),
            "price_matching_pairs",
        )
        > 50
    )


def test_large_tile_yields_pairs_in_bounded_batches():
    base_row = {
        "band": 0,
        "low_band": 0,
        "high_band": 0,
        "slots": list("abcdefghijklmnopqrst"),
        "prices": [5] * 20,
    }
    tile = pa.Table.from_pylist([base_row | {"company": n} for n in range(600)])
    batch_sizes = [
        pairs.shape[1]
        for pairs in agreement.batch_pairs(
            agreement.find_matching_station_pairs(tile, 20, Fraction(4, 5))
        )
    ]
    assert (
        sum(batch_sizes) == 600 * 599 // 2
        and max(batch_sizes) < agreement.PAIRS_PER_BATCH + 600
    )


def test_hub_nodes_give_same_scores_as_direct_edges_in_large_district(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(leaders, "STATIONS_PER_SPREAD_HUB", 7)
    rng = random.Random(7)
    rows = [
        make_visit(n, day_offset, rng.choice([5, 6, 7]))
        for n in range(20)
        for day_offset in rng.sample(range(3, 30), 8)
    ]
    first_mover_rows = [make_visit(77, 0, 5), make_visit(77, 1, 6)]
    isolated_station_rows = [
        make_visit(88, day_offset, 5 + day_offset, district="Ermo")
        for day_offset in range(5)
    ]
    rows += first_mover_rows + isolated_station_rows
    scores_df = leaders.price_leader_rank(validated(spark, rows), crowd_size=2)
    assert (
        assert_matches_sql(
            scores_df,
            brute_force.connect_with_bronze_rows(small_dir, rows),
            "price_leader_rank",
        )
        == 21
    )


def make_visits_at_address(
    station,
    day_offsets,
    station_name,
    street,
    street_number,
    postcode,
    city="São Paulo",
):
    address = {
        "street": street,
        "street_number": street_number,
        "postcode": postcode,
        "city": city,
    }
    return [
        make_visit(station, day_offset, station_name=station_name, **address)
        for day_offset in day_offsets
    ]


SITE_CASES = {
    "sold, with the street abbreviated and the accents lost": [
        *make_visits_at_address(
            1, [0, 7], "Posto Azul Ltda", "Avenida São João", "100", "01000-000"
        ),
        *make_visits_at_address(
            2, [60], "Rede Norte S.A.", "AV. SAO JOAO", "0100", None, "SAO PAULO"
        ),
        *make_visits_at_address(2, [67], None, None, None, None, None),
    ],
    "next door": make_visits_at_address(
        3, [0, 70], "Posto Azul Ltda", "Avenida São João", "102", "01000-000"
    ),
    "where the first owner moved": make_visits_at_address(
        1, [90], "Posto Azul Ltda", "Rua Nova", "5", "02000-000"
    ),
    "sold, with a typing error in the street": [
        *make_visits_at_address(
            4, [0], "Posto Sol", "Rua Tiradentes", "7", "03000-000"
        ),
        *make_visits_at_address(
            5, [30], "Posto Lua", "Rua Tiradentis", "7", "03000000"
        ),
    ],
    "unnumbered, with a new tax id and a respelled name": [
        *make_visits_at_address(
            6, [0, 40], "Auto Posto Estrela Ltda.", "Rodovia do Sal", "S/N", "04000-000"
        ),
        *make_visits_at_address(
            7, [33, 80], "POSTO ESTRELLA", "ROD. SAL", None, "04000-000"
        ),
    ],
    "its unnumbered neighbour": make_visits_at_address(
        8, [0, 80], "Posto Mar", "Rodovia do Sal", "S/N", "04000-000"
    ),
    "unnumbered, and handed over": [
        *make_visits_at_address(
            9, [0, 20], "Posto Serra", "Estrada Velha", "S/N", "05000-000"
        ),
        *make_visits_at_address(
            10, [27, 50], "Posto Vale", "Estr. Velha", "SN", "05000-000"
        ),
    ],
    "on street one": make_visits_at_address(
        11, [0], "Posto Um", "Rua 1", "9", "06000-000"
    ),
    "on street two": make_visits_at_address(
        12, [0], "Posto Dois", "Rua 2", "9", "06000-000"
    ),
    "on street B": make_visits_at_address(
        15, [0], "Posto Um", "Rua B", "9", "06000-000"
    ),
    "on street C": make_visits_at_address(
        16, [0], "Posto Dois", "Rua C", "9", "06000-000"
    ),
    "at a kilometre and a half": [
        *make_visits_at_address(
            20, [0, 70], "Posto Rio", "Rodovia Sul", "KM 1,5", "07000-000"
        ),
        *make_visits_at_address(
            21, [35], "Posto Lago", "Rodovia Sul", "km 1.5", "07000-000"
        ),
    ],
    "at fifteen kilometres": make_visits_at_address(
        22, [0, 70], "Posto Rio", "Rodovia Sul", "KM 15", "07000-000"
    ),
    "at number 15": make_visits_at_address(
        23, [0, 70], "Posto Rio", "Rodovia Sul", "Nº 15", "07000-000"
    ),
    "at number 15 A": make_visits_at_address(
        24, [0, 70], "Posto Rio", "Rodovia Sul", "15-A", "07000-000"
    ),
    "in Santos": make_visits_at_address(
        25, [0], "Posto Porto", "Rua do Porto", "3", "08000-000", "Santos"
    ),
    "at the same address in Salvador": make_visits_at_address(
        25, [70], "Posto Porto", "Rua Porto", "3", "08000-000", "Salvador"
    ),
    "without any address": make_visits_at_address(
        13, [0], None, None, None, None, None
    ),
    "another without any address": make_visits_at_address(
        14, [9], None, None, None, None, None
    ),
}


@pytest.fixture(scope="module")
def linked(spark):
    return link_station_records(
        validated(spark, [row for rows in SITE_CASES.values() for row in rows])
    ).collect()


def test_linkage_groups_records_into_expected_sites(linked):
    actual_sites = defaultdict(set)
    for record in linked:
        actual_sites[record.site_id].add((record.tax_id, record.street))
    expected_sites = [
        {(row["tax_id"], row["street"]) for row in rows} for rows in SITE_CASES.values()
    ]
    assert set(map(frozenset, actual_sites.values())) == set(
        map(frozenset, expected_sites)
    )


def test_linkage_preserves_observation_count_and_identifies_current_owner(linked):
    assert sum(record.n_observations for record in linked) == sum(
        map(len, SITE_CASES.values())
    )
    sold_station = next(record for record in linked if record.street_number == "100")
    assert (sold_station.n_tax_ids, sold_station.current_tax_id) == (2, tax_id(2))
