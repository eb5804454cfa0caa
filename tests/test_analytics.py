"""Boundary-case tests for the analytics, using hand-calculated expected values."""

from decimal import Decimal

from pricelake.analytics import (
    brands,
    competition,
    histories,
    places,
    screening,
    trends,
)
from pricelake.marts.dimensions import station_brand_history
from pricelake.marts.summary import market_observations, compute_weekly_medians
from pricelake.quality.revisions import build_summary_vintages
from pricelake.quality.rules import suggest_price_corrections
from pricelake.sources.overlap import source_overlap_report
from pricelake.streaming.observations import sessionize_visits
from tests.builders import (
    INGESTED_AT,
    LATER_INGESTED_AT,
    day,
    make_market_observations,
    staged,
    table,
    tax_id,
    validated,
    make_visit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_price_on_iqr_bound_is_not_an_outlier(spark):
    # Q1 = 5 and Q3 = 6, so the IQR bounds are 3.5 and 7.5.
    prices = [3.499, 3.5, 5, 5, 5.5, 6, 6, 7.5, 7.501]
    outliers = screening.price_outliers(
        make_market_observations(
            spark, [make_visit(n, price=price) for n, price in enumerate(prices)]
        )
    )
    assert collect_sorted_rows(outliers, "sale_price", "side") == [
        (Decimal("3.499"), "low"),
        (Decimal("7.501"), "high"),
    ]


def test_uniform_pricing_episode_ends_on_wide_spread_but_not_on_sparse_week(spark):
    weeks = [
        [5, 5, 5.05],
        [5, 5, 5],
        [4, 9],
        [5, 5, 5],
        [],
        [5, 5, 5, 5],
        [5, 5, 5.051],
        *[[5, 5, 5]] * 3,
    ]
    rows = [
        make_visit(n, 7 * week, price)
        for week, prices in enumerate(weeks)
        for n, price in enumerate(prices)
    ]
    episodes = screening.uniform_pricing_episodes(make_market_observations(spark, rows))
    assert collect_sorted_rows(
        episodes, "first_week", "last_week", "n_weeks", "n_stations"
    ) == [(day(0), day(35), 4, 4)]


def test_chain_is_compared_only_with_competitors(spark):
    chain_visits = [
        make_visit(price=price, tax_id=tax_id(1, branch))
        for branch, price in enumerate([2, 3, 4, 7])
    ]
    no_competitor_visit = make_visit(price=1, tax_id=tax_id(1, 9), city="Ermo")
    result = competition.chain_vs_market(
        make_market_observations(
            spark,
            [
                *chain_visits,
                no_competitor_visit,
                make_visit(2, price=4),
                make_visit(3, price=6),
            ],
        )
    )
    assert_same_rows(result, [("00000001", day(0), "GASOLINA", 4, 4, 0.8, 2, 1)])


def test_price_index_ignores_stations_missing_from_previous_observed_week(spark):
    rows = [
        make_visit(1, 0, 5),
        make_visit(2, 0, 9),
        make_visit(1, 21, 5.5),
        make_visit(3, 21, 1),
        make_visit(2, 28, 20),
    ]
    index = trends.matched_price_index(make_market_observations(spark, rows)).select(
        "week", "n_matched", "price_index"
    )
    assert_same_rows(
        index, [(day(0), 0, 100.0), (day(21), 1, 110.0), (day(28), 0, 110.0)]
    )


def test_calendar_series_forward_fills_prices_for_a_year(spark):
    medians = compute_weekly_medians(
        make_market_observations(
            spark, [make_visit(on=0, price=5), make_visit(on=7 * 53, price=6)]
        )
    )
    series = collect_sorted_rows(
        trends.weekly_calendar_series(medians), "week", "weeks_stale", "year_ratio"
    )
    assert len(series) == 54
    assert series[-3:] == [
        (day(7 * 51), 51, None),
        (day(7 * 52), 52, 1.0),
        (day(7 * 53), 0, 1.2),
    ]


def test_ethanol_is_better_at_exactly_seventy_percent_of_gasoline_price(spark):
    ethanol_visits = [
        make_visit(n, price=price, product="etanol")
        for n, price in enumerate([4.123, 4.124, 1])
    ]
    valid_df = validated(
        spark, [*ethanol_visits, make_visit(0, price=5.89), make_visit(1, price=5.89)]
    )
    assert collect_sorted_rows(
        places.ethanol_gasoline_parity(valid_df), "n_pairs", "n_ethanol_better"
    ) == [(2, 1)]


def test_price_change_of_exactly_ten_percent_is_not_a_jump(spark):
    valid_df = validated(
        spark,
        [
            make_visit(on=day_offset, price=price)
            for day_offset, price in enumerate([5, 5.5, 4.949])
        ],
    )
    assert collect_sorted_rows(
        histories.price_jumps(valid_df), "observed_on", "direction"
    ) == [(day(2), "down")]


def test_rebranding_window_covers_eight_weeks_before_and_after(spark):
    valid_df = validated(
        spark,
        [
            make_visit(on=day_offset, brand="Nova" if day_offset >= 100 else "Velha")
            for day_offset in (43, 44, 100, 155, 156)
        ],
    )
    effect = brands.rebranding_price_effect(
        market_observations(valid_df), station_brand_history(valid_df)
    )
    assert collect_sorted_rows(
        effect, "switched_on", "old_brand", "n_before", "n_after"
    ) == [(day(100), "VELHA", 1, 2)]


def test_twenty_nine_day_gap_starts_new_session(spark):
    visits = table(
        spark,
        [("a", day(day_offset)) for day_offset in (57, 0, 28, 28)],
        "tax_id string, observed_on date",
    )
    assert collect_sorted_rows(sessionize_visits(visits).drop("dates")) == [
        ("a", day(0), day(28), 2),
        ("a", day(57), day(57), 1),
    ]


def test_source_overlap_uses_null_safe_price_comparison(spark):
    prices = {"a.csv": [5, 5, None, 5], "b.csv": [5, None, None, 5], "c.csv": [6]}
    rows = [
        make_visit(1, day_offset, price, source_file=name)
        for name in prices
        for day_offset, price in enumerate(prices[name])
    ]
    assert collect_sorted_rows(source_overlap_report(staged(spark, rows * 2))) == [
        ("a.csv", "b.csv", 4, 1, day(0), day(3)),
        ("a.csv", "c.csv", 1, 1, day(0), day(0)),
        ("b.csv", "c.csv", 1, 1, day(0), day(0)),
    ]


def test_corrections_are_suggested_only_for_misplaced_decimal_separators(spark):
    rows = [
        make_visit(n, price=price)
        for n, price in enumerate([5.8, 5.9, 0.059, 58.9, 99])
    ]
    corrections = collect_sorted_rows(
        suggest_price_corrections(make_market_observations(spark, rows)),
        "sale_price",
        "suggested_price",
    )
    assert [suggested for _, suggested in corrections] == [
        Decimal("5.900"),
        Decimal("5.890"),
        None,
    ]


def test_retracted_observation_revises_median(spark):
    rows = [
        make_visit(1, price=5),
        make_visit(2, price=6),
        make_visit(2, price=0, ingested_at=LATER_INGESTED_AT),
    ]
    vintages = collect_sorted_rows(
        build_summary_vintages(staged(spark, rows)),
        "loaded_on",
        "n_observations",
        "median_price",
        "revision",
    )
    assert vintages == [
        (INGESTED_AT.date(), 2, 5.5, None),
        (LATER_INGESTED_AT.date(), 1, 5, -0.5),
    ]
