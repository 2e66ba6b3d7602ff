"""Test each analysis on small inputs against hand-calculated results."""

import math

import pytest

from stayvalue import Valuation
from stayvalue.analysis import catalog, outliers, prices, rankings, redemptions
from stayvalue.operators.properties import build_properties, parse_placemarks
from stayvalue.operators.rates import get_flexible_offers, get_priced_rates
from stayvalue.schemas import CATALOG, CATALOG_FILES, RESPONSES, ROOM_RATES
from stayvalue.sources.kml import scan_placemarks
from tests.compare import assert_same_rows
from tests.rows import (
    make_date,
    make_offer_entry,
    create_df,
    make_hotel,
    make_kml_file,
    make_timestamp,
    placemark,
    make_rate,
    make_response,
    write_warehouse,
)

LISTING_SCHEMA = (
    "search_city string, city string, chain_code string, formatted_phone string"
)
HOTEL_NIGHTS_SCHEMA = "hotel_id string, search_city string, check_in_date date, price double, standard_points int"


def nights(spark, **prices_by_phone):
    """Create nightly prices for one region, each given as a list starting at day 0 or a dict keyed by day offset."""
    rows = [
        ("R", "C", "AL", phone, make_date(day), price)
        for phone, daily_prices in prices_by_phone.items()
        for day, price in (
            daily_prices.items()
            if isinstance(daily_prices, dict)
            else enumerate(daily_prices)
        )
    ]
    return create_df(
        spark, f"{LISTING_SCHEMA}, check_in_date date, adj_total double", rows
    )


def hotel_nights(spark, *rows):
    df = create_df(
        spark,
        HOTEL_NIGHTS_SCHEMA,
        [
            (hotel_id, "R", make_date(day), price, points)
            for hotel_id, day, price, points in rows
        ],
    )
    return df.selectExpr("*", "price * 100 / standard_points AS night_value")


def create_exports_df(spark, *exports):
    """Create one KML file row per (export day, hotels) pair, with file IDs assigned in argument order."""
    files = [
        make_kml_file(
            file_id,
            *map(placemark, hotels),
            exported_at=make_timestamp(days=export_day),
        )
        for file_id, (export_day, hotels) in enumerate(exports)
    ]
    return create_df(spark, CATALOG_FILES, files)


@pytest.fixture
def valuation_of(spark, tmp_path):
    return lambda rates, hotels: Valuation(
        write_warehouse(spark, tmp_path, room_rates=rates, hotel_catalog=hotels)
    )


def test_top_per_region_keeps_ties_and_cube_computes_subtotals(valuation_of):
    hotels = [
        ("A", "BAY", 1, 150),
        ("B", "BAY", 4, 500),
        ("C", "BAY", 5, 350),
        ("D", "LAK", 5, 175),
    ]
    hotels = list(enumerate([*hotels, ("Omega", "BAY", 5, 3_500)]))
    valuation = valuation_of(
        [
            make_rate(search_code=code, phone_number=f"555000000{n}", total=total)
            for n, (_, code, _, total) in hotels
        ],
        [
            make_hotel(name=name, phone_number=f"555000000{n}", category=str(category))
            for n, (name, _, category, _) in hotels
        ],
    )
    top_df = rankings.get_top_per_region(valuation, places=2).select(
        "region", "hotel", "value", "value_rank"
    )
    assert_same_rows(
        top_df,
        [("Bayside", "A", 2.0, 1), ("Bayside", "B", 2.0, 1), ("Lakeland", "D", 0.5, 1)],
    )
    assert_same_rows(
        rankings.build_value_cube(valuation)
        .filter("brand IS NULL AND report_rows > 1")
        .drop("brand"),
        [
            (None, None, 4, 0, 1.375, 1.5, 0.5, 2.0),
            ("Bayside", None, 3, 0, 5 / 3, 2.0, 1.0, 2.0),
            (None, 5, 2, 0, 0.75, 0.75, 0.5, 1.0),
        ],
    )


def test_computes_tier_values_and_percentile_within_category(spark, empty):
    rows = [
        ("A", 4, 220, 0.88),
        ("B", 4, 220, 0.88),
        ("C", 4, 330, 1.32),
        ("D", 5, 320, 0.91),
    ]
    hotels_df = create_df(
        spark, "hotel_id string, category int, avg_min_rate double, value double", rows
    )
    assert_same_rows(
        rankings.compute_tier_values(hotels_df, empty.award_chart).drop(
            "category", "avg_min_rate", "standard_value"
        ),
        [
            ("A", 1.0, 0.73, 2 / 3),
            ("B", 1.0, 0.73, 2 / 3),
            ("C", 1.5, 1.1, 1.0),
            ("D", 1.0, 0.8, 1.0),
        ],
    )


def test_pareto_frontier_keeps_ties_and_excludes_same_price_for_more_points(spark):
    rows = [
        ("A", "R", 10, 100),
        ("B", "R", 10, 100),
        ("C", "R", 10, 90),
        ("D", "R", 20, 100),
        ("E", "R", 30, 200),
    ]
    schema = (
        "hotel_id string, search_city string, standard_points int, avg_min_rate double"
    )
    hotels_df = create_df(spark, schema, [*rows, ("F", "S", 30, 50)]).selectExpr(
        "*", "1D AS value"
    )
    result_df = rankings.find_pareto_frontier(hotels_df).select(
        "hotel_id", "hotels_beaten"
    )
    assert_same_rows(result_df, [("A", 2), ("B", 2), ("E", 0), ("F", 0)])


def test_suggests_only_strictly_better_hotels_within_radius(spark):
    rows = [
        ("A", 0, 0, 1),
        ("B", 0.01, 0, 1),
        ("C", 0.09, 0, 2),
        ("D", -0.02, 0, 3),
        ("E", None, 0, 9),
    ]
    result_df = rankings.find_better_value_nearby(
        create_df(spark, "hotel_id string, lon double, lat double, value double", rows)
    )
    step_km = 6371 * math.radians(0.01)
    expected = [
        ("A", 1, "D", 2 * step_km),
        ("B", 1, "D", 3 * step_km),
        ("B", 2, "C", 8 * step_km),
    ]
    assert_same_rows(result_df.drop("value", "other_value"), expected)


def test_computes_rank_changes_and_band_reliability_between_snapshots(spark):
    schema = "hotel_id string, value double, num_dates long"
    old_df = create_df(
        spark, schema, [("A", 2.0, 20), ("B", 2.0, 25), ("C", 1.0, 7), ("D", 0.5, 8)]
    )
    new_df = create_df(
        spark, schema, [("A", 2.1, 1), ("B", 1.5, 1), ("C", 3.0, 1), ("E", 1.5, 1)]
    )
    assert_same_rows(
        rankings.compare_rankings(old_df, new_df).drop("old_value", "new_value"),
        [
            ("A", 1, 2, -1),
            ("B", 1, 3, -2),
            ("C", 3, 1, 2),
            ("D", 4, None, None),
            ("E", None, 3, None),
        ],
    )
    assert_same_rows(
        rankings.compute_band_reliability(old_df, new_df),
        [("High", 2, 0.3, 0.5, 0.5), ("Low", 1, 2.0, 2.0, 0.0)],
    )


def test_price_index_is_median_of_positive_ratios(spark):
    rows = [
        (100, 100, True),
        (300, 200, True),
        (50, 25, True),
        (900, 100, False),
        (0, 100, True),
        (None, 9, True),
    ]
    flagged_df = create_df(
        spark, "adj_total double, median_price double, kept boolean", rows
    )
    result_df = prices.compute_price_index(
        flagged_df.selectExpr(
            "*", "'R' AS search_city", "DATE '2021-05-01' AS check_in_date"
        )
    )
    assert_same_rows(result_df, [("R", make_date(0), 4, 1, 1.75)])


def test_flexible_premium_compares_same_room_within_same_search(spark):
    rows = [
        make_rate(total=120),
        make_rate(total=150),
        make_rate(rate_type="Saver", total=100),
        make_rate(rate_type="Saver", total=0),
    ]
    rows += [
        make_rate(room=None, total=80),
        make_rate(room=None, rate_type="Saver", total=80),
    ]
    rows += [make_rate(rate_type="Saver", total=1, fetched_at=make_timestamp(5))]
    assert_same_rows(
        prices.compute_flexible_premium(create_df(spark, ROOM_RATES, rows)),
        [("AL", "Saver", 2, 1, 1.1)],
    )


def test_tax_and_fee_share_is_weighted_by_usd_amount(spark, empty):
    rows = [
        make_rate(),
        make_rate(),
        make_rate(currency="CAD", base=100),
        make_rate(base=0),
        make_rate(base=101),
        make_rate(search_code="ZZZ"),
    ]
    result_df = prices.compute_tax_and_fee_share(
        get_flexible_offers(create_df(spark, ROOM_RATES, rows)), empty.search_regions
    )
    assert_same_rows(result_df, [("Bayside", "AL", 2, 84.0, 89.0, 10 / 178)])


def test_weekend_premium_treats_friday_and_saturday_as_weekend(spark):
    # Day 0 is a Saturday.
    result_df = prices.compute_weekend_premium(
        nights(spark, a={0: 200, 1: 90, 2: None, 5: 110, 6: 100}, b=[70])
    )
    assert_same_rows(
        result_df,
        [("AL", "a", 2, 2, 150.0, 100.0, 1.5), ("AL", "b", 1, 0, 70.0, None, None)],
    )


def test_date_gaps_count_only_dates_present_in_region(spark):
    result_df = prices.find_date_gaps(
        nights(spark, a=dict.fromkeys([0, 3, 7, 9, 20, 30], 1), b={3: 1, 20: None})
    )
    expected = [
        ("b", make_date(0), make_date(0), 1),
        ("b", make_date(7), make_date(9), 2),
        ("b", make_date(30), make_date(30), 1),
    ]
    assert_same_rows(result_df.drop("search_city", "city", "chain_code"), expected)


def test_price_changes_are_relative_to_previous_fetch(spark, empty):
    quotes = [(0, 100), (20, 100), (20, 130), (40, None), (60, 90), (80, 100)]
    rates_df = create_df(
        spark,
        ROOM_RATES,
        [
            make_rate(fetched_at=make_timestamp(minutes), total=total)
            for minutes, total in quotes
        ],
    )
    result_df = prices.detect_price_changes(
        get_priced_rates(rates_df), empty.search_regions
    )
    expected = [
        (make_timestamp(60), 90.0, 100.0, make_timestamp(20)),
        (make_timestamp(80), 100.0, 90.0, make_timestamp(60)),
    ]
    assert_same_rows(
        result_df.select(
            "fetched_at", "price", "previous_price", "previous_fetched_at"
        ),
        expected,
    )


def test_outlier_among_nine_prices_has_z_score_between_two_and_a_half_and_three(spark):
    result_df = outliers.sweep_outlier_thresholds(
        nights(spark, a=[100] * 8 + [1_000], b=[50, None]), [1.5], [2.5, 3.0]
    )
    settings_dropping_outlier = [
        (1.5, 2.5, "both"),
        (1.5, 2.5, "either"),
        (1.5, 3.0, "either"),
    ]
    assert_same_rows(
        result_df,
        [
            (1.5, 3.0, "both", 0, 0, 125.0),
            *((*setting, 1, 1, 75.0) for setting in settings_dropping_outlier),
        ],
    )


def test_exclusion_candidate_requires_eight_prices_and_inflation_above_25_percent(
    spark,
):
    result_df = outliers.flag_inflated_hotels(
        nights(spark, a=[100] * 7 + [300], b=[100] * 7 + [308], c=[1, 1, 7], d=[0])
    )
    expected = [
        ("a", 1.25, False),
        ("b", 1.26, True),
        ("c", 3.0, False),
        ("d", None, False),
    ]
    assert_same_rows(
        result_df.select("formatted_phone", "inflation", "candidate"), expected
    )


def test_iterative_trimming_removes_outlier_masked_by_larger_outlier(spark):
    result_df = outliers.trim_outliers_iteratively(
        nights(spark, a=[100] * 12 + [1_000, 100_000], b=[10, 30, None])
    )
    assert_same_rows(
        result_df,
        [("AL", "a", 2, 2, 12, 100.0, 100.0), ("AL", "b", 0, 0, 2, 20.0, 30.0)],
    )


def test_recommends_points_only_above_mean_and_groups_values_by_calendar_month(spark):
    nights_df = hotel_nights(
        spark,
        ("A", 0, 50, 10_000),
        ("A", 30, 100, 10_000),
        ("A", 31, 200, 10_000),
        ("A", 365, 1, 50),
    )
    recommendations_df = redemptions.recommend_payment_method(
        nights_df, create_df(spark, "mean_value double", [(1.0,)])
    ).select("price", "advice")
    assert_same_rows(
        recommendations_df,
        [(50.0, "cash"), (100.0, "cash"), (200.0, "points"), (1.0, "points")],
    )
    assert_same_rows(
        redemptions.compute_monthly_values(nights_df),
        [("A", 4, 0.75, 2.0, *[None] * 6, 2.0)],
    )


def test_best_nights_by_budget_breaks_ties_by_fewest_points(spark):
    nights_df = hotel_nights(
        spark, ("C", 0, 1, 100), ("B", 0, 1, 100), ("A", 0, 2, 200), ("D", 0, 6, 300)
    )
    award_chart_df = create_df(
        spark, "standard_points int", [(50,), (100,), (200,), (300,)]
    )
    result_df = redemptions.find_best_nights_by_budget(
        nights_df, award_chart_df
    ).select("budget", "hotel_id")
    assert_same_rows(result_df, [(100, "B"), (200, "B"), (300, "D")])


def test_point_in_time_values_use_category_as_of_fetch_time(spark, empty):
    files_df = create_exports_df(
        spark, (5, [make_hotel(category="6")]), (2, [make_hotel(category="4")])
    )
    responses = [
        make_response(
            n,
            {"data": [make_offer_entry(make_rate(), make_rate(total=300))]},
            fetched_at=make_timestamp(days=n),
        )
        for n in (1, 4, 5)
    ]
    result_df = redemptions.compute_point_in_time_values(
        redemptions.response_quotes(create_df(spark, RESPONSES, responses)),
        build_properties(files_df, empty.award_chart, empty.brand_chains),
    )
    expected = [(1, None, None), (4, 4, 0.4), (5, 6, 0.2)]
    assert_same_rows(
        result_df.select("response_id", "category", "night_value"), expected
    )


def test_rejected_records_list_every_validation_error(spark, empty):
    placemarks = [
        placemark(make_hotel()),
        placemark(make_hotel(category="9", phone_number="")),
        placemark(make_hotel(brand="?"), 20),
    ]
    # The last file is intentionally truncated.
    files_df = create_df(
        spark,
        CATALOG_FILES,
        [
            make_kml_file(1, *placemarks),
            make_kml_file(2),
            make_kml_file(3) | {"kml": "<kml>"},
        ],
    )
    assert_same_rows(
        catalog.find_rejected_records(
            scan_placemarks(files_df), empty.award_chart, empty.brand_chains
        ).drop("name"),
        [(1, 2, "bad_category"), (1, 2, "no_phone"), (1, 3, "wrong_value_count")]
        + [(2, 0, "empty_file"), (3, 0, "bad_file")],
    )


def test_catalog_diff_ignores_formatting_differences(spark):
    stored_df = create_df(spark, CATALOG, [make_hotel(), make_hotel(hotel_id="GONE")])
    latest_hotels = [
        make_hotel(name=None, category="5", phone_number="(555) 000 0001"),
        make_hotel(hotel_id="NEW"),
    ]
    result_df = catalog.diff_catalog(
        stored_df,
        parse_placemarks(
            create_exports_df(
                spark, (2, latest_hotels), (1, [make_hotel(brand="Birch")])
            )
        ),
    )
    expected = [
        ("H1", "name", "Alpha", None),
        ("NEW", "added", None, None),
        ("GONE", "missing", None, None),
    ]
    assert_same_rows(result_df, expected)


def test_category_history_starts_new_period_when_category_reverts(spark, empty):
    raw_categories = ["4", "4.0", "6", "pending", "4"]
    exports = [
        (day, [make_hotel(category=category)])
        for day, category in enumerate(raw_categories)
    ]
    history_df = catalog.build_category_history(
        parse_placemarks(create_exports_df(spark, *reversed(exports)))
    )
    first_start, second_start, third_start = (
        make_timestamp(days=day) for day in (0, 2, 4)
    )
    assert_same_rows(
        history_df.drop("hotel_id"),
        [
            (first_start, second_start, 4, 2),
            (second_start, third_start, 6, 1),
            (third_start, None, 4, 1),
        ],
    )
    schema = "hotel_id string, category int, standard_points int, avg_min_rate double, value double"
    hotels_df = create_df(
        spark, schema, [("H1", 5, 35_000, 350, 1), ("H2", 5, 35_000, 700, 2)]
    )
    assert_same_rows(
        catalog.category_moves(hotels_df, history_df, empty.award_chart),
        [(5, 4, 1, 35_000, 25_000, 1.0, 1.4)],
    )
