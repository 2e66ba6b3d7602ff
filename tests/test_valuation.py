"""Test the valuation pipeline against hand-computed results."""

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from stayvalue import Rules, Valuation
from stayvalue.distributed.quantiles import MAX_VALUES_PER_TASK
from stayvalue.operators import averages, outliers, values
from stayvalue.plans.valuation_sql import LISTING_AVERAGES
from stayvalue.schemas import DATE, DOUBLE, HOTEL_KEY, LISTING_KEY, TEXT, schema
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.rows import make_date, create_df, make_hotel, make_rate, write_warehouse

NIGHTS_SCHEMA = schema(
    **dict.fromkeys(LISTING_KEY, TEXT), check_in_date=DATE, adj_total=DOUBLE
)


def create_nights_df(spark, prices_by_hotel):
    rows = [
        ("R", "C", "AL", name, make_date(n), price)
        for name, prices in prices_by_hotel.items()
        for n, price in enumerate(prices)
    ]
    return create_df(spark, NIGHTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    alpha_rates = [make_rate(check_in_date=make_date(n)) for n in range(10)]
    alpha_rates += [
        make_rate(total=150.0),
        make_rate(check_in_date=make_date(10), total=1_000.0),
        make_rate(search_code="ZZZ", total=5.0),
    ]
    alpha_rates += [
        make_rate(rate_type="Saver", total=1.0),
        make_rate(country="MX", total=1.0),
    ]
    beta_rate = make_rate(
        search_code="LAK",
        chain_code="BI",
        phone_number="555-000-0002",
        country="CA",
        currency="CAD",
    )
    gamma_rate = make_rate(phone_number="(555) 000-0003", total=200.0)
    rates = [
        *alpha_rates,
        beta_rate | {"total": 200.0},
        beta_rate | {"check_in_date": make_date(1), "total": 300.0},
    ]
    rates += [
        gamma_rate,
        gamma_rate | {"check_in_date": make_date(1), "total": 300.0},
        gamma_rate | {"search_code": "HIL"},
    ]
    rates += [
        make_rate(phone_number="555-000-0004", total=1_700.0),
        make_rate(phone_number="555-000-0009"),
    ]
    catalog = [
        make_hotel(),
        make_hotel(
            name="Beta",
            hotel_id="H2",
            brand="Birch",
            phone_number="5550000002",
            category="3",
            country="Canada",
        ),
        make_hotel(
            name="Gamma",
            hotel_id="H3",
            phone_number="1 555 000 0003 x1",
            category="4.0",
        ),
        make_hotel(
            name="Gamma Annex",
            hotel_id="H4",
            phone_number="555-000-0003",
            category="6.0",
            city="Old Baytown",
        ),
        make_hotel(
            name="Omega", hotel_id="H5", phone_number="555-000-0004", category="8.0"
        ),
    ]
    return Valuation(
        write_warehouse(
            spark,
            tmp_path_factory.mktemp("example"),
            room_rates=rates,
            hotel_catalog=catalog,
        )
    )


def test_report_rows_and_order(worked_example):
    assert to_tuples(values.sort_by_value(worked_example.report)) == [
        ("Beta", "Lakeland", "Baytown", "Birch", 3, 17_500, 1.11, "Low"),
        ("Gamma", "Bayside", "Baytown", "Alder", 4, 25_000, 0.93, "Low"),
        ("Gamma", "Hillcrest", "Baytown", "Alder", 4, 25_000, 0.93, "Low"),
        ("Gamma Annex", "Bayside", "Old Baytown", "Alder", 6, 50_000, 0.47, "Low"),
        ("Gamma Annex", "Hillcrest", "Old Baytown", "Alder", 6, 50_000, 0.47, "Low"),
        ("Alpha", "Bayside", "Baytown", "Alder", 5, 35_000, 0.29, "Medium"),
    ]


def test_overall_value_includes_duplicates_and_excluded_hotels(worked_example):
    assert_same_rows(worked_example.overall, [(7, 6.20 / 7)])


def test_find_duplicate_keys_returns_every_row_with_duplicate_key(worked_example):
    expected = [(name, "AL", "15550000003", 4) for name in ("Gamma", "Gamma Annex")] * 2
    assert_same_rows(values.duplicate_keys(worked_example.matched), expected)


def test_selects_listing_with_highest_date_coverage_per_hotel(worked_example):
    expected = [("H1", "Bayside", 10, 100.0), ("H2", "Lakeland", 2, 195.0)]
    expected += [("H3", "Bayside", 2, 233.33), ("H4", "Bayside", 2, 233.33)]
    assert_same_rows(
        worked_example.hotels.select(
            "hotel_id", "search_city", "num_dates", "avg_min_rate"
        ),
        expected,
    )


def test_custom_rules_override_defaults(worked_example):
    report_df = Valuation(
        worked_example.tables, rules=Rules(usd_rates={"CAD": 0.7}, sigma_width=4)
    ).report
    assert_same_rows(
        report_df.where("hotel < 'G'").select("hotel", "value"),
        [("Alpha", 0.52), ("Beta", 1.0)],
    )


def test_night_is_dropped_only_when_flagged_by_both_outlier_methods(spark):
    cases = {
        "single night": ([100.0], 0, 0),
        "constant": ([100.1] * 12, 0, 0),
        "whisker from the mean": ([100.0, 110.0, 120.0, 130.0, 158.0], 1, 0),
        "too few nights": ([100.0] * 9 + [1_000.0], 1, 0),
        "smallest drop": ([100.0] * 10 + [1_000.0], 1, 1),
        "deviation only": ([90.0] * 7 + [100.0] * 11 + [110.0] * 6 + [130.0], 0, 1),
        "low price": ([100.0] * 30 + [1.0], 0, 0),
        "no price": ([100.0] * 12 + [None], 0, 0),
    }
    flagged_df = outliers.flag_outliers(
        create_nights_df(spark, {name: prices for name, (prices, *_) in cases.items()})
    )
    last_night_flags = F.max_by(
        F.struct("is_outlier_m1", "is_outlier_m2", "kept"), "check_in_date"
    ).alias("last")
    assert_same_rows(
        flagged_df.groupBy("formatted_phone")
        .agg(last_night_flags)
        .select("formatted_phone", "last.*"),
        [
            (name, iqr_flag, sigma_flag, not (iqr_flag and sigma_flag))
            for name, (_, iqr_flag, sigma_flag) in cases.items()
        ],
    )


def test_constant_prices_have_exactly_zero_stddev(spark):
    stats = outliers.compute_rate_stats(
        create_nights_df(spark, {"constant": [0.78 * 123.45] * 23}).repartition(7)
    ).first()
    assert (stats.std, stats.mean_price, stats.w_max) == (
        0.0,
        0.78 * 123.45,
        0.78 * 123.45,
    )


def test_average_rate_rounds_half_to_even(spark):
    prices_by_hotel = {
        "down": ["100.00", "100.01"],
        "up": ["100.01", "100.02"],
        "negative": ["-100.01", "-100.02"],
        "just above": ["100.0050", "100.0050", "100.0051"],
        "many": ["0.1", "0.2", "0.3", "0.06"] * 50,
        "placeholder": ["99999999999.99", "0.02"],
    }
    nights_df = create_nights_df(
        spark,
        {name: [*map(float, prices), None] for name, prices in prices_by_hotel.items()}
        | {"none": [None]},
    )
    actual_df = averages.average_rate(
        averages.date_coverage(nights_df.repartition(5))
    ).select("formatted_phone", "avg_min_rate")
    means = {
        name: sum(map(Decimal, prices)) / len(prices)
        for name, prices in prices_by_hotel.items()
    }
    expected = {
        name: float(mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for name, mean in means.items()
    }
    assert dict(to_tuples(actual_df)) == expected | {"none": None}


def test_average_rate_does_not_overflow_on_extreme_placeholder_price(spark):
    actual_df = averages.average_rate(
        averages.date_coverage(create_nights_df(spark, {"huge": [1e300, 100.0]}))
    )
    assert_same_rows(actual_df.select("avg_min_rate"), [(5e299,)])


def test_exclude_names_accepts_list(spark):
    names_df = create_df(spark, "name string", [("Omega",), ("omega",), (None,)])
    assert_same_rows(values.exclude_names(names_df, ["Omega"]), [("omega",), (None,)])
    assert_same_rows(values.exclude_names(names_df, []), names_df)


def test_report_is_invariant_to_duplicates_and_row_order(messy):
    shuffled_df = messy.room_rates.union(messy.room_rates).repartition(11)
    assert_same_rows(
        Valuation(messy, rates=shuffled_df).report, Valuation(messy).report
    )


def test_listing_averages_match_sql_when_skewed_phone_key_exceeds_task_limit(
    spark, tmp_path
):
    tables = write_warehouse(spark, tmp_path)
    column_overrides = {
        "city": F.expr("'Town ' || id DIV 25"),
        "check_in_date": F.expr("date_add(DATE '2021-05-01', int(id % 25))"),
        "phone_number": F.expr("IF(id < 500, '555-000-0001', '555-000-0000')"),
        "total": F.expr(
            "round(50 + pow(pmod(xxhash64(id), 100000) / 100000, 9) * 900, 2)"
        ),
    }
    rates_df = spark.range(MAX_VALUES_PER_TASK + 5_000).withColumns(
        {name: F.lit(value) for name, value in make_rate().items()} | column_overrides
    )
    rates_df.drop("id").toPandas().to_parquet(
        tables.path("room_rates"), coerce_timestamps="us"
    )

    valuation = Valuation(tables)
    assert (
        valuation.nights.groupBy(*HOTEL_KEY).count().agg(F.max("count")).first()[0]
        > MAX_VALUES_PER_TASK
    )
    assert_matches_sql(
        valuation.listings,
        tmp_path,
        f"SELECT * EXCLUDE (confidence) FROM ({LISTING_AVERAGES})",
    )
