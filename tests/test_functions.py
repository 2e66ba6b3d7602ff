"""Tests for column expressions, using explicit cases and plain Python reference implementations."""

import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayvalue.functions import geo, money, outliers, parsing, text
from tests.rows import create_df


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


TEXT_CASES = {
    text.street_number: {
        "12 Pier Rd": "12",
        " One Main": "One",
        "45\tOld Way": "45",
        " ": None,
        None: None,
    },
    text.rate_label: {
        "Flexible Rate, king": "Flexible Rate",
        "Flexible Rate\nking, view": "Flexible Rate",
        "Flexible Rate\r\nking": "Flexible Rate\r",
        " Saver ": " Saver ",
        ", king": None,
    },
    text.format_city: {
        "cardiff-by-the-sea": "Cardiff by The Sea",
        "CARDIFF-BY-THE-SEA": "Cardiff By The Sea",
        "O'FALLON": "O'fallon",
        "MONTRÉAL NORD": "Montréal Nord",
        " JW  point at US 1 ": "JW Point at US 1",
        "jw us": "Jw Us",
        "PORT\n": "Port",
        " - ": "",
        "": None,
        None: None,
    },
    text.normalize_phone: {
        "(555) 000-0001": "15550000001",
        "+1 555-000-0001 x12": "15550000001",
        "555-000-0001 x23": "55500000012",
        "000-0001": "10000001",
        "ask desk ٣": "1",
        "": None,
        None: None,
    },
    text.postal_key: {
        "02110-1234": "02110",
        "k1a 0b1": "K1A0B1",
        "-1234": None,
        None: None,
    },
    parsing.parse_number: {"1.5": 1.5, " -2e2 ": -200.0, ".5": 0.5}
    | dict.fromkeys(["5d", "0x1p3", "NaN", "Infinity", "1e999", "1,5", "", None]),
    parsing.parse_count: {"2": 2, "2.0": 2}
    | dict.fromkeys(["2.5", "two", "2f", "1e12", "NaN"]),
    parsing.parse_category: {
        "5": 5,
        "5.0": 5,
        " 5.9 ": 5,
        "-0.9": 0,
        "2147483647.5": 2_147_483_647,
    }
    | dict.fromkeys(["pending", "2147483648", "NaN", None]),
    parsing.parse_date: {"2020-02-29": date(2020, 2, 29)}
    | dict.fromkeys(
        [
            "2021-02-29",
            "2021-5-1",
            "2021-05",
            "2021-05-01T10",
            "2021-05-01\n",
            "0000-01-01",
        ]
    ),
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_cases(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(zip(cases, evaluate_expression(spark, function("x"), cases), strict=True))
        == cases
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aZéÉß1.' -\t ", "by", "JW", "at", "US", "port"]),
            min_size=1,
        ),
        min_size=30,
    )
)
def test_format_city_capitalizes_each_word(spark, token_lists):
    names = ["".join(tokens) for tokens in token_lists]
    word_lists = [re.findall(r"[^\s-]+", name) for name in names]
    expected = [
        " ".join(
            w if w in text.VERBATIM_WORDS else w[0].title() + w[1:].lower()
            for w in words
        )
        for words in word_lists
    ]
    assert evaluate_expression(spark, text.format_city("x"), names) == expected


def test_long_strings_are_not_truncated(spark):
    assert evaluate_expression(spark, text.format_city("x"), ["PORT " * 20_000]) == [
        ("Port " * 20_000).strip()
    ]
    assert evaluate_expression(
        spark, text.normalize_phone("x"), ["x" * 100_000 + "5550000001"]
    ) == ["15550000001"]


def test_escape_html_preserves_quotes(spark):
    assert evaluate_expression(
        spark, text.escape_html(F.col("x")), ['<a> &amp; "é"']
    ) == ['&lt;a&gt; &amp;amp; "é"']


def test_non_finite_numbers_become_null(spark):
    assert evaluate_expression(
        spark, parsing.finite("x"), [1.0, math.nan, math.inf, -math.inf], "double"
    ) == [1.0, *[None] * 3]


def test_only_listed_currencies_are_converted(spark):
    currencies = ["CAD", "cad", "EUR", None]
    assert evaluate_expression(spark, money.to_usd(F.lit(100.0), "x"), currencies) == [
        78,
        100,
        100,
        100,
    ]
    assert evaluate_expression(
        spark, money.to_usd(F.lit(100.0), "x", {"EUR": 1.25}), currencies
    ) == [100, 100, 125, 100]


def test_cents_are_rounded_half_to_even_after_scaling(spark):
    assert evaluate_expression(
        spark, money.round_cents("x"), [0.125, 0.545, 0.575, 1.015], "double"
    ) == [0.12, 0.55, 0.57, 1.01]


def test_cents_per_point_is_null_for_zero_or_null_points(spark):
    assert evaluate_expression(
        spark, money.cents_per_point(F.lit(233.33), "x"), [25_000, 0, None], "int"
    ) == [0.93, None, None]


def test_confidence_bands(spark):
    date_counts = [7, 8, 19, 20, 25, 26]
    assert evaluate_expression(
        spark, money.confidence_band("x"), date_counts, "int"
    ) == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "Low",
    ]
    assert evaluate_expression(
        spark, money.confidence_band("x", cap=None), [26], "int"
    ) == ["High"]


def test_outlier_thresholds_are_exclusive_and_ignore_float_error_and_nulls(spark):
    prices = [130.0, 130.0000001, 130.01, None]
    assert evaluate_expression(
        spark, outliers.iqr_outlier("x", F.lit(130.0)), prices, "double"
    ) == [0, 0, 1, 0]
    assert evaluate_expression(
        spark, outliers.sigma_outlier("x", F.lit(100.0), F.lit(10.0)), prices, "double"
    ) == [0, 0, 1, 0]
    assert evaluate_expression(
        spark, outliers.sigma_outlier(F.lit(999.0), F.lit(1.0), "x"), [None], "double"
    ) == [0]


def test_distance_km_handles_antimeridian(spark):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    distances = evaluate_expression(
        spark,
        geo.distance_km(F.lit(179.5), F.lit(0.0), "x", F.lit(0.0)),
        [-179.5, -0.5, None],
        "double",
    )
    assert distances == [
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        None,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    before_utc_midnight = datetime(2021, 3, 1, 23, 59, tzinfo=UTC)
    assert evaluate_expression(
        auckland_session, parsing.utc_date("x"), [before_utc_midnight], "timestamp"
    ) == [date(2021, 3, 1)]
