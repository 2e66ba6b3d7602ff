"""Test the award calendar and multi-night stays against hand-computed and brute-force results."""

import random
from datetime import date
from itertools import product

import pytest

from stayvalue.analysis import stays
from stayvalue.jobs.stays import load_daily_award_nights, resolve_tier_calendar
from stayvalue.schemas import AWARD_CALENDAR
from tests.compare import assert_same_rows
from tests.rows import (
    make_date,
    create_df,
    make_hotel,
    make_timestamp,
    make_rate,
    write_warehouse,
)

NIGHTS_SCHEMA = "hotel_id string, check_in_date date, price double, points int"


def test_tier_calendar_uses_latest_valid_notice_per_day(spark, output):
    notices = [
        (1, "H1", make_date(0), make_date(9), "peak", make_timestamp(0)),
        (3, "H1", make_date(3), make_date(4), "off_peak", make_timestamp(5)),
        (2, "H1", make_date(4), make_date(5), "standard", make_timestamp(5)),
        (9, "H1", make_date(8), make_date(11), "peak", make_timestamp(-5)),
        (4, "H1", make_date(13), date.max, "peak", make_timestamp(0)),
        (5, "H1", make_date(0), make_date(9), "Peak", make_timestamp(9)),
        (6, "H1", make_date(9), make_date(0), "standard", make_timestamp(9)),
        (7, "", make_date(0), None, "standard", make_timestamp(9)),
    ]
    assert_same_rows(
        resolve_tier_calendar(
            create_df(spark, AWARD_CALENDAR, notices + notices[:2]), output
        ).drop("hotel_id"),
        [
            (make_date(0), make_date(2), "peak", 3),
            (make_date(3), make_date(4), "off_peak", 2),
            (make_date(5), make_date(5), "standard", 1),
            (make_date(6), make_date(11), "peak", 6),
            (make_date(13), date.max, "peak", (date.max - make_date(12)).days),
        ],
    )
    invalid_df = spark.read.parquet(f"{output}/invalid_notices").select(
        "notice_id", "reason"
    )
    assert_same_rows(
        invalid_df, [(5, "unknown_tier"), (6, "bad_dates"), (7, "no_hotel_id")]
    )


def test_stay_values_use_nightly_tiers_and_require_consecutive_priced_nights(
    spark, tmp_path
):
    totals_by_day = {0: 350, 1: 400, 2: 750, 3: None, 4: 100, 6: 100}
    tables = write_warehouse(
        spark,
        tmp_path,
        daily_rates=[
            make_rate(check_in_date=make_date(day), total=total)
            for day, total in totals_by_day.items()
        ],
        hotel_catalog=[make_hotel()],
        award_calendar=[
            (1, "H1", make_date(1), make_date(1), "peak", make_timestamp())
        ],
    )
    assert_same_rows(
        stays.compute_stay_values(load_daily_award_nights(tables)).drop("hotel_id"),
        [
            (make_date(0), 2, 750.0, 75_000, 1.0),
            (make_date(1), 2, 1150.0, 75_000, 115 / 75),
            (make_date(0), 3, 1500.0, 110_000, 15 / 11),
        ],
    )


@pytest.mark.parametrize("balance", [0, 100, 10_000])
def test_cheapest_payment_plans_match_brute_force(spark, balance):
    rng = random.Random(2)
    nights = [
        (float(rng.randint(-5, 300)), rng.choice([20, 30, 50])) for _ in range(40)
    ]
    nights_df = create_df(
        spark,
        NIGHTS_SCHEMA,
        [("H1", make_date(day), *night) for day, night in enumerate(nights)],
    )

    def compute_cost(start, payment):
        night_payments = list(zip(nights[start : start + 7], payment, strict=True))
        return sum(
            price for (price, _), method in night_payments if method == "C"
        ), sum(points for (_, points), method in night_payments if method == "P")

    plans = sorted(stays.find_cheapest_payment_plans(nights_df, balance).collect())
    assert [row.check_in_date for row in plans] == [
        make_date(start) for start in range(34)
    ]
    for start, row in enumerate(plans):
        costs = [compute_cost(start, payment) for payment in product("CP", repeat=7)]
        assert (
            (row.cash_due, row.points_spent)
            == compute_cost(start, row.payment)
            == min(c for c in costs if c[1] <= balance)
        )
