"""Generate small, seeded tables with frequent data quality issues. All values and defects are synthetic."""

import json
import math
import random
from itertools import groupby

from tests.rows import (
    make_date,
    make_offer_entry,
    make_hotel,
    make_kml_file,
    make_timestamp,
    placemark,
    make_rate,
    make_response,
)

CITIES = ["BAYTOWN", "cardiff-by-the-sea", " ST.ÉLOI  at US ", "O'FALLON WEST"]
NAMES = [
    "Harbour House",
    'Quay & <Park> "Inn"',
    "Hôtel Étoile",
    "Back\\slash, Lodge",
    "湖畔館 Suites",
    "Omega",
]
DIRTY_RATE_VALUES = {
    "search_code": ["ZZZ", "BA2", "HIL"],
    "name": [None, ""],
    "chain_code": [None, "", "NA"],
    "lon": [None, 0.0, 500.0],
    "street": [None, "", " ", "7\tOld Way"],
    "zip_code": [None, "", "k1a 0b1"],
    "city": [None, "", "-", "Baytown Heights"],
    "country": [None, "MX", "us", "CA"],
    "phone_number": [None, "", "ask the desk", "555-000-0099 x12"],
    "check_in_date": [None, make_date(400)],
    "rate_type": [None, "", "Flexible Rate\r", "FLEXIBLE-RATE", "Saver"],
    "room": [None, "", "two\nlines"],
    "beds": [None, 2],
    "currency": [None, "CAD", "cad", "EUR"],
    "base": [None, 0.0, 5_000.0],
    "total": [None, math.nan, math.inf, 0.0, -5.0, 99_999_999.99],
}
DIRTY_HOTEL_VALUES = {
    "name": [None, ""],
    "brand": [None, "alder", "Nap", "Alder Grand"],
    "hotel_id": [None, "", "H1"],
    "lat": [None, math.nan, 91.0],
    "category": [None, "pending", " 4.9 ", "9", "10", "3e9"],
    "country": [None, "usa", "Canada"],
    "phone_number": [None, "", "ask the desk"],
    "description": [None, ' two\nlines, "quoted" '],
}


def _inject_dirty_values(
    row: dict, dirty_values: dict[str, list], probability: float, rng: random.Random
) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in dirty_values.items()
        if rng.random() < probability
    }


def _generate_hotels(rng: random.Random) -> list[dict]:
    """Generate 40 hotels, a third of which share the same phone number."""
    return [
        make_hotel(
            name=(
                NAMES[index]
                if index < len(NAMES)
                else f"{rng.choice(NAMES)} Number {index}"
            ),
            brand="Alder" if index % 3 < 2 else "Birch",
            hotel_id=f"H{index}",
            lon=-71 - rng.randrange(8) * 0.031,
            lat=42 + rng.randrange(4) ** 2 * 0.017,
            category=f"{rng.randint(1, 8)}.0",
            address=f"{index % 37} Pier Road",
            city=CITIES[index % 4].title(),
            postal_code=f"021{index % 37 % 5}0",
            phone_number=f"+1 555-000-{index if index % 3 else 0:04}",
        )
        for index in range(40)
    ]


def _rates(hotels: list[dict], rng: random.Random, days_apart: int = 9) -> list[dict]:
    rows = []
    for index, hotel in enumerate(hotels):
        template_row = make_rate(
            search_code=["BAY", "HIL", "LAK", "BAY", "BA2"][index % 5],
            name=hotel["name"].upper() + rng.choice(["", "", "S"]),
            chain_code="AL" if hotel["brand"] == "Alder" else "BI",
            lon=hotel["lon"],
            lat=hotel["lat"],
            street=hotel["address"].replace("Road", "RD"),
            zip_code=hotel["postal_code"] + rng.choice(["", "-1234"]),
            city=CITIES[index % 4],
            phone_number=(
                hotel["phone_number"][3:] if index % 7 else f"(555) 111-{index:04}"
            ),
        )
        typical_price = rng.uniform(80, 400)
        for date_index in rng.sample(range(27), rng.choice([1, 7, 12, 22, 27])):
            price = (
                typical_price
                if index == 1
                else typical_price
                * rng.uniform(0.9, 1.1)
                * rng.choice([1] * 25 + [3, 30])
            )
            for fetch_day in rng.sample(
                [0, 1, 12, 26 if index % 2 else 13], rng.choice([1, 1, 3])
            ):
                fetched_at = make_timestamp(date_index * 7, fetch_day)
                for rate_type, multiplier in [
                    ("Flexible Rate", rng.choice([1, 1, 0.9])),
                    ("Saver", rng.choice([0.8, 1])),
                ]:
                    total = round(price * multiplier, 2)
                    row = template_row | {
                        "check_in_date": make_date(date_index * days_apart),
                        "rate_type": rate_type,
                    }
                    row |= {
                        "fetched_at": fetched_at,
                        "base": round(total * 0.9, 2),
                        "total": total,
                    }
                    row["stored_at"] = make_timestamp(
                        date_index * 7 + 1, fetch_day + rng.choice([0] * 9 + [12])
                    )
                    rows += [
                        _inject_dirty_values(row, DIRTY_RATE_VALUES, 0.006, rng)
                    ] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_responses(rates: list[dict], rng: random.Random) -> list[dict]:
    def get_request_key(row: dict) -> tuple:
        return (
            row["search_code"],
            row["check_in_date"] or make_date(0),
            row["fetched_at"],
        )

    rows = []
    for (search_code, check_in, fetched_at), request_rates in groupby(
        sorted(rates, key=get_request_key), get_request_key
    ):
        success_body = {
            "data": [
                make_offer_entry(*offers)
                for _, offers in groupby(request_rates, lambda row: row["street"])
            ]
        }
        error_body = {
            "errors": [
                {"status": rng.choice([429, "500"]), "title": "Busy"},
                {"status": 400},
            ]
        }
        failure_bodies = [
            None,
            "",
            "<html>",
            json.dumps(success_body)[:-1],
            error_body,
            error_body | success_body,
            {"errors": []},
            {"data": 1},
        ]
        bodies = rng.sample(failure_bodies, rng.choice([0, 0, 1, 2])) + rng.choice(
            [[success_body]] * 5 + [[{"data": []}], []]
        )
        for body in bodies:
            response = make_response(
                len(rows),
                body,
                search_code=search_code,
                check_in=check_in,
                fetched_at=fetched_at,
            )
            rows += [response] * rng.choice([1, 1, 1, 2])
            fetched_at += make_timestamp(rng.choice([0, 5, 60, 61])) - make_timestamp()
    return rows


def _generate_exports(hotels: list[dict], rng: random.Random) -> list[dict]:
    files = []
    for file_id, export_day in enumerate([0, 0, 5, 20, 12, 5]):
        sampled_hotels = [
            hotel | {"category": rng.choice([hotel["category"]] * 3 + ["2"])}
            for hotel in rng.sample(hotels, 18)
        ]
        placemarks = [
            placemark(
                _inject_dirty_values(hotel, DIRTY_HOTEL_VALUES, 0.05, rng),
                rng.choice([21] * 12 + [0, 20, 22]),
            )
            for hotel in [
                *sampled_hotels,
                sampled_hotels[0],
                make_hotel(hotel_id="NEW"),
            ]
        ]
        files.append(
            make_kml_file(
                file_id, *placemarks, exported_at=make_timestamp(70, export_day)
            )
        )
    return [
        *files,
        make_kml_file(6),
        files[0] | {"file_id": 7, "kml": files[0]["kml"][:-30]},
    ]


def _generate_notices(rng: random.Random) -> list[dict]:
    dirty_values = {
        "hotel_id": [None, "", "h1"],
        "first_date": [None, make_date(99)],
        "last_date": [make_date(999)],
        "tier": [None, "Peak"],
    }
    notices = []
    for notice_id in range(200):
        start_day = rng.randrange(-5, 30)
        notice = {
            "notice_id": notice_id,
            "hotel_id": f"H{rng.choice([2, rng.randrange(45)])}",
            "first_date": make_date(start_day),
            "last_date": make_date(start_day + rng.randrange(9)),
            "tier": rng.choice(["off_peak", "standard", "peak"]),
            "published_at": make_timestamp(rng.randrange(5)),
        }
        notices += [_inject_dirty_values(notice, dirty_values, 0.03, rng)] * rng.choice(
            [1, 1, 2]
        )
    return notices


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    hotels = _generate_hotels(rng)
    return {
        "room_rates": _rates(hotels, rng),
        "offer_responses": _generate_responses(_rates(hotels, rng), rng),
        "hotel_catalog": [
            _inject_dirty_values(hotel, DIRTY_HOTEL_VALUES, 0.05, rng)
            for hotel in hotels + rng.sample(hotels, 10)
        ],
        "catalog_files": _generate_exports(hotels[:-2], rng),
        "daily_rates": _rates(hotels, rng, days_apart=1),
        "award_calendar": _generate_notices(rng),
    }
