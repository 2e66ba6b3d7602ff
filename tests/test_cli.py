"""End-to-end CLI tests, from raw input files to the published HTML report."""

import json
from pathlib import Path

import pytest

from stayvalue.cli import main
from tests.compare import read_text_output
from tests.rows import (
    make_date,
    make_offer_entry,
    make_hotel,
    make_kml_file,
    placemark,
    make_rate,
    make_response,
    write_warehouse,
)

RATES = [
    make_rate(check_in_date=make_date(n), currency="CAD", total=700.0)
    for n in (0, 1, 200)
]
# Maps each command to its extra arguments and an output table it must write.
COMMAND_EXAMPLES = {
    "plan": (
        ["--draws", "2", "--start", "2022-01-01", "--end", "2022-01-31"],
        "requests",
    ),
    "resume": ([], "open_requests"),
    "all": (["--run-id", "april"], "html"),
    "calendar": ([], "tier_periods"),
    "spend": (["--balance", "50000", "--nights", "3"], "payments"),
    "validate-rates": ([], "passed_rates"),
    "validate-catalog": ([], "rejects"),
    "merge-rates": (["--load-id", "april"], "stored_rates"),
    "upsert-catalog": ([], "catalog"),
    "upsert-prices": ([], "current_prices"),
    "refresh-report": (["--load-id", "april"], "live_report"),
    "track-coverage": (["--load-id", "april"], "coverage_sketches"),
    "forecast": (["--cutoff", "2021-06-01"], "price_model"),
    "stream-rates": (["--files-per-batch", "1"], "collected_rates"),
    "stream-failures": ([], "failure_windows"),
    "stream-retries": ([], "recoveries"),
    "stream-alerts": ([], "alerts"),
    "stream-cheapest": ([], "cheapest_nights"),
    "stream-drops": ([], "price_drops"),
    "query": (
        ["hotel_price_segments", "--format", "csv"],
        "hotel_price_segments_tables/segment_centres",
    ),
}
COMMANDS_TESTED_TOGETHER = {
    "rates",
    "properties",
    "report",
    "edition",
    "append-rates",
    "retire-rates",
}


@pytest.fixture
def run(spark, tmp_path, output):
    warehouse = write_warehouse(
        spark,
        tmp_path / "tables",
        room_rates=RATES,
        offer_responses=[make_response(1, {"data": [make_offer_entry(*RATES)]})],
        hotel_catalog=[make_hotel()],
        catalog_files=[make_kml_file(1, placemark(make_hotel()))],
    )
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.folder, "--output", output], spark
    )


def test_chained_jobs_build_html_report_from_json_and_kml(spark, tmp_path, output, run):
    offer_entry = make_offer_entry(make_rate(currency="EUR", total=350.0))
    (tmp_path / "answers.json").write_text(
        json.dumps(
            {"search_code": "LAK", "check_in": "2021-05-01", "data": [offer_entry]}
        )
    )
    (tmp_path / "hotels.kml").write_text(
        make_kml_file(0, placemark(make_hotel(name="Quay & Park")))["kml"]
    )

    run("rates", "--responses", tmp_path / "answers.json")
    run("properties", "--kml", tmp_path / "hotels.kml")
    run(
        "report",
        "--rates",
        f"{output}/rates",
        "--properties",
        f"{output}/properties",
        "--usd-rate",
        "EUR=1.2",
    )

    expected_cells = [
        "Quay &amp; Park",
        "Lakeland",
        "Baytown",
        "Alder",
        "5",
        "35000",
        "1.20",
        "Low",
    ]
    assert f"<tr><td>{'</td><td>'.join(expected_cells)}</td></tr>" in read_text_output(
        f"{output}/html"
    )


def test_edition_command_requires_only_responses_kml_and_brands(
    spark, tmp_path, output
):
    input_files = {
        "responses": json.dumps(
            {
                "search_code": "SJC",
                "check_in": "2021-05-01",
                "data": [make_offer_entry(make_rate())],
            }
        ),
        "kml": make_kml_file(0, placemark(make_hotel()))["kml"],
        "brands": "brand,chain_code,searched\nAlder,AL,true\n",
    }
    for name, content in input_files.items():
        (tmp_path / name).write_text(content)
    main(
        [
            "edition",
            "--output",
            output,
            *(f"--{name}={tmp_path / name}" for name in input_files),
        ],
        spark,
    )
    assert (
        "<td>Alpha</td><td>San Francisco Bay Area, California</td>"
        in read_text_output(f"{output}/report")
    )


def test_retire_rates_archives_appended_rates_before_cutoff(spark, output, run):
    run("append-rates", "--load-id", "april")
    run("retire-rates", "--before", make_date(1))
    summary_df = spark.read.parquet(f"{output}/retirement").select(
        "check_in_date", "rows_after", "archived_mean"
    )
    assert sorted(summary_df.collect()) == [
        (make_date(0), 0, 546.0),
        (make_date(1), 1, None),
        (make_date(200), 1, None),
    ]
