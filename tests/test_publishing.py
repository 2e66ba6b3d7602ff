"""Tests for published outputs, read without the library as a downstream consumer would read them."""

import csv
from pathlib import Path

import pytest

from stayvalue import Rules, Warehouse
from stayvalue.jobs.editions import publish_from_raw
from stayvalue.jobs.report import run_from_raw
from stayvalue.schemas import CATALOG_FILES, RESPONSES
from stayvalue.sources import folders
from tests.compare import read_text_output
from tests.faults import crash_while_writing
from tests.rows import (
    make_offer_entry,
    create_df,
    make_hotel,
    make_kml_file,
    placemark,
    make_rate,
    make_response,
)


@pytest.fixture
def inputs(spark, empty):
    """Return a factory for one Boston hotel's raw inputs, supplying only the brand lookup table."""

    def build_inputs(name, total, rate_country="US", hotel_country="USA"):
        response = make_response(
            1,
            {"data": [make_offer_entry(make_rate(total=total, country=rate_country))]},
            search_code="BOS",
        )
        kml_file = make_kml_file(
            1, placemark(make_hotel(name=name, country=hotel_country))
        )
        tables = Warehouse(spark, brand_chains=empty.brand_chains)
        return (
            tables,
            create_df(spark, RESPONSES, [response]),
            create_df(spark, CATALOG_FILES, [kml_file]),
        )

    return build_inputs


def read_csv_column(folder, column):
    files = Path(folder).rglob("*.csv")
    return [
        row[column]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def assert_published(output, html_dir, name, total, value):
    assert read_csv_column(f"{output}/rates", "total") == [total]
    assert read_csv_column(f"{output}/properties", "name") == [name]
    cells = [
        name,
        "Boston, Massachusetts",
        "Baytown",
        "Alder",
        "5",
        "35000",
        value,
        "Low",
    ]
    rows = [
        line
        for line in read_text_output(f"{output}/{html_dir}").splitlines()
        if "<td>" in line
    ]
    assert rows == [f"<tr><td>{'</td><td>'.join(cells)}</td></tr>"]


def test_publish_replaces_previous_edition_atomically(inputs, output):
    publish_from_raw(*inputs("First", 350.0), output)
    Path(output, "rates", "part-mine.txt").write_text("keep me")
    with crash_while_writing("report"):
        publish_from_raw(*inputs("Lost", 1.0), output)
    assert_published(output, "report", "First", "350.0", "1.00")

    publish_from_raw(*inputs("Second", 700.0), output)
    assert_published(output, "report", "Second", "700.0", "2.00")
    assert read_csv_column(f"{output}/properties", "off_peak_points") == ["27000"]
    assert Path(output, "rates", "part-mine.txt").read_text() == "keep me"
    assert "First" not in read_csv_column(f"{output}/_editions/properties", "name")


def test_previous_run_files_are_archived_not_deleted(inputs, output, monkeypatch):
    run_from_raw(*inputs("First", 350.0), output, "april")
    monkeypatch.setattr(folders, "_MADE_HERE", set())
    run_from_raw(*inputs("Second", 700.0), output, "may")
    assert_published(output, "html", "Second", "700.0", "2.00")
    assert read_csv_column(f"{output}/_editions/properties/_superseded", "name") == [
        "First"
    ]


def test_run_from_raw_applies_rules_to_every_stage(inputs, output):
    rules = Rules(
        rate_countries=["MX"], property_countries=["Mexico"], usd_rates={"USD": 2}
    )
    run_from_raw(*inputs("Playa", 350.0, "MX", "Mexico"), output, "april", rules)
    assert_published(output, "html", "Playa", "350.0", "2.00")
