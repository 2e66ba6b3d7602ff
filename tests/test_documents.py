"""Tests for parsing JSON responses and KML exports. All malformed documents are synthetic."""

import json

import pytest

from stayvalue.operators import offers
from stayvalue.operators.properties import parse_placemarks
from stayvalue.schemas import CATALOG, CATALOG_FILES, RATES, RESPONSES
from stayvalue.sources.kml import scan_kml_files, scan_placemarks
from stayvalue.sources.responses import decode_responses, scan_responses
from tests.compare import assert_same_rows, to_tuples
from tests.rows import (
    make_date,
    make_offer_entry,
    create_df,
    make_hotel,
    make_kml_file,
    placemark,
    make_rate,
    make_response,
)

ADDRESS_COLUMNS = ["street_num", "street", "zip_code", "city", "country", "state"]


def create_responses_df(spark, *bodies):
    return create_df(
        spark,
        RESPONSES,
        [make_response(response_id, body) for response_id, body in enumerate(bodies)],
    )


def flatten_entries(spark, *entries):
    return offers.flatten_offers(create_responses_df(spark, {"data": list(entries)}))


def test_offer_json_round_trip(spark):
    rows = [
        make_rate(name='[New] "Quay" \\ 湖'),
        make_rate(name='[New] "Quay" \\ 湖', total=80.5, room=None, beds=None),
    ]
    body = {"meta": {"took": 3}, "errors": None, "data": [make_offer_entry(*rows)]}
    result_df = offers.flatten_offers(
        create_responses_df(spark, body, json.dumps(body, indent=2)), carry=[]
    )
    assert_same_rows(
        result_df, [[row[name] for name in RATES.names] for row in rows] * 2
    )


@pytest.mark.parametrize("misshapen", [[], [5]])
def test_json_like_strings_are_preserved(spark, misshapen):
    texts = ["[1926]", "{}", 'say "[hi]"', "\ufdd0[", "\0nul"]
    result_df = flatten_entries(
        spark,
        *misshapen,
        *(
            make_offer_entry(make_rate(name=text, street=text, city=text, room=text))
            for text in texts
        ),
    )
    assert_same_rows(
        result_df.select("name", "street", "city", "room"),
        [(text,) * 4 for text in texts],
    )


def test_response_errors_are_classified_by_kind(spark):
    valid_body = {"data": [make_offer_entry(make_rate())]}
    api_errors = {
        json.dumps(
            {"errors": [{"status": 429, "title": "Slow down"}, {"status": 500}]}
            | valid_body
        ): ("429", "Slow down"),
        '{"errors": [{"status": "503", "title": null}]}': ("503", None),
        '{"errors": []}': (None, None),
        '{"errors": "down", "data": 1}': (None, None),
    }
    truncated = [json.dumps(valid_body)[:-1], '{"errors": [{"status": 429}], "data": [']
    not_single_object = [
        "",
        " ",
        "<html>",
        "null",
        "7",
        '[{"data": []}]',
        '{"data": []} x',
        '{"data": []}{}',
        "{'data': []}",
        json.dumps(valid_body) + ',"x":1',
        json.dumps(valid_body) + ',"_complete":true}',
        json.dumps(valid_body) + "]",
    ]
    malformed = [
        *truncated,
        *not_single_object,
        "{}",
        '{"data": {}}',
        '{"data": null}',
        '{"data": "[]"}',
    ]
    failed_bodies = [None, *api_errors, *malformed]
    responses_df = create_responses_df(
        spark, *failed_bodies, valid_body, {"data": []}, {"data": [1]}
    )

    expected_errors = [
        ("transport", None, "timed out", None),
        *(("api", *first_error, None) for first_error in api_errors.values()),
    ]
    expected_errors += [("malformed", None, None, body) for body in malformed]
    errors_df = offers.response_errors(responses_df.union(responses_df)).drop(
        "search_code", "check_in"
    )
    assert_same_rows(
        errors_df,
        [(response_id, *error) for response_id, error in enumerate(expected_errors)],
    )
    assert_same_rows(
        offers.flatten_offers(responses_df).select("response_id"),
        [(len(failed_bodies),)],
    )


def test_malformed_field_does_not_affect_other_fields_or_entries(spark):
    valid_entry = make_offer_entry(make_rate())
    malformed_hotel = {
        "name": {"en": "A"},
        "chainCode": "AL",
        "longitude": "east",
        "address": [1],
        "contact": "desk",
    }
    malformed_offer = {
        "checkInDate": "2021-02-30",
        "room": [],
        "price": {"currency": ["USD"], "base": True, "total": "7"},
    }
    result_df = flatten_entries(
        spark,
        5,
        None,
        {"hotel": malformed_hotel, "offers": [malformed_offer, "sold out"]},
        {"offers": {}},
        valid_entry,
    )
    assert_same_rows(
        result_df.select(
            "name",
            "chain_code",
            "lon",
            "city",
            "phone_number",
            "check_in_date",
            "currency",
            "base",
            "total",
        ),
        [
            (None, "AL", None, None, None, None, None, None, 7.0),
            (None, "AL", None, None, None, None, None, None, None),
            (
                "ALPHA",
                "AL",
                -71.05,
                "BAYTOWN",
                "555-000-0001",
                make_date(0),
                "USD",
                90.0,
                100.0,
            ),
        ],
    )


@pytest.mark.parametrize(
    ("address", "expected"),
    [
        (
            {"lines": ["One Way", "B"], "d": "021", "c": "X", "b": "US", "a": None},
            ["One", "One Way", "021", "X", "US", None],
        ),
        (
            {"lines": [], "city": "X", "zip": 2110, "country": "US", "state": ""},
            [None, None, "X", "2110", "US", None],
        ),
        ({"lines": ["1 Way"], "city": "X", "country": "US", "state": "MA"}, [None] * 6),
        (
            {
                "zip": "021",
                "lines": ["1 Way"],
                "city": "X",
                "country": "US",
                "state": "MA",
            },
            [None] * 6,
        ),
        ({"lines": ["1 Way"], **dict.fromkeys("abcde", "US")}, [None] * 6),
    ],
)
def test_addresses_are_read_by_position(spark, address, expected):
    assert_same_rows(
        flatten_entries(spark, {"hotel": {"address": address}, "offers": [{}]}).select(
            *ADDRESS_COLUMNS
        ),
        [expected],
    )


def test_addresses_can_be_read_by_name(spark):
    body = {
        "data": [
            {"hotel": {"address": {"city": "X", "lines": ["1 Way"], "country": "US"}}}
        ]
    }
    entries_df = decode_responses(create_responses_df(spark, body)).selectExpr(
        "inline(entries)"
    )
    result_df = offers.project_address(
        entries_df, keys=["zip", "city", "country", "state"]
    )
    assert_same_rows(
        result_df.select(*ADDRESS_COLUMNS), [("1", "1 Way", None, "X", "US", None)]
    )


def test_scan_responses_accepts_string_nested_and_inline_bodies(spark, tmp_path):
    request = {"search_code": "BAY", "check_in": "2021-05-01"}
    body = {"data": [make_offer_entry(make_rate())]}
    records = [
        request | {"response_id": 1, "body": json.dumps(body)},
        request | {"body": body},
        request | body,
    ]
    records += [
        request | {"errors": [{"status": 429}]},
        request | {"transport_error": "refused"},
    ]
    (tmp_path / "lines.json").write_text(
        "\n".join([*map(json.dumps, records), '{"search_code": "BA'])
    )
    (tmp_path / "pretty.json").write_text(json.dumps(records, indent=2))

    for file_name, multi_line, extra_errors in [
        ("lines.json", False, [("malformed",)]),
        ("pretty.json", True, []),
    ]:
        responses_df = scan_responses(spark, tmp_path / file_name, multi_line)
        assert_same_rows(
            offers.flatten_offers(responses_df).select("search_code", "zip_code"),
            [("BAY", "02110")] * 3,
        )
        assert_same_rows(
            offers.response_errors(responses_df).select("kind"),
            [("api",), ("transport",), *extra_errors],
        )


def test_hotel_kml_round_trip(spark):
    row = make_hotel(
        name=' Quay & <Park> "湖" ', rating=None, description="long\n" * 20_000
    )
    result_df = parse_placemarks(
        create_df(
            spark,
            CATALOG_FILES,
            [make_kml_file(4, placemark(row), placemark(row, values=3))],
        )
    )
    partial_row = {name: row[name] for name in ("name", "brand", "hotel_id", "lon")}
    expected = [
        (4, 1, 21, *map(row.get, CATALOG.names)),
        (4, 2, 3, *map(partial_row.get, CATALOG.names)),
    ]
    assert_same_rows(result_df.drop("exported_at"), expected)


def test_scan_placemarks_handles_xml_variants_and_malformed_documents(spark):
    namespaced_kml = """<?xml version="1.0" encoding="ISO-8859-1"?><k:kml xmlns:k="urn:maps"><k:Folder><k:name>No</k:name>
        <!-- <k:Placemark/> --><k:Folder><k:Placemark id="1"><k:Style><k:name>No</k:name></k:Style><k:ExtendedData>
        <k:Data><k:value>é&#233;<![CDATA[</k:Placemark>&amp;]]></k:value></k:Data><k:Data name="none"/>
        <k:Data><k:value/></k:Data><k:Data><k:value unit="m"> </k:value></k:Data><k:value>No</k:value>
        </k:ExtendedData></k:Placemark></k:Folder></k:Folder><Placemark><name>Bare</name></Placemark></k:kml>"""
    malformed = [namespaced_kml[:-3], namespaced_kml + "<more/>", ""]
    documents = [
        namespaced_kml,
        "<Placemark><name>Root</name></Placemark>",
        "<kml/>",
        *malformed,
    ]
    files_df = create_df(
        spark,
        CATALOG_FILES,
        [
            make_kml_file(file_id) | {"kml": text}
            for file_id, text in enumerate(documents)
        ],
    )
    assert_same_rows(
        scan_placemarks(files_df).drop("exported_at"),
        [
            (0, 1, None, ["éé</k:Placemark>&amp;", None, " "], None),
            (0, 2, "Bare", [], None),
            (1, 1, "Root", [], None),
            (2, 0, None, None, None),
            *(
                (file_id, 0, None, None, text)
                for file_id, text in enumerate(malformed, start=3)
            ),
        ],
    )


def test_kml_files_are_read_from_nested_folders(spark, tmp_path):
    (tmp_path / "weekly").mkdir()
    for path in ("full.kml", "weekly/first.kml"):
        (tmp_path / path).write_text(
            make_kml_file(0, placemark(make_hotel(name="Étoile")))["kml"],
            encoding="utf-8",
        )
    rows = to_tuples(
        parse_placemarks(scan_kml_files(spark, tmp_path)).select("file_id", "name")
    )
    assert list(dict(rows).values()) == ["Étoile"] * 2


def test_kml_file_is_decoded_with_declared_encoding(spark, tmp_path):
    names_by_encoding = {
        "ISO-8859-1": "Hôtel",
        "UTF-16": "Étoile",
        "Shift_JIS": "湖畔館",
    }
    for encoding, name in names_by_encoding.items():
        text = (
            f'<?xml version="1.0" encoding="{encoding}"?>'
            + make_kml_file(0, placemark(make_hotel(name=name)))["kml"]
        )
        (tmp_path / f"{encoding}.kml").write_text(text, encoding=encoding)
    (tmp_path / "undeclared.kml").write_text("<kml>é</kml>", encoding="ISO-8859-1")
    result_df = scan_placemarks(scan_kml_files(spark, tmp_path)).select(
        "name", "broken_kml"
    )
    assert_same_rows(
        result_df,
        [
            *((name, None) for name in names_by_encoding.values()),
            (None, "<kml>\ufffd</kml>"),
        ],
    )


@pytest.mark.parametrize("piece_size", [1, 7, 100])
def test_placemark_parsing_is_independent_of_chunk_boundaries(
    spark, tmp_path, monkeypatch, piece_size
):
    monkeypatch.setattr("stayvalue.sources.kml.PIECE_SIZE", piece_size)
    monkeypatch.setattr("stayvalue.sources.kml.PLACEMARKS_AT_ONCE", 3)
    text = """<k:kml xmlns:k="urn:maps"><Folder><Folder><Placemark><name>湖畔<!-- x -->館</name></Placemark></Folder>
        <k:Placemark><name>Outer</name><Placemark><name>Inner</name></Placemark><ExtendedData><Data>
        <value>a&amp;\nb</value></Data><Data><value><![CDATA[<湖>]]></value></Data></ExtendedData><Point/>
        </k:Placemark></Folder><NoPlacemark><Placemark/>
        <Placemark><name>Last</name></Placemark></NoPlacemark></k:kml>"""
    placemark_fields = [
        ("湖畔館", []),
        ("Outer", ["a&\nb", "<湖>"]),
        ("Inner", []),
        (None, []),
        ("Last", []),
    ]
    expected = [
        (position, *fields, None)
        for position, fields in enumerate(placemark_fields, start=1)
    ]
    columns = ["position", "name", "values", "broken_kml"]

    documents = [text, text[:-1], None, text]
    files_df = create_df(
        spark,
        CATALOG_FILES,
        [
            make_kml_file(file_id) | {"kml": kml}
            for file_id, kml in enumerate(documents)
        ],
    )
    unparsed_rows = [(0, None, None, text[:-1]), (0, None, None, None)]
    assert_same_rows(
        scan_placemarks(files_df.coalesce(1)).select(*columns),
        expected * 2 + unparsed_rows,
    )

    for encoding in ("UTF-8", "UTF-16", "Shift_JIS"):
        document = f'<?xml version="1.0" encoding="{encoding}"?>{text}'
        (tmp_path / f"{encoding}.kml").write_text(
            document, encoding=encoding, newline="\r\n"
        )
    assert_same_rows(
        scan_placemarks(scan_kml_files(spark, tmp_path)).select(*columns), expected * 3
    )
