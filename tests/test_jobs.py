"""Tests for batch job outputs, including reruns, crash recovery, replays and late-arriving data."""

import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stayvalue import Valuation
from stayvalue.jobs import catalog, collect, loads, report
from stayvalue.operators.offers import build_rates
from stayvalue.operators.rates import get_flexible_offers
from stayvalue.operators.requests import sample_dates
from stayvalue.plans import catalog_sql, collection_sql, loads_sql, valuation_sql
from stayvalue.schemas import RATES, RESPONSES, ROOM_RATES
from stayvalue.sources.csv import scan_csv
from stayvalue.sources.kml import scan_kml_files
from stayvalue.sources.stored import UpsertTable, AppendTable
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_text_output,
    run_sql,
    to_tuples,
)
from tests.faults import crash_while_writing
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


@pytest.fixture
def written(spark, output):
    return lambda name: spark.read.parquet(f"{output}/{name}")


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "stayvalue")
    return caplog


def test_plan_requests_cross_joins_sampled_dates_and_search_codes(
    empty, output, written, log
):
    requests_df = collect.plan_requests(
        empty, output, make_date(0), make_date(3), draws=6, seed=5
    )
    draws = to_tuples(sample_dates(empty.spark, make_date(0), make_date(3), 6, 5))
    search_codes = ["BAY", "BA2", "HIL", "LAK", "FAR"]
    assert [draw_number for draw_number, _ in draws] == [1, 2, 3, 4, 5, 6]
    assert_same_rows(
        requests_df,
        [
            (n, code, check_in, 50, "AL,BI", False, "LIGHT")
            for n, check_in in draws
            for code in search_codes
        ],
    )
    assert_same_rows(written("requests"), requests_df)
    assert ", ".join(str(check_in) for _, check_in in draws) in log.text


def test_sample_dates_is_uniform_and_depends_on_seed(spark):
    sampled_dates = [
        check_in
        for _, check_in in to_tuples(
            sample_dates(spark, make_date(0), make_date(9), 10_000, seed=1)
        )
    ]
    assert set(sampled_dates) == {make_date(n) for n in range(10)}
    assert all(880 < count < 1_120 for count in Counter(sampled_dates).values())
    assert sampled_dates[:25] != [
        check_in
        for _, check_in in to_tuples(
            sample_dates(spark, make_date(0), make_date(9), seed=2)
        )
    ]
    with pytest.raises(ValueError, match="before it starts"):
        sample_dates(spark, make_date(1), make_date(0))


def test_rates_job_quarantines_failures_and_overwrites_on_rerun(
    spark, output, written, log
):
    collect.build_rates_table(
        create_df(
            spark,
            RESPONSES,
            [make_response(1, {"data": [make_offer_entry(make_rate(total=1.0))]})],
        ),
        output,
    )
    valid_body = {
        "data": [
            make_offer_entry(make_rate(), make_rate(), make_rate(rate_type="Saver"))
        ]
    }
    responses = [
        make_response(2, valid_body),
        make_response(3, valid_body),
        make_response(4, "<html>"),
        make_response(4, "<html>"),
    ]
    collect.build_rates_table(create_df(spark, RESPONSES, responses), output)

    assert_same_rows(
        scan_csv(spark, f"{output}/rates", RATES),
        create_df(spark, RATES, [make_rate()]),
    )
    assert_same_rows(
        written("failed_responses"),
        [(4, "BAY", make_date(0), "malformed", None, None, "<html>")],
    )
    assert "1 rates in 20 columns" in log.text


def test_validation_routes_each_row_to_exactly_one_table(spark, empty, output, written):
    rows = [
        make_rate(),
        make_rate(),
        make_rate(search_code="ZZZ", total=None, currency="cad"),
        make_rate(city="", total=50.0),
    ]
    collect.validate_rates(
        create_df(spark, ROOM_RATES, rows), empty.search_regions, output
    )
    assert_same_rows(written("passed_rates"), create_df(spark, ROOM_RATES, rows[:2]))
    assert_same_rows(
        written("quarantined_rates").select("broken_rules"),
        [
            (["unknown_search_code", "no_price", "unconverted_currency"],),
            (["no_listing_key", "implausible_price"],),
        ],
    )


def test_malformed_files_are_quarantined(messy, output, written):
    catalog.validate_exports(messy, messy.catalog_files, output)
    assert_same_rows(written("broken_files"), messy.catalog_files.filter("file_id = 7"))
    assert_matches_sql(written("rejects"), messy.folder, catalog_sql.CATALOG_REJECTS)


def test_both_report_jobs_write_identical_html_in_line_order(
    messy, output, written, log
):
    valuation = Valuation(messy)
    row_count = report.publish_report(valuation, output).count()
    page = read_text_output(f"{output}/html")
    lines = sorted(to_tuples(report.publish_html(valuation.report, output)))

    assert read_text_output(f"{output}/html") == page
    assert "<th>City/Town</th>" in page and "<th>Average Value (cpp)</th>" in page
    assert (
        page.split("<tbody>\n")[1]
        == "".join(f"{html}\n" for *_, html in lines) + "</tbody>\n</table>\n"
    )
    assert_matches_sql(
        written("duplicate_keys"), messy.folder, valuation_sql.DUPLICATE_KEYS
    )
    assert f"worth {valuation.overall.first().mean_value} cents" in log.text
    assert (
        f"the report has {row_count} rows" in log.text
        and f"value (double): {row_count} non-null" in log.text
    )


def test_restarted_run_reuses_completed_stages_and_recomputes_the_rest(messy, output):
    responses_df = messy.offer_responses
    files_df = messy.catalog_files
    with crash_while_writing("properties"):
        report.run_from_raw(messy, responses_df, files_df, output, "april")
    # Completed stages get empty input from here on, so their rows can only come from checkpointed output.
    with crash_while_writing("html"):
        report.run_from_raw(messy, responses_df.limit(0), files_df, output, "april")
    for _ in range(2):
        result_df = report.run_from_raw(
            messy, responses_df.limit(0), files_df.limit(0), output, "april"
        )
        assert_matches_sql(
            result_df, messy.folder, valuation_sql.REPORT_FROM_RAW_INPUTS
        )
    assert read_text_output(f"{output}/html").count("<tr>") == result_df.count() + 1
    assert report.run_from_raw(
        messy, responses_df.limit(0), files_df, output, "may"
    ).isEmpty()


def test_merge_rates_recovers_from_crash_and_is_idempotent(messy, output):
    new_rates_df = build_rates(messy.offer_responses)
    loads.merge_rates(get_flexible_offers(messy.room_rates), output, "march")
    with crash_while_writing("stored_rates"):
        loads.merge_rates(new_rates_df, output, "april")
    loads.merge_rates(new_rates_df, output, "april")
    merged_df = loads.merge_rates(new_rates_df, output, "again").withColumn(
        "inserted", F.col("load_id") == "april"
    )
    assert_matches_sql(merged_df.drop("load_id"), messy.folder, loads_sql.MERGED_RATES)


def test_merge_rates_deduplicates_against_date_partitioned_table(spark, output):
    existing_rows = [
        make_rate(),
        make_rate(name=None, check_in_date=None),
        dict.fromkeys(RATES.names),
    ]
    new_rows = [
        make_rate(total=100.01),
        make_rate(name="alpha"),
        make_rate(name="", check_in_date=None),
    ]
    table = AppendTable(spark, f"{output}/stored_rates", RATES.names)
    table.append(
        create_df(spark, RATES, existing_rows).withColumn("load_id", F.lit("march"))
    )
    merged_df = loads.merge_rates(
        create_df(spark, RATES, existing_rows + new_rows), output, "april"
    )
    for load_id, rows in (("march", existing_rows), ("april", new_rows)):
        assert_same_rows(
            merged_df.filter(F.col("load_id") == load_id).drop("load_id"),
            create_df(spark, RATES, rows),
        )


def test_late_and_replayed_files_do_not_overwrite_newer_export(messy, output):
    files_df = messy.catalog_files
    for batch_df in (files_df.filter("file_id >= 3"), files_df.filter("file_id < 3")):
        catalog_df = catalog.upsert_catalog(messy.hotel_catalog, batch_df, output)
    assert_matches_sql(
        catalog_df.drop("action"),
        messy.folder,
        f"SELECT * EXCLUDE (action) FROM ({catalog_sql.UPSERTED_CATALOG})",
    )
    quarantine_sql = f"""SELECT file_id, position FROM ({catalog_sql.PLACEMARKS})
                   WHERE value_count <> 21 OR hotel_id IS NULL UNION ALL SELECT 7, 0"""
    quarantine = UpsertTable(messy.spark, f"{output}/catalog_quarantine", ["file_id"])
    assert_matches_sql(
        quarantine.read().select("file_id", "position"), messy.folder, quarantine_sql
    )

    assert_same_rows(
        catalog.upsert_catalog(messy.hotel_catalog, files_df, output), catalog_df
    )
    assert_matches_sql(
        quarantine.read().select("file_id", "position"), messy.folder, quarantine_sql
    )


def test_current_prices_are_independent_of_load_order(messy, output):
    is_new = F.col("fetched_at") >= make_timestamp(days=12)
    old_df = messy.room_rates.filter(~is_new)
    new_df = messy.room_rates.filter(is_new)
    loads.upsert_prices(new_df, messy.search_regions, output)
    with crash_while_writing("current_prices"):
        loads.upsert_prices(old_df, messy.search_regions, output)
    for batch_df in (old_df, new_df):
        assert_matches_sql(
            loads.upsert_prices(batch_df, messy.search_regions, output),
            messy.folder,
            loads_sql.LATEST_PRICES,
        )


def test_refresh_report_recovers_from_crash_between_table_writes(messy, output):
    is_new = F.col("stored_at") >= make_timestamp(days=25)
    loads.refresh_report(messy, messy.room_rates.filter(~is_new), output, "first")
    with crash_while_writing("live_report"):
        loads.refresh_report(messy, messy.room_rates.filter(is_new), output, "second")
    for _ in range(2):
        report_df = loads.refresh_report(
            messy, messy.room_rates.filter(is_new), output, "second"
        )
        refreshed_df = report_df.withColumn(
            "refreshed", F.col("load_id") == "second"
        ).drop("load_id")
        assert_matches_sql(refreshed_df, messy.folder, loads_sql.REFRESHED_REPORT)


def test_refresh_report_removes_listing_whose_only_night_becomes_outlier(
    spark, tmp_path, output
):
    tables = write_warehouse(spark, tmp_path / "tables", hotel_catalog=[make_hotel()])
    first_batch_df = create_df(
        spark, ROOM_RATES, [make_rate(search_code="HIL", total=1_000.0)]
    )
    second_batch_df = create_df(
        spark, ROOM_RATES, [make_rate(check_in_date=make_date(n)) for n in range(12)]
    )
    assert_same_rows(
        loads.refresh_report(tables, first_batch_df, output, "a").select(
            "region", "value"
        ),
        [("Hillcrest", 2.86)],
    )
    assert_same_rows(
        loads.refresh_report(tables, second_batch_df, output, "b").select(
            "region", "value"
        ),
        [("Bayside", 0.29)],
    )


def test_coverage_sketches_merge_across_loads(spark, output):
    def make_batch(start_id, end_id, fetch_day):
        constant_columns = {
            name: F.lit(value)
            for name, value in make_rate(
                fetched_at=make_timestamp(days=fetch_day)
            ).items()
        }
        derived_columns = {
            "phone_number": F.expr("string(id DIV 2)"),
            "check_in_date": F.date_add(F.lit(make_date(0)), F.expr("int(id % 2)")),
        }
        return spark.range(start_id, end_id).withColumns(
            constant_columns | derived_columns
        )

    loads.track_coverage(make_batch(0, 100_000, 0), output, "a")
    loads.track_coverage(make_batch(50_000, 200_000, 1), output, "b")
    for _ in range(2):
        coverage = sorted(
            to_tuples(loads.track_coverage(make_batch(0, 120_000, 0), output, "late"))
        )

    assert [row[:2] for row in coverage] == [
        (date(2021, 3, 1), 220_000),
        (date(2021, 3, 2), 150_000),
    ]
    assert coverage[0][2:] == pytest.approx(
        (60_000, 120_000, 60_000, 120_000), rel=0.05
    )
    assert coverage[1][2:] == pytest.approx(
        (75_000, 150_000, 100_000, 200_000), rel=0.05
    )


def test_pending_requests_are_written_as_manifest(messy, output, written):
    collect.write_pending_requests(messy, messy.offer_responses, output)
    assert_same_rows(
        written("open_requests"), run_sql(messy.folder, collection_sql.OPEN_REQUESTS)
    )


def test_upsert_catalog_ignores_older_export_copied_in_later(
    spark, empty, tmp_path, output
):
    def upsert_export(file_name, category, **options):
        (tmp_path / file_name).write_text(
            make_kml_file(0, placemark(make_hotel(category=category)))["kml"]
        )
        files_df = scan_kml_files(spark, tmp_path / file_name, **options)
        return catalog.upsert_catalog(empty.hotel_catalog, files_df, output).select(
            "category", "exported_at"
        )

    upsert_export("export-2021-03-08.kml", "7")
    assert_same_rows(
        upsert_export("export-2021-03-01.kml", "3"), [("7", make_timestamp(days=7))]
    )
    with pytest.raises(ValueError, match="export time"):
        upsert_export("undated.kml", "1")
    assert_same_rows(
        upsert_export("undated.kml", "1", exported_at=make_timestamp(days=9)),
        [("1", make_timestamp(days=9))],
    )


def test_archive_rates_is_idempotent_and_loses_no_nights_after_crash(messy, output):
    table_path = f"{output}/rate_log"
    archive_path = f"{output}/archive"
    loads.append_rates(messy.room_rates, table_path, "all")
    loads.archive_rates(messy.search_regions, table_path, archive_path, make_date(30))
    for crash_target in ("archive", "rate_log"):
        with crash_while_writing(crash_target):
            loads.archive_rates(
                messy.search_regions, table_path, archive_path, make_date(90)
            )
    for _ in range(2):
        loads.archive_rates(
            messy.search_regions, table_path, archive_path, make_date(90)
        )
    loads.append_rates(messy.room_rates, table_path, "all")

    remaining_df = AppendTable(messy.spark, table_path).read()
    nights_df = Valuation(messy).nights
    assert_same_rows(
        remaining_df,
        messy.room_rates.filter(
            f"(check_in_date < DATE '{make_date(90)}') IS NOT TRUE"
        ),
    )
    archived_df = UpsertTable(messy.spark, archive_path, nights_df.columns[:-1]).read()
    assert_same_rows(
        archived_df.unionByName(Valuation(messy, rates=remaining_df).nights), nights_df
    )
