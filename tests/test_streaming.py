"""Test that streaming jobs match the batch results regardless of arrival order and after crash recovery."""

import random

import pyarrow.parquet as pq
import pytest

from stayvalue import Valuation
from stayvalue.plans import collection_sql, streams_sql
from stayvalue.sources.stored import AppendTable
from stayvalue.streaming import rates, responses
from stayvalue.streaming.runner import read_stream
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import crash_while_writing
from tests.rows import (
    SCHEMAS,
    create_arrow_table,
    make_timestamp,
    make_rate,
    make_response,
)

# Sink table -> (source table, streaming job, static lookup, reference SQL for the batch result).
JOBS = {
    "collected_rates": (
        "offer_responses",
        responses.collect_rates,
        None,
        collection_sql.RATES_FROM_RESPONSES,
    ),
    "failure_windows": (
        "offer_responses",
        responses.watch_failures,
        None,
        streams_sql.FAILURE_WINDOWS,
    ),
    "recoveries": (
        "offer_responses",
        responses.follow_retries,
        None,
        streams_sql.RETRY_RECOVERIES,
    ),
    "alerts": (
        "offer_responses",
        responses.raise_alerts,
        "properties",
        streams_sql.REDEMPTION_ALERTS,
    ),
    "cheapest_nights": (
        "room_rates",
        rates.track_cheapest,
        "regions",
        streams_sql.CHEAPEST_NIGHTS,
    ),
    "price_drops": (
        "room_rates",
        rates.track_drops,
        "regions",
        streams_sql.PRICE_DROPS,
    ),
}


class StreamSourceDirectory:
    """A Parquet source directory that is streamed one file per micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = SCHEMAS[table]
        self.folder.mkdir()

    def deliver(self, rows):
        table = (
            create_arrow_table(self.schema, rows) if isinstance(rows, list) else rows
        )
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return read_stream(self.spark, str(self.folder), self.schema, files_per_batch=1)


@pytest.mark.parametrize("table", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crashes(
    spark, messy, tmp_path, output, table
):
    source_table, job, lookup, sql = JOBS[table]
    static_inputs = {
        None: [],
        "regions": [messy.search_regions],
        "properties": [Valuation(messy).properties],
    }[lookup]
    rows = pq.read_table(messy.path(source_table))
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    source = StreamSourceDirectory(spark, tmp_path, source_table)

    source.deliver(rows.take(shuffled_indices[0::3]))
    stream_df = source.deliver(rows.take(shuffled_indices[1::3]))
    with crash_while_writing(table, after=1):
        job(stream_df, *static_inputs, output)
    with crash_while_writing(table, finished=True):
        job(stream_df, *static_inputs, output)
    assert_matches_sql(
        job(
            source.deliver(rows.take(shuffled_indices[2::3])), *static_inputs, output
        ).read(),
        messy.folder,
        sql,
    )


def test_stream_can_start_with_empty_source(spark, tmp_path, output):
    source = StreamSourceDirectory(spark, tmp_path, "offer_responses")
    assert not responses.watch_failures(
        read_stream(spark, str(source.folder), source.schema), output
    ).current()
    windows_df = responses.watch_failures(
        source.deliver([make_response(1, None)]), output
    ).read()
    assert_same_rows(
        windows_df, [(make_timestamp(start), 1, 1, 0, 1.0) for start in (-20, -10, 0)]
    )


def test_redelivered_failure_is_quarantined_once(spark, tmp_path, output):
    source = StreamSourceDirectory(spark, tmp_path, "offer_responses")
    source.deliver([make_response(1, "<html>")])
    assert (
        responses.collect_rates(
            source.deliver([make_response(1, "<html>"), make_response(2, None)]), output
        )
        .read()
        .isEmpty()
    )
    failures_df = AppendTable(spark, f"{output}/collected_failures").read()
    assert_same_rows(
        failures_df.select("response_id", "kind", "body"),
        [(1, "malformed", "<html>"), (2, "transport", None)],
    )


def test_recovery_is_strictly_after_failure_within_one_hour_and_updated_by_late_data(
    spark, tmp_path, output
):
    source = StreamSourceDirectory(spark, tmp_path, "offer_responses")

    def process_batch(*rows):
        return (
            responses.follow_retries(source.deliver(list(rows)), output)
            .read()
            .select("response_id", "recovery_id")
        )

    def make_success(response_id, minutes):
        return make_response(
            response_id, {"data": []}, fetched_at=make_timestamp(minutes)
        )

    assert_same_rows(
        process_batch(
            make_response(1, None), make_success(2, 0), make_success(3, 60.001)
        ),
        [(1, None)],
    )
    assert_same_rows(process_batch(make_success(5, 60)), [(1, 5)])
    assert_same_rows(
        process_batch(
            make_success(4, 60), make_response(6, None, fetched_at=make_timestamp(60))
        ),
        [(1, 4), (6, 3)],
    )


def test_price_drops_are_inserted_and_retracted_as_quotes_arrive(
    spark, empty, tmp_path, output
):
    source = StreamSourceDirectory(spark, tmp_path, "room_rates")

    def process_batch(*quotes):
        stream_df = source.deliver(
            [
                make_rate(fetched_at=make_timestamp(minutes), total=total)
                for minutes, total in quotes
            ]
        )
        return (
            rates.track_drops(stream_df, empty.search_regions, output)
            .read()
            .select("price", "previous_price")
        )

    assert_same_rows(process_batch((0, 120.0), (20, 100.0)), [(100.0, 120.0)])
    assert_same_rows(process_batch((10, 90.0)), [])
    assert_same_rows(process_batch((20, 80.0), (5, 500.0)), [(80.0, 90.0)])
