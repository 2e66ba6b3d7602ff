"""Queries that run a streaming job over all available warehouse data and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.schemas import RESPONSES, ROOM_RATES
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse
from stayvalue.streaming import rates, responses
from stayvalue.streaming.runner import read_stream
from stayvalue.valuation import Valuation


def _read_response_stream(tables: Warehouse) -> DataFrame:
    return read_stream(tables.spark, tables.path("offer_responses"), RESPONSES)


def _rates(tables: Warehouse) -> DataFrame:
    return read_stream(tables.spark, tables.path("room_rates"), ROOM_RATES)


def stream_collect_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest distinct flexible rates incrementally as responses arrive, so an interruption loses no data."""
    output = output or new_scratch_path(spark, "stream")
    return responses.collect_rates(
        _read_response_stream(Warehouse(spark, folder)), output
    ).read()


def stream_failure_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count failed and throttled requests in 30-minute sliding windows to detect collection outages."""
    output = output or new_scratch_path(spark, "stream")
    return responses.watch_failures(
        _read_response_stream(Warehouse(spark, folder)), output
    ).read()


def stream_retry_recoveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join each failed search to its first successful retry within an hour, if any."""
    output = output or new_scratch_path(spark, "stream")
    return responses.follow_retries(
        _read_response_stream(Warehouse(spark, folder)), output
    ).read()


def stream_redemption_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each newly quoted hotel night worth at least 1.5 cents per point."""
    tables = Warehouse(spark, folder)
    properties_df = Valuation(tables).properties
    output = output or new_scratch_path(spark, "stream")
    return responses.raise_alerts(
        _read_response_stream(tables), properties_df, output
    ).read()


def stream_nightly_cheapest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the minimum price per listing and night as rates arrive."""
    tables = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return rates.track_cheapest(_rates(tables), tables.search_regions, output).read()


def stream_price_drops(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track hotel nights whose latest price is lower than the previous one, as candidates for rebooking."""
    tables = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "stream")
    return rates.track_drops(_rates(tables), tables.search_regions, output).read()
