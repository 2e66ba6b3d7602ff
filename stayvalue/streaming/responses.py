"""Streaming jobs over search responses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.analysis.redemptions import QUOTE_COLUMNS, response_quotes
from stayvalue.distributed.ordered import as_of_join
from stayvalue.functions.money import night_value
from stayvalue.operators.offers import (
    extract_attempts,
    filter_failures,
    extract_rates_and_failures,
)
from stayvalue.operators.values import get_keyed_properties
from stayvalue.schemas import HOTEL_KEY, RATES, REQUEST_KEY
from stayvalue.sources.folders import materialize
from stayvalue.sources.stored import UpsertTable, AppendTable
from stayvalue.streaming.runner import computed, deduplicate_stream, run_stream
from stayvalue.valuation import Rules

THROTTLED_STATUS = "429"
RETRY_WINDOW_MINUTES = 60
ALERT_THRESHOLD_CENTS_PER_POINT = 1.5


def collect_rates(
    responses: DataFrame, output: str, every: str | None = None, rules: Rules = Rules()
) -> AppendTable:
    """Append deduplicated flexible offers to ``collected_rates`` and failures to ``collected_failures``."""
    rates_table = AppendTable(responses.sparkSession, f"{output}/collected_rates")
    failures_table = AppendTable(responses.sparkSession, f"{output}/collected_failures")

    def process_batch(batch: DataFrame, label: str) -> None:
        with computed(batch):
            rates_table.append(
                batch.filter("failure IS NULL").select(*RATES.names), label
            )
            failures_table.append(filter_failures(batch), label)

    outcomes = extract_rates_and_failures(
        responses, rules.rate_type, rules.rate_countries
    )
    run_stream(deduplicate_stream(outcomes), rates_table, process_batch, every)
    return rates_table


def watch_failures(
    responses: DataFrame,
    output: str,
    every: str | None = None,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> UpsertTable:
    """Upsert counts of failed and throttled responses per sliding window into ``failure_windows``."""
    table = UpsertTable(
        responses.sparkSession, f"{output}/failure_windows", ["window_start"]
    )
    counts = (
        extract_attempts(responses)
        .groupBy(F.window("fetched_at", length, slide))
        .agg(
            F.count("*").alias("responses"),
            F.count_if("failed").alias("failed"),
            F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled"),
        )
        .selectExpr(
            "window.start AS window_start",
            "responses",
            "failed",
            "throttled",
            "failed / responses AS failure_share",
        )
    )
    run_stream(counts, table, lambda batch, _: table.upsert(batch), every)
    return table


def match_failures_to_successes(
    failures: DataFrame, successes: DataFrame, minutes: int = RETRY_WINDOW_MINUTES
) -> DataFrame:
    """Left join each failed attempt to the next success for the same request, if within ``minutes``."""
    failure_events = failures.selectExpr(
        "response_id",
        *REQUEST_KEY,
        "fetched_at AS failed_at",
        "fetched_at + INTERVAL 1 MICROSECOND AS instant",
    )
    success_events = successes.selectExpr(
        *REQUEST_KEY,
        "fetched_at AS instant",
        "struct(response_id, fetched_at) AS event",
    )
    return (
        as_of_join(failure_events, success_events, REQUEST_KEY, "instant", forward=True)
        .withColumn(
            "event",
            F.expr(
                f"IF(event.fetched_at <= failed_at + INTERVAL {minutes} MINUTES, event, NULL)"
            ),
        )
        .selectExpr(
            "response_id",
            *REQUEST_KEY,
            "failed_at",
            "event.response_id AS recovery_id",
            "event.fetched_at AS recovered_at",
        )
    )


def follow_retries(
    responses: DataFrame,
    output: str,
    every: str | None = None,
    minutes: int = RETRY_WINDOW_MINUTES,
) -> UpsertTable:
    """Upsert the retry outcome of every failed search into ``recoveries``.

    A successful retry can arrive before or long after its failure. All attempts are therefore logged, and
    each batch recomputes the failures for its requests that fall within the retry window of its timestamps.
    """
    attempts_table = AppendTable(
        responses.sparkSession, f"{output}/attempts", REQUEST_KEY
    )
    table = UpsertTable(responses.sparkSession, f"{output}/recoveries", ["response_id"])
    retry_window = F.lit(timedelta(minutes=minutes))
    time_range_aggs = F.min("fetched_at").alias("since"), F.max("fetched_at").alias(
        "until"
    )
    fetched_at = F.col("fetched_at")

    def process_batch(batch: DataFrame, label: str) -> None:
        batch_attempts = attempts_table.append(extract_attempts(batch), label)
        # Collect the batch's time bounds as literals so predicate pushdown can skip the rest of the log.
        bounds = (
            batch_attempts.agg(*time_range_aggs)
            .select(F.unix_micros("since"), F.unix_micros("until"))
            .first()
        )
        since, until = (
            F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
        )
        candidates = (
            attempts_table.read(near=batch_attempts)
            .filter(fetched_at.between(since - retry_window, until + retry_window))
            .join(
                batch_attempts.groupBy(*REQUEST_KEY).agg(*time_range_aggs), REQUEST_KEY
            )
            .filter(
                fetched_at.between(
                    F.col("since") - retry_window, F.col("until") + retry_window
                )
            )
            .distinct()
        )
        table.upsert(
            match_failures_to_successes(
                candidates.filter("failed AND fetched_at <= until"),
                candidates.filter("NOT failed"),
                minutes,
            )
        )

    run_stream(responses, table, process_batch, every)
    return table


def raise_alerts(
    responses: DataFrame,
    properties: DataFrame,
    output: str,
    every: str | None = None,
    threshold: float = ALERT_THRESHOLD_CENTS_PER_POINT,
    rules: Rules = Rules(),
) -> AppendTable:
    """Append each quoted hotel night worth at least ``threshold`` cents per point to ``alerts``.

    When properties share a hotel key, the highest points cost is used. Alerts are rare, so redelivered
    responses are deduplicated with an anti join against the output table.
    """
    table = AppendTable(responses.sparkSession, f"{output}/alerts", ["response_id"])
    redeemable = get_keyed_properties(properties).filter("standard_points > 0")
    points_by_hotel = materialize(
        redeemable.groupBy(*HOTEL_KEY).agg(
            F.max("standard_points").alias("standard_points")
        ),
        "points",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        alerts = (
            response_quotes(batch, rules)
            .join(points_by_hotel, HOTEL_KEY)
            .select(
                *QUOTE_COLUMNS,
                "standard_points",
                night_value("price", "standard_points").alias("night_value"),
            )
            .filter(F.col("night_value") >= threshold)
        )
        with computed(alerts):
            new_alerts = (
                alerts.join(table.read(near=alerts), "response_id", "left_anti")
                if table.current()
                else alerts
            )
            table.append(new_alerts, label)

    run_stream(responses, table, process_batch, every)
    return table
