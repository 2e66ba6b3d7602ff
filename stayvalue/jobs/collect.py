"""Jobs for a collection run: planning search requests and parsing the responses into rates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stayvalue.analysis.quality import count_rule_violations, with_rule_violations
from stayvalue.functions.money import SAMPLED_DATES
from stayvalue.operators import offers, requests
from stayvalue.operators.rates import get_flexible_offers
from stayvalue.schemas import RATES
from stayvalue.session import run_concurrently
from stayvalue.sources.csv import scan_csv, write_csv
from stayvalue.sources.folders import glob_escape, materialize, release
from stayvalue.sources.published import store
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules

log = logging.getLogger(__name__)


def plan_requests(
    tables: Warehouse,
    output: str,
    start: date = requests.FIRST_CHECK_IN,
    end: date = requests.LAST_CHECK_IN,
    draws: int = SAMPLED_DATES,
    seed: int = 42,
) -> DataFrame:
    """Sample and log check-in dates, and write one request per sample and search code to ``requests``."""
    dates = requests.sample_dates(tables.spark, start, end, draws, seed)
    log.info(
        "check-in dates drawn: %s",
        ", ".join(str(row.check_in) for row in dates.take(draws)),
    )
    return store(
        requests.request_grid(dates, tables.search_regions, tables.brand_chains),
        f"{output}/requests",
    )


def write_pending_requests(
    tables: Warehouse, responses: DataFrame, output: str
) -> DataFrame:
    """Write the planned requests that have no successful response yet to ``open_requests``."""
    pending = requests.open_requests(
        tables.search_dates, tables.search_regions, offers.extract_attempts(responses)
    )
    return store(pending, f"{output}/open_requests")


def write_failed_responses(responses: DataFrame, output: str) -> DataFrame:
    """Write the failed responses to ``failed_responses``, retaining the body of malformed ones."""
    return store(offers.response_errors(responses), f"{output}/failed_responses").drop(
        "body"
    )


def build_rates_table(
    responses: DataFrame, output: str, label: str | None = None, rules: Rules = Rules()
) -> DataFrame:
    """Write the deduplicated flexible rates to ``rates`` as CSV, and the failures to ``failed_responses``.

    Each response body is parsed once. The rates are written last, so their published version marks the job as complete.
    """
    deduplicated = offers.extract_rates_and_failures(
        responses, rules.rate_type, rules.rate_countries
    ).distinct()
    outcomes = materialize(deduplicated, "outcomes")
    store(offers.filter_failures(outcomes), f"{output}/failed_responses")
    rates = _publish_rates_csv(
        outcomes.filter("failure IS NULL").select(*RATES.names), output, label
    )
    release(outcomes)
    return rates


def export_rates(rates: DataFrame, output: str, rules: Rules = Rules()) -> DataFrame:
    """Filter flattened rates to distinct flexible offers and write them to ``rates`` as CSV."""
    return _publish_rates_csv(
        get_flexible_offers(rates, rules.rate_type, rules.rate_countries), output
    )


def _publish_rates_csv(
    rates: DataFrame, output: str, label: str | None = None
) -> DataFrame:
    observation = Observation()
    path = write_csv(
        rates.observe(observation, F.count("*").alias("rows")), f"{output}/rates", label
    )
    log.info(
        "wrote %d rates in %d columns to %s",
        observation.get["rows"],
        len(rates.columns),
        path,
    )
    return scan_csv(rates.sparkSession, glob_escape(path), RATES)


def validate_rates(rates: DataFrame, regions: DataFrame, output: str) -> DataFrame:
    """Split rates into ``passed_rates`` and ``quarantined_rates``, and write violation counts to ``broken_rules``."""
    validated = with_rule_violations(rates, regions)
    passed, quarantined = run_concurrently(
        rates.sparkSession,
        lambda: store(
            validated.filter("size(broken_rules) = 0").drop("broken_rules"),
            f"{output}/passed_rates",
        ),
        lambda: store(
            validated.filter("size(broken_rules) > 0"), f"{output}/quarantined_rates"
        ),
    )
    return store(
        count_rule_violations(
            quarantined.unionByName(passed, allowMissingColumns=True)
        ),
        f"{output}/broken_rules",
    )
