"""Command-line interface: ``python -m stayvalue JOB --warehouse FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayvalue import schemas
from stayvalue.analysis.stays import POINTS_BALANCE, find_cheapest_payment_plans
from stayvalue.functions.money import SAMPLED_DATES
from stayvalue.jobs import catalog, collect, editions, learn, loads, report, stays
from stayvalue.operators.offers import build_rates
from stayvalue.operators.rates import get_flexible_offers
from stayvalue.operators.requests import FIRST_CHECK_IN, LAST_CHECK_IN
from stayvalue.plans.registry import QUERIES
from stayvalue.session import build_session
from stayvalue.sources.csv import load_csv, scan_csv, write_csv
from stayvalue.sources.kml import scan_kml_files
from stayvalue.sources.published import store
from stayvalue.sources.responses import scan_responses
from stayvalue.sources.warehouse import Warehouse, scan_parquet
from stayvalue.streaming import rates as rate_streams
from stayvalue.streaming import responses as response_streams
from stayvalue.streaming.runner import read_stream
from stayvalue.valuation import Rules, Valuation


def _parse_usd_rate(text: str) -> tuple[str, float]:
    currency, rate = text.split("=")
    return currency, float(rate)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "default: %(default)s",
    },
    "--responses": {
        "metavar": "PATH",
        "help": "JSON files of responses, in place of the table",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "each JSON file is one document, not one per line",
    },
    "--kml": {"metavar": "PATH", "help": "a KML file or folder, in place of the table"},
    "--exported-at": {
        "type": _parse_timestamp,
        "help": "when the KML was exported (default: the date in each path)",
    },
    "--brands": {
        "metavar": "PATH",
        "help": "brands and their chain codes as CSV, in place of the table",
    },
    "--rates": {"metavar": "PATH", "help": "rates as CSV, in place of the table"},
    "--properties": {
        "metavar": "PATH",
        "help": "enriched properties as CSV, in place of the catalogue",
    },
    "--load": {
        "metavar": "PATH",
        "help": "the new rates as Parquet (default: all of room_rates)",
    },
    "--load-id": {
        "required": True,
        "help": "a name for this load, the same when it is replayed",
    },
    "--run-id": {
        "required": True,
        "help": "a name for this run; give it again to resume the run",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": FIRST_CHECK_IN,
        "help": "first date (%(default)s)",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": LAST_CHECK_IN,
        "help": "last date (%(default)s)",
    },
    "--draws": {
        "type": int,
        "default": SAMPLED_DATES,
        "help": "dates to draw (%(default)s)",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": learn.DEFAULT_FORECAST_CUTOFF,
        "help": "first date to predict",
    },
    "--seed": {"type": int, "default": 42, "help": "default: %(default)s"},
    "--table": {
        "metavar": "PATH",
        "help": "the stored rates (default: rate_log in the output folder)",
    },
    "--archive": {
        "metavar": "PATH",
        "help": "the archive (default: archived_nights in the output folder)",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first check-in date that stays",
    },
    "--balance": {
        "type": int,
        "default": POINTS_BALANCE,
        "help": "the points to spend (%(default)s)",
    },
    "--nights": {
        "type": int,
        "default": 7,
        "help": "the length of a stay (%(default)s)",
    },
    "--rate-type": {
        "default": Rules.rate_type,
        "help": "the label of the rates to value (%(default)s)",
    },
    "--rate-countries": {
        "nargs": "+",
        "default": Rules.rate_countries,
        "help": "as in the rates %(default)s",
    },
    "--hotel-countries": {
        "nargs": "+",
        "default": Rules.property_countries,
        "help": "as in the catalogue %(default)s",
    },
    "--usd-rate": {
        "type": _parse_usd_rate,
        "action": "append",
        "metavar": "CAD=0.78",
        "help": "may be repeated",
    },
    "--iqr-width": {
        "type": float,
        "default": Rules.iqr_width,
        "help": "first outlier test (%(default)s)",
    },
    "--sigma-width": {
        "type": float,
        "default": Rules.sigma_width,
        "help": "second outlier test (%(default)s)",
    },
    "--no-confidence-cap": {
        "action": "store_true",
        "help": "grade more than 25 dates High instead of Low",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running at this interval, such as '1 minute'",
    },
    "--files-per-batch": {"type": int, "help": "the most input files in one batch"},
}
RESPONSE_OPTIONS = ("--responses", "--multi-line")
PRICING_OPTIONS = ("--rate-type", "--rate-countries", "--hotel-countries", "--usd-rate")
RULE_OPTIONS = (*PRICING_OPTIONS, "--iqr-width", "--sigma-width", "--no-confidence-cap")
VALUATION_OPTIONS = ("--rates", "--properties", *RULE_OPTIONS)
STREAM_OPTIONS = ("--every", "--files-per-batch")


@dataclass(frozen=True)
class JobInputs:
    """Resolves parsed command-line options into a job's input DataFrames and settings."""

    tables: Warehouse
    args: argparse.Namespace

    def responses(self) -> DataFrame:
        if self.args.responses:
            return scan_responses(
                self.tables.spark, self.args.responses, self.args.multi_line
            )
        return self.tables.offer_responses

    def kml_files(self) -> DataFrame:
        if self.args.kml:
            return scan_kml_files(
                self.tables.spark, self.args.kml, self.args.exported_at
            )
        return self.tables.catalog_files

    def _csv(self, path: str, schema: StructType, name: str) -> DataFrame:
        return load_csv(
            self.tables.spark, path, schema, f"{self.args.output}/unreadable_{name}"
        )

    def rate_log(self) -> str:
        return self.args.table or f"{self.args.output}/rate_log"

    def load(self) -> DataFrame:
        path = self.args.load
        return (
            scan_parquet(self.tables.spark, path, schemas.ROOM_RATES)
            if path
            else self.tables.room_rates
        )

    def rates(self) -> DataFrame:
        path = self.args.rates
        return (
            self._csv(path, schemas.RATES, "rates") if path else self.tables.room_rates
        )

    def rules(self) -> Rules:
        return Rules(
            rate_type=self.args.rate_type,
            rate_countries=self.args.rate_countries,
            property_countries=self.args.hotel_countries,
            usd_rates={**Rules().usd_rates, **dict(self.args.usd_rate or [])},
            iqr_width=self.args.iqr_width,
            sigma_width=self.args.sigma_width,
            confidence_cap=None if self.args.no_confidence_cap else SAMPLED_DATES,
        )

    def valuation(self) -> Valuation:
        path = self.args.properties
        properties_df = (
            self._csv(path, schemas.PROPERTIES, "properties") if path else None
        )
        return Valuation(
            self.tables,
            rates=self.rates(),
            properties=properties_df,
            rules=self.rules(),
        )

    def _stream(self, table: str, schema: StructType) -> DataFrame:
        return read_stream(
            self.tables.spark,
            self.tables.path(table),
            schema,
            self.args.files_per_batch,
        )

    def response_stream(self) -> DataFrame:
        return self._stream("offer_responses", schemas.RESPONSES)

    def rate_stream(self) -> DataFrame:
        return self._stream("room_rates", schemas.ROOM_RATES)


@dataclass(frozen=True)
class Job:
    """A subcommand's description, accepted options and handler."""

    purpose: str
    options: Sequence[str]
    run: Callable[[JobInputs, argparse.Namespace], object]


def _write_query(given: JobInputs, args: argparse.Namespace) -> None:
    writer = write_csv if args.format == "csv" else store
    query = QUERIES[args.name]
    path = f"{args.output}/{args.name}"
    query_kwargs = (
        {"output": f"{path}_tables"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    writer(query(given.tables.spark, args.warehouse, **query_kwargs), path)


def _archive_rates(given: JobInputs, args: argparse.Namespace) -> None:
    archive_path = args.archive or f"{args.output}/archived_nights"
    metrics_df = loads.archive_rates(
        given.tables.search_regions,
        given.rate_log(),
        archive_path,
        args.before,
        given.rules(),
    )
    store(metrics_df, f"{args.output}/retirement")


def _plan_payments(given: JobInputs, args: argparse.Namespace) -> None:
    nights_df = stays.load_daily_award_nights(given.tables, given.rules())
    store(
        find_cheapest_payment_plans(nights_df, args.balance, args.nights),
        f"{args.output}/payments",
    )


def _stream_alerts(given: JobInputs, args: argparse.Namespace) -> None:
    properties_df = Valuation(given.tables, rules=given.rules()).properties
    response_streams.raise_alerts(
        given.response_stream(),
        properties_df,
        args.output,
        args.every,
        rules=given.rules(),
    )


def _merge_rates(given: JobInputs, args: argparse.Namespace) -> None:
    rate_filters = args.rate_type, args.rate_countries
    offers_df = (
        get_flexible_offers(given.rates(), *rate_filters)
        if args.rates
        else build_rates(given.responses(), *rate_filters)
    )
    loads.merge_rates(offers_df, args.output, args.load_id)


JOBS = {
    "plan": Job(
        "draw check-in dates and write the searches to make",
        ["--start", "--end", "--draws", "--seed"],
        lambda given, args: collect.plan_requests(
            given.tables, args.output, args.start, args.end, args.draws, args.seed
        ),
    ),
    "resume": Job(
        "write the planned searches that still lack a good answer",
        RESPONSE_OPTIONS,
        lambda given, args: collect.write_pending_requests(
            given.tables, given.responses(), args.output
        ),
    ),
    "rates": Job(
        "turn responses into the CSV table of flexible rates",
        [*RESPONSE_OPTIONS, *PRICING_OPTIONS],
        lambda given, args: collect.build_rates_table(
            given.responses(), args.output, rules=given.rules()
        ),
    ),
    "properties": Job(
        "turn KML exports into the CSV table of properties",
        ["--kml", "--brands", "--hotel-countries"],
        lambda given, args: catalog.build_property_table(
            given.tables, given.kml_files(), args.output, rules=given.rules()
        ),
    ),
    "report": Job(
        "rank hotels by cents per point and publish the table",
        VALUATION_OPTIONS,
        lambda given, args: report.publish_report(given.valuation(), args.output),
    ),
    "all": Job(
        "run rates, properties and report as one restartable run",
        ["--run-id", *RESPONSE_OPTIONS, "--kml", "--brands", *RULE_OPTIONS],
        lambda given, args: report.run_from_raw(
            given.tables,
            given.responses(),
            given.kml_files(),
            args.output,
            args.run_id,
            given.rules(),
        ),
    ),
    "edition": Job(
        "replace the rates, properties and report together, or not at all",
        [*RESPONSE_OPTIONS, "--kml", "--brands", *RULE_OPTIONS],
        lambda given, args: editions.publish_from_raw(
            given.tables,
            given.responses(),
            given.kml_files(),
            args.output,
            given.rules(),
        ),
    ),
    "calendar": Job(
        "resolve the notices of award tiers into periods",
        [],
        lambda given, args: stays.resolve_tier_calendar(
            given.tables.award_calendar, args.output
        ),
    ),
    "spend": Job(
        "choose the nights of each stay to pay in points",
        ["--balance", "--nights", *RULE_OPTIONS],
        _plan_payments,
    ),
    "append-rates": Job(
        "add a load to the stored rates as it is",
        ["--load-id", "--load", "--table"],
        lambda given, args: loads.append_rates(
            given.load(), given.rate_log(), args.load_id
        ),
    ),
    "retire-rates": Job(
        "keep of past dates only their nightly prices",
        ["--before", "--table", "--archive", *PRICING_OPTIONS],
        _archive_rates,
    ),
    "validate-rates": Job(
        "split flat rates into passed and quarantined rows",
        ["--rates"],
        lambda given, args: collect.validate_rates(
            given.rates(), given.tables.search_regions, args.output
        ),
    ),
    "validate-catalog": Job(
        "list the KML files and placemarks that cannot be used",
        ["--kml"],
        lambda given, args: catalog.validate_exports(
            given.tables, given.kml_files(), args.output
        ),
    ),
    "merge-rates": Job(
        "add the offers in responses, or in --rates, to the stored rates",
        ["--load-id", *RESPONSE_OPTIONS, "--rates", *PRICING_OPTIONS],
        _merge_rates,
    ),
    "upsert-catalog": Job(
        "bring the stored catalogue up to date from KML exports",
        ["--kml", "--exported-at"],
        lambda given, args: catalog.upsert_catalog(
            given.tables.hotel_catalog, given.kml_files(), args.output
        ),
    ),
    "upsert-prices": Job(
        "apply a load to the table of current prices",
        ["--load", *PRICING_OPTIONS],
        lambda given, args: loads.upsert_prices(
            given.load(), given.tables.search_regions, args.output, given.rules()
        ),
    ),
    "refresh-report": Job(
        "apply a load to the stored report",
        ["--load-id", "--load", *RULE_OPTIONS],
        lambda given, args: loads.refresh_report(
            given.tables, given.load(), args.output, args.load_id, given.rules()
        ),
    ),
    "track-coverage": Job(
        "add a load to the daily sketches of hotels priced",
        ["--load-id", "--load", *PRICING_OPTIONS],
        lambda given, args: loads.track_coverage(
            given.load(), args.output, args.load_id, given.rules()
        ),
    ),
    "forecast": Job(
        "fit and save the price model, and score the later nights",
        ["--cutoff", *VALUATION_OPTIONS],
        lambda given, args: learn.forecast_prices(
            given.valuation(), args.output, args.cutoff
        ),
    ),
    "stream-rates": Job(
        "collect distinct flexible rates as responses arrive",
        [*STREAM_OPTIONS, *PRICING_OPTIONS],
        lambda given, args: response_streams.collect_rates(
            given.response_stream(), args.output, args.every, given.rules()
        ),
    ),
    "stream-failures": Job(
        "count failed searches in sliding windows",
        STREAM_OPTIONS,
        lambda given, args: response_streams.watch_failures(
            given.response_stream(), args.output, args.every
        ),
    ),
    "stream-retries": Job(
        "follow failed searches to their retries",
        STREAM_OPTIONS,
        lambda given, args: response_streams.follow_retries(
            given.response_stream(), args.output, args.every
        ),
    ),
    "stream-alerts": Job(
        "raise alerts for nights of high value",
        [*STREAM_OPTIONS, *PRICING_OPTIONS],
        _stream_alerts,
    ),
    "stream-cheapest": Job(
        "keep each night's cheapest price as rates arrive",
        [*STREAM_OPTIONS, *PRICING_OPTIONS],
        lambda given, args: rate_streams.track_cheapest(
            given.rate_stream(),
            given.tables.search_regions,
            args.output,
            args.every,
            given.rules(),
        ),
    ),
    "stream-drops": Job(
        "keep the list of nights that have become cheaper",
        [*STREAM_OPTIONS, *PRICING_OPTIONS],
        lambda given, args: rate_streams.track_drops(
            given.rate_stream(),
            given.tables.search_regions,
            args.output,
            args.every,
            given.rules(),
        ),
    ),
    "query": Job(
        "run any ready-made query and write its result",
        ["name", "--format"],
        _write_query,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="stayvalue", description="Hotel prices and the value of loyalty points."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.purpose, description=job.purpose
        )
        subparser.add_argument(
            "--warehouse",
            required=name == "query",
            metavar="FOLDER",
            help="holds the tables that no option names",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="receives the job's tables",
        )
        for option in job.options:
            subparser.add_argument(option, **OPTIONS[option])
        unused_options = OPTIONS.keys() - job.options
        subparser.set_defaults(
            **{
                flag.strip("-").replace("-", "_"): OPTIONS[flag].get("default")
                for flag in unused_options
            }
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stayvalue").setLevel(logging.INFO)
    spark = spark or build_session()
    table_overrides = (
        {"brand_chains": scan_csv(spark, args.brands, schemas.BRAND_CHAINS)}
        if args.brands
        else {}
    )
    JOBS[args.job].run(
        JobInputs(Warehouse(spark, args.warehouse, **table_overrides), args), args
    )
