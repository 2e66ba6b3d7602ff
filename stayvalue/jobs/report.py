"""Publish the redemption report, either from a valuation or end to end from raw inputs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayvalue.distributed.ordered import with_row_numbers
from stayvalue.jobs.catalog import build_property_table
from stayvalue.jobs.collect import build_rates_table
from stayvalue.operators.tables import column_profiles
from stayvalue.operators.values import duplicate_keys
from stayvalue.schemas import HOTEL_KEY, PROPERTIES, RATES, REPORT_HEADINGS
from stayvalue.session import run_concurrently
from stayvalue.sources.csv import scan_csv
from stayvalue.sources.folders import glob_escape, materialize
from stayvalue.sources.html import html_row, html_writer, write_html_table
from stayvalue.sources.published import PublishedOutput, store
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules, Valuation

log = logging.getLogger(__name__)

REPORT_OUTPUTS = ("report", "html", "duplicate_keys")


def _render_html_rows(report: DataFrame) -> DataFrame:
    return report.select(
        "value", html_row(report.schema[name] for name in REPORT_HEADINGS).alias("html")
    )


def make_html_writer(report: DataFrame) -> Callable[[str], None]:
    """Return a function that writes the report to a new directory as an HTML table, highest value first."""
    return html_writer(
        _render_html_rows(report), REPORT_HEADINGS.values(), [F.desc("value"), "html"]
    )


def publish_html(report: DataFrame, output: str) -> DataFrame:
    """Write the report to ``html``, highest value first, and return its rows with their ``line_no``."""
    lines = with_row_numbers(
        materialize(_render_html_rows(report), "lines"),
        [F.desc("value"), "html"],
        "line_no",
    )
    write_html_table(lines, f"{output}/html", REPORT_HEADINGS.values(), ["line_no"])
    return lines


def publish_report(
    valuation: Valuation, output: str, label: str | None = None
) -> DataFrame:
    """Write the ``report`` table, its ``html`` rendering and the ``duplicate_keys`` audit table.

    The mean point value and a profile of the report's columns are observed during the writes and logged.
    """
    spark = valuation.tables.spark
    summary_obs = Observation()
    profile_obs = Observation()
    metrics = F.expr("count(value) AS rows"), F.expr(
        "avg(rint(value * 100)) / 100 AS mean"
    )
    matched = materialize(valuation.matched.observe(summary_obs, *metrics), "matched")
    report = valuation.report_from(matched).drop(*HOTEL_KEY)
    stored, *_ = run_concurrently(
        spark,
        lambda: store(
            report.observe(profile_obs, column_profiles(report).alias("columns")),
            f"{output}/report",
            label,
        ),
        lambda: PublishedOutput(spark, f"{output}/html").publish(
            make_html_writer(report), label
        ),
        lambda: store(duplicate_keys(matched), f"{output}/duplicate_keys", label),
    )
    log.info(
        "a point is worth %(mean)s cents on average, over %(rows)d rows before exclusions",
        summary_obs.get,
    )
    profiles = profile_obs.get["columns"]
    log.info(
        "the report has %d rows, in %s/report and %s/html",
        profiles[0].row_count,
        output,
        output,
    )
    for profile in profiles:
        log.info(
            "  %s (%s): %d non-null",
            profile.column_name,
            profile.data_type,
            profile.non_null_count,
        )
    return stored


def run_from_raw(
    tables: Warehouse,
    responses: DataFrame,
    files: DataFrame,
    output: str,
    run_id: str,
    rules: Rules = Rules(),
) -> DataFrame:
    """Build the rates and properties as CSV, and publish the report from those two outputs.

    Each stage publishes its main output last, labelled with ``run_id``. Restarting with the same id reuses
    completed stages and reruns the rest. A new id reruns every stage.
    """
    spark = tables.spark

    def try_resume(name: str) -> bool:
        if resumed := PublishedOutput(spark, f"{output}/{name}").resume(run_id):
            log.info("run %s has already written %s/%s", run_id, output, name)
        return resumed

    def read_or_build_csv(
        name: str, schema: StructType, build: Callable[[], DataFrame]
    ) -> DataFrame:
        return (
            scan_csv(spark, glob_escape(f"{output}/{name}"), schema)
            if try_resume(name)
            else build()
        )

    if all(map(try_resume, REPORT_OUTPUTS)):
        return spark.read.parquet(glob_escape(f"{output}/report"))
    rates, properties = run_concurrently(
        spark,
        lambda: read_or_build_csv(
            "rates", RATES, lambda: build_rates_table(responses, output, run_id, rules)
        ),
        lambda: read_or_build_csv(
            "properties",
            PROPERTIES,
            lambda: build_property_table(tables, files, output, run_id, rules),
        ),
    )
    return publish_report(
        Valuation(tables, rates=rates, properties=properties, rules=rules),
        output,
        run_id,
    )
