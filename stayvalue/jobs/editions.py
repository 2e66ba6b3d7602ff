"""Publish the rates, properties and report together as one version (an edition) at three fixed paths."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.jobs.report import make_html_writer
from stayvalue.operators.offers import build_rates
from stayvalue.operators.properties import build_properties
from stayvalue.operators.tables import union_batches
from stayvalue.schemas import PROPERTIES, RATES, REPORT_HEADINGS
from stayvalue.session import run_concurrently
from stayvalue.sources.csv import make_csv_writer, scan_csv
from stayvalue.sources.folders import glob_escape
from stayvalue.sources.html import scan_html_table
from stayvalue.sources.published import PublishedOutput
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules, Valuation

log = logging.getLogger(__name__)


def publish_edition(
    tables: Warehouse,
    rates: DataFrame,
    properties: DataFrame,
    output: str,
    rules: Rules = Rules(),
) -> None:
    """Replace the ``rates`` and ``properties`` CSV tables and the HTML ``report`` derived from them.

    All three are staged before any is published, so a failed write leaves the previous edition intact.
    """
    spark = tables.spark
    outputs = [
        PublishedOutput(spark, f"{output}/{name}")
        for name in ("rates", "properties", "report")
    ]
    staged_paths = run_concurrently(
        spark,
        lambda: outputs[0].stage(make_csv_writer(rates.select(*RATES.names))),
        lambda: outputs[1].stage(make_csv_writer(properties.select(*PROPERTIES.names))),
    )
    valuation = Valuation(
        tables,
        rates=scan_csv(spark, glob_escape(staged_paths[0]), RATES),
        properties=scan_csv(spark, glob_escape(staged_paths[1]), PROPERTIES),
        rules=rules,
    )
    staged_paths.append(outputs[2].stage(make_html_writer(valuation.report)))
    for target, staged_path in zip(outputs, staged_paths, strict=True):
        log.info("published %s", target.switch(staged_path))


def publish_from_raw(
    tables: Warehouse,
    responses: DataFrame,
    files: DataFrame,
    output: str,
    rules: Rules = Rules(),
) -> None:
    """Publish an edition from search responses and KML files. Only the brand lookup table must be provided."""
    rates = build_rates(responses, rules.rate_type, rules.rate_countries)
    properties = build_properties(
        files, tables.award_chart, tables.brand_chains, rules.property_countries
    )
    publish_edition(tables, rates, properties, output, rules)


def summarize_edition(spark: SparkSession, output: str) -> DataFrame:
    """Summarize an edition with row counts and means: price by search code, points by brand and value by region."""
    base_path = glob_escape(str(output))
    datasets = {
        "rates": scan_csv(spark, f"{base_path}/rates", RATES).select(
            "search_code", "total"
        ),
        "properties": scan_csv(spark, f"{base_path}/properties", PROPERTIES).select(
            "brand", "standard_points"
        ),
        "report": scan_html_table(spark, f"{base_path}/report", REPORT_HEADINGS).select(
            "region", "value"
        ),
    }
    columns = ["coalesce(section, '') AS section", "double(figure) AS figure"]
    dfs = [
        df.toDF("section", "figure").selectExpr(f"'{name}' AS output", *columns)
        for name, df in datasets.items()
    ]
    aggregates = F.count("*").alias("row_count"), F.avg("figure").alias("mean_figure")
    return union_batches(*dfs).groupBy("output", "section").agg(*aggregates)
