"""Rate collection queries, from planning search requests to building the flexible rates table."""

from pyspark.sql import DataFrame, SparkSession

from stayvalue.jobs import collect
from stayvalue.operators import offers
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse


def plan_search_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Plan a new collection run with one request per sampled check-in date and search code."""
    output = output or new_scratch_path(spark, "plan")
    return collect.plan_requests(Warehouse(spark, folder), output)


def resume_search_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return planned requests with no successful response so that an interrupted run can resume."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "resume")
    return collect.write_pending_requests(warehouse, warehouse.offer_responses, output)


def flatten_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the stored responses to one row per offer, without filtering by rate type or country."""
    return offers.flatten_offers(Warehouse(spark, folder).offer_responses)


def response_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each failed search with its failure type and first error."""
    output = output or new_scratch_path(spark, "failures")
    return collect.write_failed_responses(
        Warehouse(spark, folder).offer_responses, output
    )


def build_rates_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated flexible rates from the stored responses to CSV and read them back."""
    output = output or new_scratch_path(spark, "rates")
    return collect.build_rates_table(Warehouse(spark, folder).offer_responses, output)


def export_flexible_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated flexible rates from ``room_rates`` to CSV and read them back."""
    output = output or new_scratch_path(spark, "export")
    return collect.export_rates(Warehouse(spark, folder).room_rates, output)
