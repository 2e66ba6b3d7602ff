"""Queries that build a table from an initial load and then apply an incremental load."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.jobs import loads
from stayvalue.operators.offers import build_rates
from stayvalue.operators.rates import get_flexible_offers
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse

# Rates stored before these timestamps make up the initial load.
PRICES_CUTOFF = datetime(2021, 3, 12, tzinfo=UTC)
REPORT_CUTOFF = datetime(2021, 3, 26, tzinfo=UTC)
# Rates with a check-in date before this cutoff are archived.
RETIRE_BEFORE = date(2021, 9, 1)


def _split_at_cutoff(rates: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("stored_at") < cutoff
    return rates.filter(is_before_cutoff), rates.filter(~is_before_cutoff)


def _flag_second_load(df: DataFrame, flag_column: str) -> DataFrame:
    return df.withColumn(flag_column, F.col("load_id") == "second").drop("load_id")


def merge_new_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge offers from the responses into the stored flattened rates and return the deduplicated result."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "merge")
    loads.merge_rates(get_flexible_offers(warehouse.room_rates), output, "first")
    return _flag_second_load(
        loads.merge_rates(build_rates(warehouse.offer_responses), output, "second"),
        "inserted",
    )


def upsert_latest_prices(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = PRICES_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest price per hotel night. Late-arriving and replayed rows never overwrite newer prices."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "prices")
    first_batch, second_batch = _split_at_cutoff(warehouse.room_rates, cutoff)
    loads.upsert_prices(first_batch, warehouse.search_regions, output)
    return loads.upsert_prices(second_batch, warehouse.search_regions, output)


def refresh_redemption_report(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = REPORT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored report, recomputing values only for hotels affected by the new load."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "refresh")
    first_batch, second_batch = _split_at_cutoff(warehouse.room_rates, cutoff)
    loads.refresh_report(warehouse, first_batch, output, "first")
    return _flag_second_load(
        loads.refresh_report(warehouse, second_batch, output, "second"), "refreshed"
    )


def retire_past_rates(
    spark: SparkSession,
    folder: str,
    cutoff: date = RETIRE_BEFORE,
    output: str | None = None,
) -> DataFrame:
    """Archive past rates as nightly prices and return before and after row counts per region and date."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "retire")
    for load_id, batch in zip(
        ("first", "second"),
        _split_at_cutoff(warehouse.room_rates, PRICES_CUTOFF),
        strict=True,
    ):
        loads.append_rates(batch, f"{output}/rate_log", load_id)
    return loads.archive_rates(
        warehouse.search_regions,
        f"{output}/rate_log",
        f"{output}/archived_nights",
        cutoff,
    )
