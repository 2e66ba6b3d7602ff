"""Data quality checks on the inputs and reports on records excluded from the valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.analysis import quality
from stayvalue.jobs.collect import validate_rates
from stayvalue.operators.tables import profile_table, union_batches
from stayvalue.sources.folders import new_scratch_path
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Valuation


def profile_input_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row counts, column types and missing values in the rates and catalogue tables."""
    tables = Warehouse(spark, folder)
    input_dfs = {"room_rates": tables.room_rates, "hotel_catalog": tables.hotel_catalog}
    return union_batches(
        *(
            profile_table(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in input_dfs.items()
        )
    )


def validate_rate_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that the valuation would drop or misprice, and count violations per search code."""
    tables = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "validation")
    return validate_rates(tables.room_rates, tables.search_regions, output)


def rate_label_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per rate label and flag flexible rates that the exact-match filter misses."""
    return quality.audit_rate_labels(Warehouse(spark, folder).room_rates)


def report_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows after each pipeline stage, from raw rates to the report."""
    return quality.count_rows_by_stage(Valuation.of(spark, folder))


def unvalued_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collected listings that have no point value, with the reason for each."""
    return quality.unvalued_listings(Valuation.of(spark, folder))


def unpriced_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the US and Canadian properties with no matching rates, with the reason for each."""
    valuation = Valuation.of(spark, folder)
    return quality.unpriced_properties(
        valuation.properties, valuation.normalized, valuation.tables.brand_chains
    )


def phone_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find hotel keys that combine prices from multiple addresses, e.g. through a central booking number."""
    return quality.find_key_collisions(Valuation.of(spark, folder).normalized)


def unconverted_currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Find hotel keys that may be misvalued because their nightly prices depend on unconverted currencies."""
    return quality.compute_currency_exposure(Valuation.of(spark, folder).normalized)
