"""Read input tables by name from a warehouse directory, using their declared schemas."""

import logging
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayvalue import defaults, schemas
from stayvalue.sources.csv import scan_csv
from stayvalue.sources.folders import exists
from stayvalue.sources.stored import resolve_data_paths

log = logging.getLogger(__name__)


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, a Parquet directory or an ``AppendTable``."""
    return spark.read.schema(schema).parquet(*resolve_data_paths(spark, path))


def spread(documents: DataFrame) -> DataFrame:
    """Repartition so parsing uses every core. Skip the shuffle if there are already enough partitions."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= parallelism
        else documents.repartition(parallelism)
    )


class Warehouse:
    """A directory that stores each input table as ``NAME.parquet``, with ``NAME.csv`` as a fallback.

    Tables are loaded lazily, so the directory only needs the ones a job reads. The award chart, search
    regions, exclusions and award calendar have defaults. DataFrames passed by table name in ``given``
    take precedence and can be used with or without a directory.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **given: DataFrame
    ):
        self.spark = spark
        self.folder = folder and str(folder).rstrip("/")
        self._given = given

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        if self.folder is None:
            raise ValueError(
                f"the table {name} is needed, and there is no warehouse folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"

    def _has(self, file: str) -> bool:
        return self.folder is not None and exists(self.spark, f"{self.folder}/{file}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if not self._has(f"{name}.parquet"):
            if self._has(f"{name}.csv"):
                return scan_csv(self.spark, f"{self.folder}/{name}.csv", schema)
            if name in defaults.TABLES:
                log.info(
                    "there is no table %s, so its default of %d rows applies",
                    name,
                    len(defaults.TABLES[name]),
                )
                rows = [
                    dict(zip(schema.names, row, strict=True))
                    for row in defaults.TABLES[name]
                ]
                return self.spark.createDataFrame(
                    pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
                )
        return scan_parquet(self.spark, self.path(name), schema)

    @cached_property
    def room_rates(self) -> DataFrame:
        """One row per observed offer, before filtering and deduplication."""
        return self._read("room_rates", schemas.ROOM_RATES)

    @cached_property
    def daily_rates(self) -> DataFrame:
        """Like ``room_rates``, but collected for consecutive check-in dates."""
        return self._read("daily_rates", schemas.ROOM_RATES)

    @cached_property
    def award_calendar(self) -> DataFrame:
        """One row per notice assigning a hotel's date range to an award chart tier."""
        return self._read("award_calendar", schemas.AWARD_CALENDAR)

    @cached_property
    def offer_responses(self) -> DataFrame:
        """One row per stored search response. Rows with the same id are duplicates."""
        return spread(self._read("offer_responses", schemas.RESPONSES))

    @cached_property
    def hotel_catalog(self) -> DataFrame:
        """One row per property worldwide, before enrichment."""
        return self._read("hotel_catalog", schemas.CATALOG)

    @cached_property
    def catalog_files(self) -> DataFrame:
        """One row per KML file in a catalog export."""
        return spread(self._read("catalog_files", schemas.CATALOG_FILES))

    @cached_property
    def search_regions(self) -> DataFrame:
        """One row per search code, with its region and center point."""
        return self._read("search_regions", schemas.SEARCH_REGIONS)

    @cached_property
    def search_dates(self) -> DataFrame:
        """The check-in dates sampled for a collection run."""
        return self._read("search_dates", schemas.SEARCH_DATES)

    @cached_property
    def award_chart(self) -> DataFrame:
        """One row per award category, with its nightly cost in points."""
        return self._read("award_chart", schemas.AWARD_CHART)

    @cached_property
    def brand_chains(self) -> DataFrame:
        """One row per brand, with its chain code and whether it is included in searches."""
        return self._read("brand_chains", schemas.BRAND_CHAINS)

    @cached_property
    def excluded_hotels(self) -> DataFrame:
        """Names of hotels manually excluded from the report."""
        return self._read("excluded_hotels", schemas.EXCLUDED_HOTELS)
