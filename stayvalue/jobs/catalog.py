"""Jobs that build the properties table from KML exports and keep the stored catalog up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.analysis.catalog import find_rejected_records
from stayvalue.operators.properties import (
    EDITION_ORDER,
    enrich_properties,
    is_identified,
    get_latest_placemarks,
    expand_placemark_values,
)
from stayvalue.schemas import CATALOG, PROPERTIES
from stayvalue.sources.csv import scan_csv, write_csv
from stayvalue.sources.folders import glob_escape, materialize
from stayvalue.sources.kml import scan_placemarks
from stayvalue.sources.published import store
from stayvalue.sources.stored import UpsertTable
from stayvalue.sources.warehouse import Warehouse
from stayvalue.valuation import Rules


def _parse_and_quarantine_files(files: DataFrame, output: str) -> DataFrame:
    """Parse the files once, and quarantine the malformed ones in ``broken_files``."""
    parsed = materialize(scan_placemarks(files), "placemarks")
    malformed = parsed.filter("broken_kml IS NOT NULL").selectExpr(
        "file_id", "exported_at", "broken_kml AS kml"
    )
    store(malformed, f"{output}/broken_files")
    return parsed


def build_property_table(
    tables: Warehouse,
    files: DataFrame,
    output: str,
    label: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write the in-scope properties from all files, enriched with points and chain codes, to ``properties`` as CSV."""
    placemarks = expand_placemark_values(
        _parse_and_quarantine_files(files, output)
    ).select(*CATALOG.names)
    properties = enrich_properties(
        placemarks, tables.award_chart, tables.brand_chains, rules.property_countries
    )
    return scan_csv(
        tables.spark,
        glob_escape(write_csv(properties, f"{output}/properties", label)),
        PROPERTIES,
    )


def validate_exports(tables: Warehouse, files: DataFrame, output: str) -> DataFrame:
    """Write all validation failures for the files and their placemarks to ``rejects``."""
    return store(
        find_rejected_records(
            _parse_and_quarantine_files(files, output),
            tables.award_chart,
            tables.brand_chains,
        ),
        f"{output}/rejects",
    )


def upsert_catalog(initial: DataFrame, files: DataFrame, output: str) -> DataFrame:
    """Upsert placemarks into ``catalog`` by hotel id, seeding the table from ``initial`` if it does not exist.

    Each row records its source placemark and is only overwritten by a newer one, so stale and
    replayed files have no effect. Malformed files and invalid placemarks accumulate in
    ``catalog_quarantine``, with their raw text and values.
    """
    if not files.filter("exported_at IS NULL").isEmpty():
        raise ValueError(
            "every file needs an export time: name one, or put its date (YYYY-MM-DD) in the path"
        )
    table = UpsertTable(files.sparkSession, f"{output}/catalog", ["hotel_id"])
    if not table.current():
        null_lineage_cols = [
            "timestamp(NULL) AS exported_at",
            "bigint(NULL) AS file_id",
            "int(NULL) AS position",
        ]
        table.replace(
            initial.selectExpr(*CATALOG.names, "'kept' AS action", *null_lineage_cols)
        )

    parsed = materialize(scan_placemarks(files), "placemarks")
    placemarks = expand_placemark_values(parsed)
    invalid = parsed.join(
        placemarks.filter(~is_identified()), ["file_id", "position"], "left_semi"
    )
    quarantine = UpsertTable(
        files.sparkSession, f"{output}/catalog_quarantine", ["file_id"]
    )
    quarantine.upsert(invalid.unionByName(parsed.filter("broken_kml IS NOT NULL")))

    version = F.struct(*EDITION_ORDER)
    stored_versions = (
        table.read(near=placemarks)
        .groupBy("hotel_id")
        .agg(F.max(version).alias("stored_edition"))
    )
    table.upsert(
        get_latest_placemarks(placemarks)
        .join(stored_versions, "hotel_id", "left")
        .filter(F.isnull("stored_edition") | (version > F.col("stored_edition")))
        .selectExpr(
            *CATALOG.names,
            "IF(stored_edition IS NULL, 'inserted', 'updated') AS action",
            *EDITION_ORDER,
        )
    )
    return table.read().drop("file_id", "position")
