"""CSV import and export in the common dialect: a header row, quotes escaped by doubling and untrimmed values."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stayvalue.schemas import DOUBLE, INT, TEXT
from stayvalue.sources.folders import materialize
from stayvalue.sources.published import PublishedOutput, store

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so files are not splittable. Small files preserve read parallelism.
ROWS_PER_FILE = 500_000
RAW_ROW_COLUMN = "raw_row"


def make_csv_writer(rows: DataFrame) -> Callable[[str], None]:
    """Return a function that writes ``rows`` as CSV to a new directory."""
    return rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv


def write_csv(rows: DataFrame, path: str, label: str | None = None) -> str:
    """Overwrite the CSV table in the directory ``path`` and return that path."""
    return PublishedOutput(rows.sparkSession, path).publish(
        make_csv_writer(rows), label
    )


def _build_integer_checks(schema: StructType) -> dict[str, str]:
    """Map each integer column to a SQL predicate that checks its value casts losslessly to INT."""
    return {
        field.name: f"try_cast({field.name} AS INT) <=> {field.name}"
        for field in schema
        if field.dataType == INT
    }


def _read(
    spark: SparkSession, path: str, fields: list[StructField], **options: str
) -> DataFrame:
    # Read integers as doubles: DataFrame libraries write "35000.0" when an integer column contains nulls.
    read_schema = StructType(
        [
            StructField(field.name, DOUBLE) if field.dataType == INT else field
            for field in fields
        ]
    )
    return (
        spark.read.schema(read_schema)
        .options(**CSV_OPTIONS, **options, multiLine=True, enforceSchema=False)
        .csv(str(path))
    )


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, failing on any header, row or value that does not match ``schema``."""
    integer_casts = {
        name: F.expr(
            f"IF({check}, try_cast({name} AS INT), raise_error('{name} is not whole: ' || {name}))"
        )
        for name, check in _build_integer_checks(schema).items()
    }
    return _read(spark, path, schema.fields, mode="FAILFAST").withColumns(integer_casts)


def load_csv(
    spark: SparkSession, path: str, schema: StructType, rejects_path: str
) -> DataFrame:
    """Read the CSV rows that match ``schema``. Invalid rows are counted and quarantined in ``rejects_path``.

    Rejected rows retain their parsed values and, unless they only fail an integer check, their text in ``raw_row``.
    """
    fields = [*schema, StructField(RAW_ROW_COLUMN, TEXT)]
    integer_checks = _build_integer_checks(schema)
    rows = materialize(
        _read(spark, path, fields, columnNameOfCorruptRecord=RAW_ROW_COLUMN), "csv"
    )
    is_valid = F.expr(
        " AND ".join([f"{RAW_ROW_COLUMN} IS NULL", *integer_checks.values()])
    )
    if rejected_count := store(rows.filter(~is_valid), rejects_path).count():
        log.warning(
            "set %d unreadable rows of %s aside in %s",
            rejected_count,
            path,
            rejects_path,
        )
    return (
        rows.filter(is_valid)
        .withColumns({name: F.col(name).try_cast(INT) for name in integer_checks})
        .drop(RAW_ROW_COLUMN)
    )
