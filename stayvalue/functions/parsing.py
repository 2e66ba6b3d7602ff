"""Parse untrusted text and numbers into typed values, returning null for invalid input."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept "5d", "0x1p3" and "2021-5".
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def as_column(col_or_name: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def finite(number: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every price."""
    return F.when(F.abs(number) <= sys.float_info.max, as_column(number))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number. Surrounding whitespace is allowed."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_count(text: Column | str) -> Column:
    """Parse an integer: ``2`` and ``2.0`` give 2, ``2.5`` gives null."""
    return F.when(
        as_column(text).try_cast("double") % 1 == 0, parse_number(text).try_cast("int")
    )


def parse_category(text: Column | str) -> Column:
    """Parse an award category, truncating any fractional part: ``5.0`` and ``5.9`` give 5."""
    return parse_number(text).try_cast("int")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
