"""Generic DataFrame utilities for cleaning, unioning and profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stayvalue.functions.parsing import finite, non_empty
from stayvalue.schemas import DOUBLE, TEXT


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Normalize missing values by replacing empty strings, NaN and infinities with null."""
    cleaners = {TEXT: non_empty, DOUBLE: finite}
    return df.withColumns(
        {
            field.name: cleaners[field.dataType](field.name)
            for field in df.schema
            if field.dataType in cleaners
        }
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def column_profiles(df: DataFrame) -> Column:
    """Build an aggregate expression over ``df`` that returns the ``profile_table`` rows as an array of structs."""

    def profile_column(position: int, field: StructField) -> Column:
        value_expr = (
            f"nanvl(`{field.name}`, NULL)"
            if field.dataType == DOUBLE
            else f"`{field.name}`"
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr(f"{position} AS position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count({value_expr}) AS non_null_count"),
        )

    return F.array(
        *(
            profile_column(position, field)
            for position, field in enumerate(df.schema, start=1)
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and count of non-null, non-NaN values."""
    return df.agg(column_profiles(df).alias("columns")).select(F.inline("columns"))
