"""IQR and standard-deviation tests for high price outliers.

Low prices are never flagged, because a night with a low cash price can still be booked with points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayvalue.functions.parsing import as_column

# Outlier thresholds above the mean, in interquartile ranges and in standard deviations.
IQR_WIDTH, SIGMA_WIDTH = 1.5, 3.0
# Exceeding a bound by less than this is treated as floating-point error.
FLOAT_TOLERANCE = 1e-6


def _exceeds_bound(price: Column | str, bound: Column) -> Column:
    return F.when(as_column(price) - bound >= FLOAT_TOLERANCE, 1).otherwise(0)


def whisker_bounds(
    mean: Column | str,
    q1: Column | str,
    q3: Column | str,
    k: Column | float = IQR_WIDTH,
) -> tuple[Column, Column]:
    """Return the lower and upper whiskers. They are offset from the mean rather than from the quartiles."""
    margin = (as_column(q3) - as_column(q1)) * k
    return as_column(mean) - margin, as_column(mean) + margin


def iqr_outlier(price: Column | str, upper_whisker: Column | str) -> Column:
    """Return 1 if the price is above the upper whisker, otherwise 0. Null inputs give 0."""
    return _exceeds_bound(price, as_column(upper_whisker))


def sigma_outlier(
    price: Column | str,
    mean: Column | str,
    std: Column | str,
    k: Column | float = SIGMA_WIDTH,
) -> Column:
    """Return 1 if the price is over ``k`` standard deviations above the mean, otherwise 0. Null inputs give 0."""
    return _exceeds_bound(price, as_column(mean) + as_column(std) * k)
