"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` distinct rows, deterministically by row content and ``seed``."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(max(total_rows, 1)))
    # Filter first so the task that applies the limit does not receive max_rows rows from every partition.
    return (
        df.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
