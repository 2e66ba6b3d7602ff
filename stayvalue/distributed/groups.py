"""Salted joins and per-group aggregates that distribute a hot key across many tasks.

Each row is salted by hashing the ``spread_by`` columns. The other side is replicated only to the salts
that occur for its key, so a typical key needs one or two replicas and only hot keys are widely replicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COL = "_salt"
LANE_COL = "_lane"
NUM_SALT_BUCKETS = 1024


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        SALT_COL, F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *figures: Column
) -> DataFrame:
    """Add group-level aggregates to every row, like a window aggregate. Keys must not be null."""
    salted_df = _with_salt(rows, spread_by)
    agg_df = (
        salted_df.groupBy(*keys)
        .agg(*figures, F.collect_set(SALT_COL).alias(SALT_COL))
        .withColumn(SALT_COL, F.explode(SALT_COL))
    )
    # Force a sort-merge join: Spark cannot tell that the aggregate is the smaller side and might broadcast the input.
    return salted_df.join(agg_df.hint("merge"), [SALT_COL, *keys]).drop(SALT_COL)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _replicate_per_salt(
    salted_df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row of ``other`` once per salt of its key. Assumes ``other`` has few rows per key."""
    return salted_df.select(*keys, SALT_COL).distinct().join(other, list(keys))


def _replicate_per_salt_skewed(
    salted_df: DataFrame, other: DataFrame, keys: Sequence[str], *figures: Column
) -> DataFrame:
    """Replicate a possibly skewed ``other`` per salt, hash-partitioning it on ``LANE_COL`` before exploding.

    A key missing from ``other`` gets a null-padded row that still carries the ``figures`` aggregates.
    """
    bucketed_df = other.withColumn(
        LANE_COL, F.pmod(F.xxhash64(*other.columns), F.lit(NUM_SALT_BUCKETS))
    )
    salts_df = (
        salted_df.unionByName(
            bucketed_df.select(*keys, LANE_COL), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            *figures,
            F.collect_set(SALT_COL).alias(SALT_COL),
            F.collect_set(LANE_COL).alias(LANE_COL),
        )
        .filter(F.size(SALT_COL) > 0)
        .withColumn(LANE_COL, F.explode_outer(LANE_COL))
    )
    joined_df = bucketed_df.repartition(
        _get_shuffle_partitions(other), LANE_COL, *keys
    ).join(salts_df.hint("merge"), [LANE_COL, *keys], "right")
    return joined_df.withColumn(SALT_COL, F.explode(SALT_COL))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join skewed ``rows`` to ``other``, which has few rows per key, using salting. ``how`` is inner or left."""
    salted_df = _with_salt(rows, spread_by)
    return salted_df.join(
        _replicate_per_salt(salted_df, other, keys), [SALT_COL, *keys], how
    ).drop(SALT_COL)


def many_to_many_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    figures: Sequence[Column] = (),
) -> DataFrame:
    """Run a salted join where both sides may be skewed, optionally adding per-key aggregates (``figures``) of ``rows``.

    Spark coalesces shuffle partitions by input size, so it would merge the salts of a small input into
    one task regardless of the output size. An explicit partition count prevents this.
    """
    salted_df = _with_salt(rows, spread_by)
    replicated_df = _replicate_per_salt_skewed(salted_df, other, keys, *figures)
    replicated_df = (
        (
            replicated_df.filter(F.isnotnull(LANE_COL))
            if how == "inner"
            else replicated_df
        )
        .drop(LANE_COL)
        .hint("merge")
    )
    return (
        salted_df.repartition(_get_shuffle_partitions(rows), SALT_COL, *keys)
        .join(replicated_df, [SALT_COL, *keys], how)
        .drop(SALT_COL)
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``rank_col``.

    With ``ties``, rows that are equal on ``order_by`` share a rank. Spark applies the limit in each
    task before the shuffle, so hot groups are pruned map-side.
    """
    rank_expr = F.rank() if ties else F.row_number()
    return rows.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(f"{rank_col} <= {n}")


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(rows, keys, order_by, 1, "_place").drop("_place")
