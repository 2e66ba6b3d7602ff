"""Ranks, row numbers, lags and as-of joins that avoid sorting an entire group in one task.

Each group is range-partitioned into blocks along its sort order. Blocks are sorted independently, and
only one or two rows per block are shuffled together to propagate results across block boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.sources.folders import materialize

BLOCK_SECONDS = 600
# Numeric blocks are log-scaled, each about 3% wide, so even the full range of doubles needs few blocks.
BLOCKS_PER_LOG_UNIT = 32
COPIES_PER_RUN = 100_000


def _time_block(time_col: str) -> Column:
    return F.floor(F.unix_seconds(time_col) / BLOCK_SECONDS)


def _log_scale_block(number: str) -> Column:
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * BLOCKS_PER_LOG_UNIT)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Column,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace ``value_col`` with its running ``agg_func``. ``block`` must be non-decreasing along ``order_by``."""
    with_block_df = df.withColumns({"_block": block, "_is_row": F.lit(True)})
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes_df = (
        with_block_df.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_blocks_window),
                "_is_row": F.lit(False),
            }
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", order_by)
    return (
        with_block_df.unionByName(block_prefixes_df, allowMissingColumns=True)
        .withColumn(value_col, agg_func(value_col).over(block_window))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value: str, rank_col: str
) -> DataFrame:
    """Add each row's rank in its group by descending ``value``, as SQL ``RANK`` does. Keys and values must not be null.

    Only the distinct values are sorted. With empty ``keys``, all rows are ranked as one group.
    """
    counts_df = df.groupBy(*keys, value).agg(
        F.count("*").alias("_equal"), F.count("*").alias("_at_least")
    )
    counts_df = _with_running_aggregate(
        counts_df, keys, -_log_scale_block(value), F.desc(value), "_at_least", F.sum
    )
    return df.join(
        counts_df.selectExpr(*keys, value, f"_at_least - _equal + 1 AS {rank_col}"),
        [*keys, value],
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], number: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must be a total order over distinct rows."""
    # Duplicates would all land in one range partition, so run-length encode them into runs with distinct sort keys.
    runs_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.expr(f"explode(sequence(1, _copies, {COPIES_PER_RUN}))")
        )
    )
    sorted_df = materialize(
        runs_df.repartitionByRange(*order_by, "_first")
        .sortWithinPartitions(*order_by, "_first")
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(_first, least(_first + {COPIES_PER_RUN - 1}, _copies)))"
            ),
        )
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        ),
        "sorted",
    )
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .selectExpr("_range", "sum(_rows) OVER (ORDER BY _range) - _last_id AS _offset")
    )
    return sorted_df.join(offsets_df, "_range").select(
        F.expr("_id + _offset").alias(number), *df.columns
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding row. Timestamps must be unique per group."""
    current_row = F.struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    lagged_df = df.withColumn("_block", _time_block(time_col)).withColumns(
        {
            "previous": F.lag(current_row).over(block_window),
            "_next": F.lead(time_col).over(block_window),
        }
    )
    # Move each block's first and last rows into a shared null block to compute the lag across block boundaries.
    return (
        lagged_df.withColumn(
            "_block", F.expr("IF(previous IS NULL OR _next IS NULL, NULL, _block)")
        )
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current_row).over(block_window))
        )
        .drop("_block", "_next")
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest ``event`` in its group at or before its ``time_col``.

    ``events_df`` has ``keys``, ``time_col`` and an ``event`` struct; timestamp ties go to the greatest event.
    With ``forward``, the earliest event at or after is used, and ties go to the smallest. Unmatched rows
    get null. Rows and events are unioned into a single timeline to avoid a range join.
    """
    if forward:
        agg_func = F.min
        order_by = F.desc(time_col)
        block = -_time_block(time_col)
    else:
        agg_func = F.max
        order_by = F.asc(time_col)
        block = _time_block(time_col)
    timeline_df = (
        events_df.select(*keys, time_col, F.struct(time_col, "event").alias("_stamped"))
        .unionByName(df.select(*keys, time_col), allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(agg_func("_stamped").alias("_stamped"))
    )
    filled_df = _with_running_aggregate(
        timeline_df, keys, block, order_by, "_stamped", agg_func
    )
    return df.join(
        filled_df.select(*keys, time_col, "_stamped.event"), [*keys, time_col], "left"
    )
