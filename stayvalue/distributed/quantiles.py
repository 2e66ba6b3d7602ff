"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task, but a quantile depends
only on the values around its rank. For an oversized group, repeated histogram passes find a narrow
bracket around each rank, and values outside the brackets are clamped to a bracket boundary. This
preserves the ordering, and therefore the quantiles, while leaving few distinct values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stayvalue.distributed.groups import salted_join
from stayvalue.sources.folders import materialize, release, replace_materialized

MAX_VALUES_PER_TASK = 100_000
NUM_HISTOGRAM_BINS = 1024
# Brackets are broadcast for up to this many oversized groups. Above that, a salted join is used.
BROADCAST_GROUPS = 20_000


def prepare_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[float],
    weight: str | None = None,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> tuple[DataFrame, Column]:
    """Return ``df`` prepared for grouping by ``keys``, and the quantile aggregate to apply to it.

    The aggregate is an array of linearly interpolated quantiles of ``value``, one per fraction.
    Null values are ignored, and each row counts ``weight`` times. Values must be finite and keys
    non-null. ``df`` is scanned more than once, so it should be materialized.
    """
    keys, frequency = list(keys), F.col(weight) if weight else F.lit(1)
    non_null = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_value"), frequency.alias("_weight")
    )
    oversized = (
        non_null.groupBy(*keys)
        .agg(*_count_min_max_aggregates(), F.sum("_weight").alias("_total"))
        .filter(f"_rows > {max_values_per_task} AND _low < _high")
    )
    observation = Observation()
    oversized = materialize(
        oversized.observe(observation, F.count("*").alias("groups")), "sizes"
    )
    num_oversized_groups = observation.get["groups"]
    if not num_oversized_groups:
        release(oversized)
        return df, F.percentile(value, list(fractions), frequency)

    def join_brackets(
        left: DataFrame, group_brackets: DataFrame, how: str
    ) -> DataFrame:
        if num_oversized_groups <= BROADCAST_GROUPS:
            return left.join(F.broadcast(group_brackets), keys, how)
        return salted_join(left, group_brackets, keys, left.columns, how)

    brackets = oversized.withColumn(
        "_fraction", F.explode(F.lit([float(fraction) for fraction in set(fractions)]))
    )
    brackets = brackets.selectExpr(
        *keys, "_fraction * (_total - 1) AS _rank", "_rows", "_low", "_high"
    )
    brackets = _narrow_brackets(
        non_null,
        replace_materialized(oversized, brackets, "brackets"),
        keys,
        max_values_per_task,
        join_brackets,
    )

    group_brackets = brackets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_low", "_high"))).alias("_brackets")
    )
    bounds = [F.get("_brackets", index) for index in range(len(fractions))]
    candidates = [
        F.when(F.col(value) >= bound["_low"], F.least(value, bound["_high"]))
        for bound in bounds
    ]
    clamped = F.when(
        F.col(value).isNotNull(), F.greatest(bounds[0]["_low"], *candidates)
    )
    prepared = (
        join_brackets(df, group_brackets, "left")
        .withColumn("_bracketed", F.coalesce(clamped, value))
        .drop("_brackets")
    )
    return prepared, F.percentile("_bracketed", list(fractions), frequency)


def _count_min_max_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _narrow_brackets(
    values: DataFrame,
    brackets: DataFrame,
    keys: list[str],
    max_values_per_task: int,
    join_brackets: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Narrow each bracket to the histogram bin containing its rank, repeating until none is oversized."""
    is_oversized = f"_rows > {max_values_per_task} AND _low < _high"
    bin_window = Window.partitionBy(*keys, "_rank").orderBy("_bin")
    while not brackets.filter(is_oversized).isEmpty():
        bins = (
            join_brackets(values, brackets.filter(is_oversized), "inner")
            .groupBy(
                *keys,
                "_rank",
                F.width_bucket("_value", "_low", "_high", NUM_HISTOGRAM_BINS).alias(
                    "_bin"
                ),
            )
            .agg(*_count_min_max_aggregates(), F.sum("_weight").alias("_weight"))
            .withColumn("_through", F.sum("_weight").over(bin_window))
            .filter("_through > floor(_rank) AND _through - _weight <= ceil(_rank)")
        )
        # A rank between two bins is bounded by the maximum of the first and the minimum of the second.
        narrowed = bins.groupBy(*keys, "_rank").agg(
            F.expr("IF(count(*) = 1, max(_rows), 0) AS _rows"),
            F.expr("least(min(_high), max(_low)) AS _low"),
            F.expr("greatest(min(_high), max(_low)) AS _high"),
        )
        brackets = replace_materialized(
            brackets,
            brackets.filter(f"NOT ({is_oversized})").unionByName(narrowed),
            "brackets",
        )
    return brackets
