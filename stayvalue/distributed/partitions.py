"""Repartitioning that keeps the data per task constant as the input grows."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from stayvalue.sources.folders import estimate_input_bytes

# Wide rows take about twenty times as much space in a task's hash table as they do in Parquet.
FILE_BYTES_PER_TASK = 4 << 20


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from the size of its input files.

    Grouping by any superset of these keys then needs no further shuffle. This suits mostly distinct rows,
    where Spark's partial aggregation would hold a whole input split in memory and still shuffle almost all of it.
    Streaming DataFrames and those without input files use the session's number of shuffle partitions.
    """
    if df.isStreaming or not (input_bytes := estimate_input_bytes(df)):
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(input_bytes / FILE_BYTES_PER_TASK)), *keys
    )


def deduplicate_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a DataFrame without nested columns, using ``repartition_by_input_size`` on ``keys``.

    Each Arrow batch is deduplicated first, so that a heavily repeated row does not skew a partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return repartition_by_input_size(
        df.mapInArrow(deduplicate_batches, df.schema), keys
    ).distinct()
