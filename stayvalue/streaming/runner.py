"""Helpers for reading tables as streams and writing streams to tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayvalue.sources.folders import glob_escape, is_file
from stayvalue.sources.stored import CommitDirectory


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file stream source requires a directory or a glob pattern.
        parent, separator, filename = path.rpartition("/")
        path = f"{glob_escape(parent)}{separator}{{{glob_escape(filename)}}}"
    return reader.parquet(path)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side first. ``current_timestamp`` identifies the batch: it is constant within a batch and across replays.
    """
    grouped = df.withColumn("_batch", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(F.expr("min(_batch) = max(_batch) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully evaluate a batch, then unpersist it on exit.

    A streaming query commits its state only when the batch is consumed. That must happen even when a
    replay finds the batch's output already written.
    """
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def run_stream(
    df: DataFrame,
    table: CommitDirectory,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and a label that is stable across replays.

    Without ``every``, process all available data and return. With a trigger interval such as
    ``"1 minute"``, run until stopped. In both cases the query resumes from the checkpoint stored
    in the directory of ``table``.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"batch{batch_id}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
