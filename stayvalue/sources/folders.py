"""Scratch space and directory utilities for the cluster's shared file system."""

import logging
import posixpath
import random
import tempfile
import uuid
from functools import cache
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Paths written by this run. No other paths are ever deleted.
_MADE_HERE: set[str] = set()
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _hadoop_path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


def _resolve_hadoop_path(context: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_path_class(context)(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame, probes: int = 64) -> int:
    """Estimate the total size in bytes of the input files of ``df`` by sampling at most ``probes`` of them."""
    paths = sorted(df.inputFiles())
    sampled_paths = random.Random(0).sample(paths, min(probes, len(paths)))
    return (
        sum(size(df.sparkSession, unquote(path)) for path in sampled_paths)
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    fs.mkdirs(hadoop_path)


def register_written_path(path: str) -> str:
    """Record ``path`` as written by this run and return it."""
    _MADE_HERE.add(path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, target)
    if fs.exists(hadoop_path) or not fs.rename(
        _hadoop_path_class(spark.sparkContext)(source), hadoop_path
    ):
        raise OSError(f"cannot move {source} to {target}")
    if posixpath.dirname(source) in _MADE_HERE:
        register_written_path(target)


def delete_or_archive(spark: SparkSession, path: str, keep_in: str) -> None:
    """Delete superseded output if this run wrote it; otherwise archive it in ``keep_in``."""
    if path in _MADE_HERE:
        _MADE_HERE.remove(path)
        fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
        fs.delete(hadoop_path, True)
    else:
        ensure_directory(spark, keep_in)
        move(spark, path, f"{keep_in}/{posixpath.basename(path)}")
        log.debug("keeping %s of an earlier run in %s", path, keep_in)


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark.sparkContext, f"{glob_escape(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def _checkpoint_root(spark: SparkSession) -> str | None:
    """Return the session's shared checkpoint directory, which may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if (
        not root
        and context.master != "local"
        and not context.master.startswith("local[")
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root


@cache
def _create_run_directory(context: SparkContext, root: str | None) -> str:
    """Create a directory for this run under ``root``. It is deleted when the application exits."""
    folder = (
        f"{(root or tempfile.gettempdir()).rstrip('/')}/stayvalue-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is cleaned up when the application exits."""
    return f"{_create_run_directory(spark.sparkContext, _checkpoint_root(spark))}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch space and return a scan of the result.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _SCRATCH_TABLES[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _SCRATCH_TABLES.pop(table, None):
            fs, hadoop_path = _resolve_hadoop_path(
                table.sparkSession.sparkContext, path
            )
            fs.delete(hadoop_path, True)


def replace_materialized(table: DataFrame, df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as the next iteration's state and release ``table``, the previous state."""
    next_table = materialize(df, purpose)
    release(table)
    return next_table
