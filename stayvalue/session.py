"""Spark session setup and concurrent execution of independent Spark actions."""

import logging
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which wide projections would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state is never evicted, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("stayvalue").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. Spark buffers each batch for Python off-heap, 64 MB by default."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``512k`` or ``64MB`` to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmg]?)", size.lower()).groups()
    return int(number) << {"": 0, "k": 10, "m": 20, "g": 30}[unit]


def enforce_batch_limit(spark: SparkSession) -> None:
    """Apply ``set_default_batch_limit``, and lower any configured limit that exceeds ``TRANSFER_BYTES``."""
    set_default_batch_limit(spark)
    if (
        _parse_byte_size(current_limit := spark.conf.get(TRANSFER_SETTING))
        > TRANSFER_BYTES
    ):
        log.warning(
            "lowering %s from %s to %d to bound Python's memory",
            TRANSFER_SETTING,
            current_limit,
            TRANSFER_BYTES,
        )
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
