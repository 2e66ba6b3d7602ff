"""Helpers for running NumPy and Arrow code over text in batches of roughly equal byte size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayvalue.session import set_default_batch_limit

BATCH_BYTES = 2 << 20
# Added to each row's text size, so that batches of very short texts have a bounded row count.
ROW_OVERHEAD_BYTES = 512


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id column as ``doc_id`` and the sanitized text column as ``text``."""
    return docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        sanitize_text(quoted_col(text_col)).alias("text"),
    )


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split rows into slices of similar byte size. No slice exceeds ``batch_bytes`` by more than its first text."""
    if not len(texts):
        return []
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    split_points = np.linspace(
        0, end_offsets[-1], -(-end_offsets[-1] // batch_bytes) + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(end_offsets, split_points, side="right")).tolist()
        )
    ]


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows with a ``text`` column. It must return the ``schema`` columns keyed by name."""
    set_default_batch_limit(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
                # Python workers are reused and would otherwise retain their peak memory allocation.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to batches of sanitized text as an Arrow UDF. It must return one value per text."""
    set_default_batch_limit(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield func(texts[row_slice])

    return process_batches(sanitize_text(text))


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def from_byte_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
