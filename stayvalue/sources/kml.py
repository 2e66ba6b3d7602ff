"""Read KML catalog exports and extract their placemarks."""

import io
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import accumulate, batched, pairwise
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.functions.parsing import non_empty
from stayvalue.session import enforce_batch_limit

XML_ENCODING_PATTERN = rb"""<\?xml[^>]*encoding\s*=\s*["']([\w.-]+)"""
# A document takes about ten times its size as Python objects, so parse and convert it in chunks to bound memory.
PIECE_SIZE, PLACEMARKS_AT_ONCE = 64 << 10, 256


def _placemarks(kml: Column, raw_bytes: bool) -> Column:
    """Parse each document into an array of placemarks, or null if it is not well-formed.

    Spark's XML reader is unsuitable: it cannot match names regardless of namespace prefix, number the
    placemarks within a file, or reject a truncated file as a whole.
    """
    placemark_type = pa.struct({"name": pa.string(), "values": pa.list_(pa.string())})

    def get_zero_copy_buffers(documents: pa.Array) -> list[pa.Buffer]:
        # Slice the data buffer directly: extracting a value from the array would copy it, even as a buffer.
        documents = documents.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = documents.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(documents) + 1, 8 * documents.offset
        )
        return [data[start:end] for start, end in pairwise(bounds.tolist())]

    def iter_chunks(document: pa.Buffer) -> Iterator[bytes | str]:
        source = pa.BufferReader(document)
        if raw_bytes and (encoding_match := re.match(XML_ENCODING_PATTERN, document)):
            source = io.TextIOWrapper(source, encoding_match[1].decode(), newline="")
        while chunk := source.read(PIECE_SIZE):
            yield chunk

    def detach_completed_elements(element: ElementTree.Element) -> ElementTree.Element:
        # Only the last child can still be open. Placemarks are never partially detached.
        completed = ElementTree.Element("holder")
        while len(element) and element.tag.rpartition("}")[2] != "Placemark":
            completed.extend(element[:-1])
            del element[:-1]
            element = element[0]
        return completed

    def iter_subtrees(document: pa.Buffer) -> Iterator[ElementTree.Element]:
        builder = ElementTree.TreeBuilder()
        root = builder.start("holder", {})
        # String columns are already decoded, so ignore the encoding in their XML declaration.
        parser = ElementTree.XMLParser(
            target=builder, encoding=None if raw_bytes else "utf-8"
        )
        for chunk in iter_chunks(document):
            parser.feed(chunk)
            yield detach_completed_elements(root)
        parser.close()
        yield root

    def parse_document(document: pa.Buffer) -> list[pa.Array] | None:
        placemarks = (
            {
                "name": placemark.findtext("{*}name") or None,
                "values": [
                    value.text or None
                    for value in placemark.iterfind("{*}ExtendedData/{*}Data/{*}value")
                ],
            }
            for subtree in iter_subtrees(document)
            for placemark in subtree.iterfind(".//{*}Placemark")
        )
        try:
            return [
                pa.array(batch, placemark_type)
                for batch in batched(placemarks, PLACEMARKS_AT_ONCE)
            ]
        except (ElementTree.ParseError, LookupError, ValueError):
            return None

    @F.arrow_udf("ARRAY<STRUCT<name: STRING, values: ARRAY<STRING>>>")
    def parse_documents(documents: pa.Array) -> pa.Array:
        parsed = [
            parse_document(document) for document in get_zero_copy_buffers(documents)
        ]
        offsets = [0, *accumulate(sum(map(len, batches or [])) for batches in parsed)]
        placemarks = pa.chunked_array(
            [batch for batches in parsed for batch in batches or []], placemark_type
        ).combine_chunks()
        is_malformed = pa.array([batches is None for batches in parsed], pa.bool_())
        return pa.ListArray.from_arrays(offsets, placemarks, mask=is_malformed)

    return parse_documents(kml.cast("binary"))


def scan_kml_files(
    spark: SparkSession, path: str, exported_at: datetime | None = None
) -> DataFrame:
    """Read a KML file or directory as rows of the catalog files table, with ``kml`` as bytes.

    The file id is a hash of the path. The export time is ``exported_at``, falling back to the last ``YYYY-MM-DD``
    in the path, then to null. Modification time is ignored because it only reflects when the file arrived.
    """
    path_date = non_empty(F.regexp_extract("path", r".*(\d{4}-\d\d-\d\d)", 1))
    export_time = (
        F.concat(path_date, F.lit("T00:00:00Z")).try_cast("timestamp")
        if exported_at is None
        else F.lit(exported_at)
    )
    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        export_time.alias("exported_at"),
        F.col("content").alias("kml"),
    )


def scan_placemarks(files_df: DataFrame) -> DataFrame:
    """Return one row per placemark at any depth, with its 1-based ``position``, ``name`` and ``values``.

    A file with no placemarks produces one row with position 0. If the file is not well-formed,
    ``broken_kml`` holds its text. Whole files are sent to Python in batches of a few megabytes.
    """
    enforce_batch_limit(files_df.sparkSession)
    placemarks = _placemarks(
        F.col("kml"), raw_bytes=dict(files_df.dtypes)["kml"] == "binary"
    )
    broken_kml_expr = (
        "IF(placemarks IS NULL, make_valid_utf8(string(kml)), NULL) AS broken_kml"
    )
    parsed_df = files_df.withColumn("placemarks", placemarks).selectExpr(
        "file_id", "exported_at", "placemarks", broken_kml_expr
    )
    return parsed_df.select(
        "*", F.posexplode_outer("placemarks").alias("index", "placemark")
    ).selectExpr(
        "file_id",
        "coalesce(index + 1, 0) AS position",
        "exported_at",
        "placemark.*",
        "broken_kml",
    )
