"""Read stored search responses from JSON files and parse their bodies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.schemas import RESPONSES, TEXT, schema

# Every leaf field is read as a string because numbers may be quoted. The address is a map, which
# preserves the document order of its members.
HOTEL_DDL = """STRUCT<
    name: STRING, chainCode: STRING, longitude: STRING, latitude: STRING,
    address: MAP<STRING, STRING>, contact: STRUCT<phone: STRING>>"""
OFFER_DDL = """STRUCT<
    checkInDate: STRING,
    room: STRUCT<
        description: STRUCT<text: STRING>,
        typeEstimated: STRUCT<category: STRING, beds: STRING, bedType: STRING>>,
    price: STRUCT<currency: STRING, base: STRING, total: STRING>>"""
ENVELOPE_DDL = f"""
    _answer STRUCT<errors: STRING, data: ARRAY<STRUCT<hotel: {HOTEL_DDL}, offers: ARRAY<{OFFER_DDL}>>>>,
    _complete BOOLEAN, _misshapen STRING"""
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_misshapen",
}
# Spark returns an object or array in a string field as raw JSON. To tell the two apart, real strings that start with
# "{" or "[" are prefixed with this Unicode noncharacter before parsing, as are strings that already start with it.
STRING_SENTINEL = "\ufdd0"


def scan_responses(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read responses from JSON Lines files or, with ``multi_line``, from files with one object or array each.

    Records follow the responses table schema. The payload is either ``body``, as a string or inline
    JSON, or top-level ``data`` and ``errors`` members alongside the request fields. A missing id defaults
    to a content hash, and a record that is not valid JSON becomes a malformed response.
    """
    read_schema = schema(*RESPONSES, data=TEXT, errors=TEXT, _misshapen=TEXT)
    records_df = (
        spark.read.schema(read_schema)
        .options(**STRICT_JSON_OPTIONS, multiLine=multi_line)
        .json(str(path))
    )
    payload_json = F.format_string('{"data":%s,"errors":%s}', "data", "errors")
    inline_body = F.when(F.coalesce("data", "errors").isNotNull(), payload_json)
    responses_df = records_df.withColumn(
        "body", F.coalesce("body", inline_body, "_misshapen")
    ).select(*RESPONSES.names)
    return responses_df.withColumn(
        "response_id", F.coalesce("response_id", F.xxhash64(*RESPONSES.names))
    )


def _insert_string_sentinels(body: Column) -> Column:
    ambiguous_pattern = rf'(?<!\\)"(?=[\[{{{STRING_SENTINEL}]|\\u(?i:005b|007b|fdd0))'
    may_need_sentinel = F.greatest(
        *(body.contains(f'"{prefix}') for prefix in ("[", "{", "\\u", STRING_SENTINEL))
    )
    return F.when(
        may_need_sentinel,
        F.regexp_replace(body, ambiguous_pattern, f'"{STRING_SENTINEL}'),
    ).otherwise(body)


def get_member_text(member: str) -> Column:
    """Return the string value of a member of ``entries``, or null if it is empty, an object or an array."""
    return F.expr(
        f"""CASE WHEN ascii({member}) = {ord(STRING_SENTINEL)} THEN substring({member}, 2)
                 WHEN {member} <> '' AND ascii({member}) NOT IN (ascii('{{'), ascii('[')) THEN {member} END"""
    )


def _parse_entries_individually() -> Column:
    """Parse each array element separately so that a schema mismatch in one does not discard the others."""

    def parse_member(document: Column | str, name: str, data_type: str) -> Column:
        return F.from_json(document, f"{name} {data_type}", STRICT_JSON_OPTIONS)[name]

    def parse_entry(entry_json: Column) -> Column:
        offers = F.transform(
            parse_member(entry_json, "offers", "ARRAY<STRING>"),
            lambda offer: F.from_json(offer, OFFER_DDL),
        )
        return F.struct(
            parse_member(entry_json, "hotel", HOTEL_DDL).alias("hotel"),
            offers.alias("offers"),
        )

    return F.transform(
        parse_member(_insert_string_sentinels(F.col("body")), "data", "ARRAY<STRING>"),
        parse_entry,
    )


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body and add ``failure`` and ``entries`` columns.

    ``failure`` is null for a JSON object with a ``data`` array and no ``errors``. Otherwise it is
    ``transport`` (no body), ``api`` (the service sent ``errors``) or ``malformed``. ``entries`` holds
    the hotels and offers of a successful response. Read its string values with ``get_member_text``.
    """
    # Spark stops parsing after the first JSON value. To detect truncation and trailing content, require the body
    # to parse both as the sole element of an array and as an object member followed by another member.
    envelope = F.when(
        F.expr("json_array_length('[' || body || ']') = 1"),
        F.concat(
            F.lit('{"_answer":'),
            _insert_string_sentinels(F.col("body")),
            F.lit(',"_complete":true}'),
        ),
    )
    # The generator blocks predicate pushdown, which would reparse the JSON for each downstream filter.
    parsed_df = responses_df.select(
        "*", F.inline(F.array(F.from_json(envelope, ENVELOPE_DDL, STRICT_JSON_OPTIONS)))
    )
    has_schema_mismatch = F.expr("_complete AND _misshapen IS NOT NULL")
    entries = F.when(has_schema_mismatch, _parse_entries_individually()).otherwise(
        F.col("_answer.data")
    )
    failure = F.expr("""CASE WHEN body IS NULL THEN 'transport'
                WHEN _complete IS NULL THEN 'malformed'
                WHEN errors IS NOT NULL THEN 'api'
                WHEN entries IS NULL THEN 'malformed' END""")
    return (
        parsed_df.select(
            *responses_df.columns,
            "_complete",
            "_answer.errors",
            entries.alias("entries"),
        )
        .withColumn("failure", failure)
        .withColumn("entries", F.expr("IF(failure IS NULL, entries, NULL)"))
        .drop("_complete", "errors")
    )
