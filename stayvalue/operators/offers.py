"""Flatten search responses into one row per offer and extract failed searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.functions.parsing import parse_count, parse_date, parse_number
from stayvalue.functions.text import rate_label, street_number
from stayvalue.operators.rates import (
    FLEXIBLE_RATE,
    RATE_COUNTRIES,
    dedupe_offers,
    filter_rates,
    matches_rate_filter,
)
from stayvalue.schemas import RATES
from stayvalue.sources.responses import decode_responses, get_member_text

# Column names for the address fields that follow ``lines``, in payload order.
ADDRESS_COLUMNS = ("zip_code", "city", "country", "state")


def is_usable_address(address_col: str = "hotel.address") -> Column:
    """Check that an address can be parsed by position: ``lines`` followed by exactly four fields."""
    num_fields = len(ADDRESS_COLUMNS) + 1
    return F.expr(
        f"(size({address_col}) = {num_fields} AND get(map_keys({address_col}), 0) = 'lines') IS TRUE"
    )


def project_address(entries: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Expand ``hotel.address`` into street number, street, zip code, city, country and state.

    Field names vary by supplier, so fields are read by position. An unexpected layout yields six nulls,
    because its values would shift into the wrong columns. If the names of the last four fields are
    known, pass them as ``keys`` to look them up by name instead.
    """
    if keys is None:
        fields = F.when(is_usable_address(), F.map_values("hotel.address"))
    else:
        fields = F.array(
            *(F.try_element_at("hotel.address", F.lit(key)) for key in ("lines", *keys))
        )
    columns = {
        name: get_member_text(f"get(_members, {index})")
        for index, name in enumerate(ADDRESS_COLUMNS, start=1)
    }
    # The explode acts as an optimizer barrier, so the fields are evaluated once rather than in every column filter.
    return (
        entries.withColumn("_members", F.explode(F.array(fields)))
        .withColumn(
            "street", F.expr("get(from_json(get(_members, 0), 'ARRAY<STRING>'), 0)")
        )
        .withColumns({"street": get_member_text("street"), **columns})
        .withColumn("street_num", street_number("street"))
        .drop("_members")
    )


def room_description() -> Column:
    """Return the free-text room description of ``offer``, which starts with the rate label."""
    return get_member_text("offer.room.description.text")


def project_room(offers: DataFrame) -> DataFrame:
    """Extract the room category, bed count and bed type from ``offer``. All three are nullable."""
    room_type_path = "offer.room.typeEstimated"
    return offers.withColumns(
        {
            "room": get_member_text(f"{room_type_path}.category"),
            "beds": parse_count(f"{room_type_path}.beds"),
            "bed_type": get_member_text(f"{room_type_path}.bedType"),
        }
    )


def unnest_offers(
    decoded: DataFrame, carry: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Unnest decoded responses into the ``carry`` columns and the twenty rate columns.

    With ``keep_empty``, a response or hotel without offers also produces a row, so that offers and
    failures can share a single parse. The output then includes ``entry_no`` and ``offer_no``, the
    offer's zero-based indices in the response body, which are null if there is no such entry or offer.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    entries = decoded.select(
        *carry, "search_code", explode("entries").alias("entry_no", "entry")
    )
    hotels = project_address(entries.select("*", "entry.*")).withColumns(
        {
            "name": get_member_text("hotel.name"),
            "chain_code": get_member_text("hotel.chainCode"),
            "lon": parse_number("hotel.longitude"),
            "lat": parse_number("hotel.latitude"),
            "phone_number": get_member_text("hotel.contact.phone"),
        }
    )
    offers = project_room(
        hotels.select("*", explode("offers").alias("offer_no", "offer"))
    ).withColumns(
        {
            "check_in_date": parse_date("offer.checkInDate"),
            "rate_type": rate_label(room_description()),
            "currency": get_member_text("offer.price.currency"),
            "base": parse_number("offer.price.base"),
            "total": parse_number("offer.price.total"),
        }
    )
    return offers.select(
        *carry, *RATES.names, *(["entry_no", "offer_no"] if keep_empty else [])
    )


def flatten_offers(
    responses: DataFrame, carry: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Flatten successful responses into one row per offer. Missing or malformed fields become null."""
    return unnest_offers(decode_responses(responses), carry)


def build_rates(
    responses: DataFrame,
    rate_type: str = FLEXIBLE_RATE,
    countries: Sequence[str] = RATE_COUNTRIES,
) -> DataFrame:
    """Return the deduplicated offers for the given rate type and countries."""
    return dedupe_offers(filter_rates(flatten_offers(responses), rate_type, countries))


def with_first_error(decoded: DataFrame) -> DataFrame:
    """Add the first error's ``status`` and ``title``, plus ``bad_body``, the raw text of a malformed body."""
    return decoded.selectExpr(
        "*",
        "IF(failure = 'api', get_json_object(body, '$.errors[0].status'), NULL) AS status",
        """CASE failure WHEN 'api' THEN get_json_object(body, '$.errors[0].title')
                        WHEN 'transport' THEN transport_error END AS title""",
        "IF(failure = 'malformed', body, NULL) AS bad_body",
    )


def filter_failures(outcomes: DataFrame) -> DataFrame:
    """Filter the output of ``with_first_error`` to failures. ``body`` is set only for malformed responses."""
    return outcomes.filter("failure IS NOT NULL").selectExpr(
        "response_id",
        "search_code",
        "check_in",
        "failure AS kind",
        "status",
        "title",
        "bad_body AS body",
    )


def response_errors(responses: DataFrame) -> DataFrame:
    """Return one row per failed response, deduplicating repeated deliveries."""
    return filter_failures(
        with_first_error(decode_responses(responses))
    ).dropDuplicates(["response_id"])


def extract_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per response with its request parameters, fetch time, ``failed`` flag and error ``status``."""
    attempts = with_first_error(decode_responses(responses)).selectExpr(
        "response_id",
        "search_code",
        "check_in",
        "fetched_at",
        "failure IS NOT NULL AS failed",
        "status",
    )
    if attempts.isStreaming:
        # Streaming deduplication has no map-side combine, so first deduplicate each input partition separately.
        attempts = (
            attempts.withColumn("task", F.spark_partition_id())
            .dropDuplicates(["response_id", "task"])
            .drop("task")
        )
    return attempts.dropDuplicates(["response_id"])


def extract_rates_and_failures(
    responses: DataFrame,
    rate_type: str = FLEXIBLE_RATE,
    countries: Sequence[str] = RATE_COUNTRIES,
) -> DataFrame:
    """Parse responses once and return one row per flexible offer and one row per failed response.

    ``failure`` is null for offers. Only failures keep the response id and date, so the same offer
    produces an identical row regardless of its source response.
    """
    failure_cols = ["response_id", "check_in", "failure", "status", "title", "bad_body"]
    unnested = unnest_offers(
        with_first_error(decode_responses(responses)), failure_cols, keep_empty=True
    )
    return unnested.filter(
        F.isnotnull("failure") | matches_rate_filter(rate_type, countries)
    ).select(
        *(
            F.expr(f"IF(failure IS NULL, NULL, {name}) AS {name}")
            for name in failure_cols
        ),
        *RATES.names,
    )
