"""Normalize names, labels, phone numbers and addresses so that they can be compared across suppliers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayvalue.functions.parsing import as_column, non_empty

# Words that keep their case when a place name is title-cased.
VERBATIM_WORDS = ("by", "JW", "at", "US")
# A North American phone number has eleven digits, including the country code.
PHONE_DIGITS, COUNTRY_CODE = 11, "1"
# Characters that must be escaped in HTML text, and their entities. The ampersand must come first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def _null_if_empty(text: Column | str, result: Column) -> Column:
    """Return ``result``, or null if ``text`` is null or empty.

    The coalesce tells the optimizer that only the guard can produce null, so a downstream null check
    is pushed down as a scan filter on the raw text instead of evaluating ``result`` a second time.
    """
    return F.when(as_column(text) != "", F.coalesce(result, F.lit("")))


def street_number(line: Column | str) -> Column:
    """Extract the first token of an address line, whether or not it is numeric."""
    return non_empty(F.regexp_extract(line, r"(?U)\S+", 0))


def rate_label(description: Column | str) -> Column:
    """Extract a room description up to its first comma or line feed, without trimming."""
    return non_empty(F.substring_index(F.substring_index(description, "\n", 1), ",", 1))


def format_city(name: Column | str, keep: Sequence[str] = VERBATIM_WORDS) -> Column:
    """Title-case a place name: ``cardiff-by-the-sea`` gives ``Cardiff by The Sea``.

    Words are split on hyphens and whitespace. Exact matches of a word in ``keep`` are left unchanged.
    """
    words = F.regexp_extract_all(name, F.lit(r"(?U)[^\s-]+"), 0)
    capitalized = F.transform(
        words, lambda word: F.when(word.isin(*keep), word).otherwise(F.initcap(word))
    )
    # Fast path: most names are single-spaced words longer than any in ``keep``, and need no splitting.
    long_word_pattern = rf"\p{{L}}{{{max(map(len, keep), default=0) + 1},}}+"
    is_simple = as_column(name).rlike(
        rf"^{long_word_pattern}(?: {long_word_pattern}){{0,9}}\z"
    )
    return _null_if_empty(
        name,
        F.when(is_simple, F.initcap(name)).otherwise(F.array_join(capitalized, " ")),
    )


def normalize_phone(phone: Column | str) -> Column:
    """Return the first eleven ASCII digits of a phone number, prepending the country code if there are fewer."""
    digits = F.substring(F.regexp_replace(phone, "[^0-9]+", ""), 1, PHONE_DIGITS)
    # Taking the last eleven digits drops the prepended code if the number was already full length.
    return _null_if_empty(
        phone,
        F.substring(F.concat(F.lit(COUNTRY_CODE), digits), -PHONE_DIGITS, PHONE_DIGITS),
    )


def postal_key(code: Column | str) -> Column:
    """Uppercase a postal code and strip its suffix and separators: ``k1a 0b1`` gives ``K1A0B1``."""
    return non_empty(
        F.upper(F.regexp_replace(F.substring_index(code, "-", 1), "[^A-Za-z0-9]+", ""))
    )


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
