"""Detect licences by sentence matching (German et al., "A Sentence-Matching Method", 2010).

Sentences that may be about licensing are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then map sequences of identifiers to licences. Everything runs as row-wise built-in
Spark SQL expressions, with no Python UDFs and no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.llm import licence_rules
from stayvalue.llm.batches import select_id_and_text

# Sentences end at a blank line or a full stop that does not introduce a version. Single newlines are line wrapping.
SENTENCE_END_PATTERN = r"""\.(?<!\b[vV]\.)[^\w\s]{0,4}\s|\n[^\w\n]{0,8}\n"""


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return F.greatest(F.lit(False), *(text.contains(keyword) for keyword in keywords))


def _normalise_sentence(sentence: Column) -> Column:
    """Strip comment markers, quotes and other punctuation, leaving single-spaced words and version numbers."""
    cleaned = F.regexp_replace(sentence, r"[^a-z0-9.]|(?<!\d)\.|\.(?!\d)", " ")
    return F.replace(
        F.trim(F.regexp_replace(cleaned, " {2,}", " ")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Sequence[tuple[str, str]]
) -> Column:
    """Return the known sentence identifiers in a normalised sentence. Several can match if full stops are missing."""
    for identifier, pattern in sentence_patterns:
        sentence = F.regexp_replace(
            sentence, rf"(?<![^ ]){pattern}(?![^ ])", f"<{identifier}>"
        )
    # A grant naming an unrecognised licence is marked unknown, and a grant naming no licence is ignored.
    sentence = F.regexp_replace(
        sentence, r"<grant>(?! <name:)(?=(?: [a-z0-9.]+){1,8} license\b)", "<unknown>"
    )
    sentence = F.regexp_replace(
        sentence,
        rf"^(?!.*<)(?=.*\b{licence_rules.UNKNOWN_LICENCE_PATTERN}\b)",
        "<unknown>",
    )
    return F.regexp_extract_all(sentence, F.lit("<(?!grant>(?! <name:))[^>]+>"), 0)


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = tuple(
        licence_rules.SENTENCE_PATTERNS
    ),
    rules: Sequence[tuple[str, str]] = tuple(licence_rules.RULES),
    keywords: Sequence[str] = tuple(licence_rules.KEYWORDS),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licences declared anywhere in each document. See ``licence_rules`` for how to add more.

    Returns for each row ``doc_id``, the recognised ``sentences`` in order, the distinct ``licences`` in
    alphabetical order, and the ``category`` of the most restrictive one. A licence that is only mentioned is
    not reported, and licensing text that matches no rule is reported as ``Unknown``.

    Null text or text with no licensing statements yields empty lists and the category ``none``. Duplicate rows
    and rows with a null id are scanned like any other row.
    """
    lowercase_df = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", F.lower("text")
    )
    text = F.col("text")
    candidates = F.filter(
        F.split(text, SENTENCE_END_PATTERN),
        lambda sentence: _has_keyword(sentence, keywords),
    )
    sentence_ids = F.flatten(
        F.transform(
            candidates,
            lambda sentence: _match_sentence_ids(
                _normalise_sentence(sentence), sentence_patterns
            ),
        )
    )
    sequences_df = lowercase_df.select(
        "doc_id",
        F.when(_has_keyword(text, keywords), F.array_join(sentence_ids, " "))
        .otherwise("")
        .alias("sequence"),
    )

    tagged_sequence = F.col("sequence")
    for licence, pattern in rules:
        tagged_sequence = F.regexp_replace(tagged_sequence, pattern, f"[{licence}]")
    licences_df = sequences_df.select(
        "doc_id",
        F.regexp_extract_all("sequence", F.lit("<([^>]+)>")).alias("sentences"),
        F.sort_array(
            F.array_distinct(
                F.regexp_extract_all(tagged_sequence, F.lit(r"\[([^\]]+)\]"))
            )
        ).alias("licences"),
    )
    licence_names = F.array_join("licences", " ")
    categories = (
        F.when(licence_names.rlike(f"(?:^| )(?:{prefix})"), category)
        for category, prefix in licence_rules.CATEGORIES
    )
    return licences_df.withColumn(
        "category",
        F.coalesce(*categories, F.when(licence_names == "", "none"), F.lit("unknown")),
    )
