"""Detect benchmark contamination in a corpus with a prefix-filtered set join (Xiao et al., "PPJoin", 2008).

Each window of a benchmark item is a set of shingles with their offsets. If a matching document span may miss
at most k of them, it must contain at least one of any k + 1. Choosing the k + 1 that are rarest in the corpus
(the window's prefix) leaves very few candidates to verify.

The corpus is scanned twice and never shuffled: once to count shingles, and once to extract the context around
prefix shingles. The benchmark stays distributed, so it can be of any size.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayvalue.llm.batches import (
    select_id_and_text,
    to_list_array,
    map_text_batches,
    quoted_col,
    lengths_to_offsets,
    sanitize_text,
)
from stayvalue.llm.sieve import BloomFilter
from stayvalue.llm.words import PUNCTUATION, TokenizedTexts
from stayvalue.sources.folders import materialize, release

WORD_PATTERN = "[^" + "".join(f"\\x{code:02x}" for code in PUNCTUATION) + "]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage in a document.

    Text is split into words at non-alphanumeric ASCII characters, with A-Z lower-cased. A window is any ``window``
    consecutive words of an item, or the whole item if it is shorter. It matches a document span of the same
    length that has at least the fraction ``containment`` of its ``shingle``-word n-grams at the same offsets.
    A containment of 1 requires an exact match; lower values allow word substitutions.
    """

    window: int = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if min(self.window, self.shingle) < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "window and shingle must be positive, and containment above 0 and at most 1"
            )


def _extract_benchmark_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window as a space-separated string."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        items.select(
            "item_id",
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform(sequence(1, greatest(size(words) - {window_size - 1}, 1)),"
            f" start -> array_join(slice(words, start, {window_size}), ' '))) AS window",
        )
        .distinct()
    )


def _hash_shingles(
    words: TokenizedTexts, starts_by_width: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the shingles, concatenated across all widths."""
    empty = [np.zeros(0, np.int64)]
    hashes = [
        words.fingerprints(starts, width) for width, starts in starts_by_width.items()
    ]
    return np.concatenate(empty + list(starts_by_width.values())), np.concatenate(
        empty + hashes
    )


def _extract_window_shingles(windows: DataFrame, shingle_size: int) -> DataFrame:
    """Return each distinct ``window`` and its ``length``, with each shingle's ``width``, ``offset`` and hash (``token``)."""

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], PUNCTUATION)
        widths = np.minimum(words.counts, shingle_size)[words.rows]
        is_valid_start = words.remaining >= widths
        starts, hashes = _hash_shingles(
            words,
            {
                n: np.flatnonzero(is_valid_start & (widths == n))
                for n in range(1, shingle_size + 1)
            },
        )
        return {
            "window": batch["text"].take(words.rows[starts]),
            "length": words.counts[words.rows[starts]],
            "width": widths[starts],
            "offset": words.positions[starts],
            "token": hashes,
        }

    distinct_windows = windows.selectExpr("window AS text").distinct()
    return map_text_batches(
        distinct_windows,
        extract_shingles,
        "window string, length int, width int, offset int, token long",
    )


def _make_shingle_matcher(
    shingles: DataFrame,
) -> Callable[[pa.Array], tuple[TokenizedTexts, np.ndarray, np.ndarray]]:
    """Build a function that returns tokenized texts and the starts and hashes of possible matches in ``shingles``."""
    might_contain = BloomFilter(shingles, F.col("token")).for_arrays()
    widths = shingles.agg(F.collect_set("width")).first()[0]

    def match_shingles(
        texts: pa.Array,
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, PUNCTUATION, lower=True)
        starts, hashes = _hash_shingles(
            words, {width: words.starts(width) for width in widths}
        )
        match_indices = np.flatnonzero(might_contain(hashes))
        match_indices = match_indices[np.argsort(starts[match_indices])]
        return words, starts[match_indices], hashes[match_indices]

    return match_shingles


def _select_prefix_shingles(
    shingles: DataFrame, texts: DataFrame, containment: float
) -> DataFrame:
    """Select each window's ``spare`` + 1 rarest shingles, then drop those absent from the corpus.

    ``spare`` is the number of shingles a match is allowed to miss.
    """
    match_shingles = _make_shingle_matcher(shingles)

    def count_shingles(batch: pa.RecordBatch) -> dict:
        hashes, counts = np.unique(match_shingles(batch["text"])[2], return_counts=True)
        return {"token": hashes, "uses": counts}

    frequencies = (
        map_text_batches(texts.select("text"), count_shingles, "token long, uses long")
        .groupBy("token")
        .agg(F.sum("uses"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.col("uses").asc_nulls_first(), "offset"
    )
    return (
        shingles.join(
            materialize(frequencies.toDF("token", "uses"), "uses"), "token", "left"
        )
        .withColumn(
            "spare", F.floor(F.expr("length - width + 1") * (1 - containment) + 1e-9)
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= spare + 1 AND uses > 0")
        .drop("rank", "uses")
    )


def _extract_probes(
    texts: DataFrame, prefixes: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's ``n_words`` and ``probes`` (candidate prefix shingles with their surrounding words)."""
    match_shingles = _make_shingle_matcher(prefixes)

    def build_probes(batch: pa.RecordBatch) -> dict:
        words, starts, hashes = match_shingles(batch["text"])
        left_lengths = np.minimum(words.positions[starts], window_size - 1)
        lengths = left_lengths + np.minimum(words.remaining[starts], window_size)
        offsets = lengths_to_offsets(lengths)
        contexts = words.joined(
            np.arange(offsets[-1])
            + np.repeat(starts - left_lengths - offsets[:-1], lengths),
            offsets,
        )
        fields = {
            "token": hashes,
            "position": words.positions[starts],
            "lead": left_lengths,
            "around": contexts,
        }
        probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {
            "doc": batch["doc"],
            "n_words": words.counts,
            "probes": to_list_array(probes, np.searchsorted(starts, words.bounds)),
        }

    return map_text_batches(
        texts.select(
            _document_key(F.col("doc_id"), F.col("text")).alias("doc"), "text"
        ),
        build_probes,
        "doc struct<id: long, text_hash: long>, n_words long,"
        " probes array<struct<token: long, position: long, lead: long, around: string>>",
    )


def _document_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct(
        doc_id.cast("long").alias("id"), F.xxhash64(text).alias("text_hash")
    )


def _find_window_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``doc``, ``window`` and ``span`` for every occurrence of a window."""
    candidates = (
        doc_probes.selectExpr("doc", "n_words", "inline(probes)")
        .join(prefixes, "token")
        .filter(
            "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
        )
        .withColumn("wanted", F.split("window", " "))
        .withColumn(
            "found", F.expr("slice(split(around, ' '), int(lead) - offset + 1, length)")
        )
    )
    mismatches_sql = "filter(sequence(1, length - width + 1), at -> slice(wanted, at, width) <> slice(found, at, width))"
    return candidates.filter(f"size({mismatches_sql}) <= spare").selectExpr(
        "doc",
        "window",
        "struct(position - offset AS start, position - offset + length AS end) AS span",
    )


def _compute_contamination(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc`` and ``n_words`` for all rows, and the matched ``spans`` and ``items`` per contaminated ``doc``."""
    windows = materialize(_extract_benchmark_windows(items, config.window), "windows")
    shingles = materialize(
        _extract_window_shingles(windows, config.shingle), "shingles"
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, texts, config.containment), "prefixes"
    )
    doc_probes = materialize(_extract_probes(texts, prefixes, config.window), "probes")
    hits = materialize(
        _find_window_occurrences(doc_probes, prefixes)
        .join(windows, "window")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        ),
        "hits",
    )
    release(windows, shingles, prefixes)
    return doc_probes.select("doc", "n_words"), hits


def _select_benchmark_items(
    benchmark: DataFrame, item_col: str, text_col: str
) -> DataFrame:
    return benchmark.select(
        quoted_col(item_col).cast("string").alias("item_id"),
        sanitize_text(quoted_col(text_col)).alias("text"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    Returns for each row ``doc_id``, ``n_words``, the matched ``spans`` (zero-based word positions, end exclusive,
    possibly overlapping), ``n_hit`` (number of words in any span), ``item_ids`` (sorted, as strings) and
    ``contaminated``.

    Each row is evaluated on its own text, even if its id is null or duplicated. A match is attributed to every
    item containing the window, and duplicate items are listed once. Items with no words produce no windows.
    Items with a null id still match but are omitted from ``item_ids``.
    """
    word_counts, hits = _compute_contamination(
        select_id_and_text(docs, id_col, text_col),
        _select_benchmark_items(benchmark, item_col, text_col),
        config,
    )
    hit_positions_sql = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1))))"
    return word_counts.join(hits, "doc", "left").selectExpr(
        "doc.id AS doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        f"bigint(IF(spans IS NULL, 0, size({hit_positions_sql}))) AS n_hit",
        "coalesce(items, array()) AS item_ids",
        "spans IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose text contains no benchmark window."""
    _, hits = _compute_contamination(
        select_id_and_text(docs, id_col, text_col),
        _select_benchmark_items(benchmark, item_col, text_col),
        config,
    )
    doc_key = _document_key(quoted_col(id_col), sanitize_text(quoted_col(text_col)))
    bloom_filter = BloomFilter(hits, F.xxhash64("doc"))
    key_hash = F.xxhash64(doc_key)
    false_positives = bloom_filter.passing(docs, key_hash).join(
        hits.select("doc"), doc_key == hits["doc"], "left_anti"
    )
    return bloom_filter.held_back(docs, key_hash).union(false_positives)
