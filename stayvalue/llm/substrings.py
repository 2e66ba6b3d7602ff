"""Substring deduplication: remove long passages seen in an earlier document, using difference-cover anchors.

A difference cover modulo ``v`` is a set of residues whose pairwise differences yield every residue. Two
copies of a passage therefore reach a cover position at the same word within ``v`` words, whatever their offset.
So it is enough to hash a short n-gram, the anchor, at each cover position: a fifth of all positions.

Only anchors shared by multiple documents are expanded to the full windows around them. Both steps are
plain aggregations by fingerprint, so no document pairs are generated, and even a passage found in a third of
the corpus is combined map-side before the shuffle. Exact duplicates of a whole text skip both steps.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.llm.batches import select_id_and_text, to_list_array, map_text_batches
from stayvalue.llm.words import TokenizedTexts, coverage_mask
from stayvalue.sources.folders import materialize, release

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


def _is_in_row_list(
    row_indices: np.ndarray, fingerprints: np.ndarray, row_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the fingerprints that appear in their own row's list."""
    parent_indices = np.repeat(
        np.arange(len(row_lists)), row_lists.value_lengths().fill_null(0).to_numpy()
    )
    lookup_keys = pa.array(row_lists.flatten().to_numpy() + parent_indices)
    return pc.is_in(pa.array(fingerprints + row_indices), lookup_keys).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class _SubstringDedupPasses:
    """The three passes over the texts. Each recomputes the previous pass's results, which is cheaper than storing them."""

    window: int
    period: int

    def _anchors(
        self, batch: pa.RecordBatch, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        anchor_width = self.window - self.period + 1
        is_cover_position = np.isin(
            np.arange(self.period), DIFFERENCE_COVERS[self.period]
        )[tokens.positions % self.period]
        starts = np.flatnonzero(is_cover_position & (tokens.remaining >= anchor_width))
        is_original = pc.and_not(batch["doc_id"].is_valid(), batch["is_copy"]).to_numpy(
            zero_copy_only=False
        )
        is_eligible = is_original & (tokens.counts >= self.window)
        starts = starts[is_eligible[tokens.rows[starts]]]
        return starts, tokens.fingerprints(starts, anchor_width)

    def _extended(self, batch: pa.RecordBatch, tokens: TokenizedTexts) -> np.ndarray:
        """Return the start indices of all windows that contain a shared anchor."""
        anchor_starts, fingerprints = self._anchors(batch, tokens)
        shared_starts = anchor_starts[
            ~_is_in_row_list(
                tokens.rows[anchor_starts], fingerprints, batch["own_anchors"]
            )
        ]
        lookback = self.period - 1
        has_shared_anchor = coverage_mask(
            shared_starts, self.period, len(tokens.words) + lookback
        )[lookback:]
        return np.flatnonzero(has_shared_anchor & (tokens.remaining >= self.window))

    def anchors(self, batch: pa.RecordBatch) -> dict:
        tokens = TokenizedTexts(batch["text"])
        starts, fingerprints = self._anchors(batch, tokens)
        return {
            "anchor": fingerprints,
            "doc_id": batch["doc_id"].take(tokens.rows[starts]),
        }

    def windows(self, batch: pa.RecordBatch) -> dict:
        tokens = TokenizedTexts(batch["text"])
        starts = self._extended(batch, tokens)
        low, high = (tokens.fingerprints(starts, self.window, half) for half in (0, 1))
        return {
            "low": low,
            "high": high,
            "doc_id": batch["doc_id"].take(tokens.rows[starts]),
        }

    def cut(self, batch: pa.RecordBatch) -> dict:
        tokens = TokenizedTexts(batch["text"])
        starts = self._extended(batch, tokens)
        duplicate_starts = starts[
            ~_is_in_row_list(
                tokens.rows[starts],
                tokens.fingerprints(starts, self.window),
                batch["own_windows"],
            )
        ]
        is_removed = coverage_mask(duplicate_starts, self.window, len(tokens.words))
        is_removed |= (
            batch["is_copy"].to_numpy(zero_copy_only=False)
            & (tokens.counts >= self.window)
        )[tokens.rows]
        retained_indices = np.flatnonzero(~is_removed)
        retained_offsets = np.searchsorted(retained_indices, tokens.bounds)
        span_starts = np.flatnonzero(
            is_removed & (~np.roll(is_removed, 1) | (tokens.positions == 0))
        )
        span_ends = np.flatnonzero(
            is_removed & (~np.roll(is_removed, -1) | (tokens.remaining == 1))
        )
        spans = pa.StructArray.from_arrays(
            [tokens.positions[span_starts], tokens.positions[span_ends] + 1],
            ["start", "end"],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": tokens.counts,
            "n_removed": tokens.counts - np.diff(retained_offsets),
            "removed": to_list_array(
                spans, np.searchsorted(span_starts, tokens.bounds)
            ),
            "text": tokens.joined(retained_indices, retained_offsets),
        }


def _text_hash() -> Column:
    return F.array(*(F.xxhash64(F.lit(seed), "text") for seed in (0, 1)))


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is true if a document with a smaller id has identical text."""
    digests = materialize(
        texts.select("doc_id", _text_hash().alias("digest")), "digests"
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_digests = materialize(id_ranges.filter("first_id < last_id"), "copied")
    duplicate_docs = digests.join(duplicate_digests, "digest").filter(
        "doc_id > first_id"
    )
    duplicates_by_id = materialize(
        duplicate_docs.groupBy("doc_id").agg(F.collect_set("digest").alias("digests")),
        "copies",
    )
    release(digests, duplicate_digests)
    is_copy = F.coalesce(F.array_contains("digests", _text_hash()), F.lit(False))
    return texts.join(duplicates_by_id.hint("merge"), "doc_id", "left").select(
        "doc_id", "text", is_copy.alias("is_copy")
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, using 128-bit window fingerprints.
    Windows are matched against the original input, not the deduplicated text. For each row, returns ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans of word positions (zero-based, end exclusive) and ``text``,
    the remaining words joined by single spaces.

    Repeats within a document and texts shorter than a window are retained. Rows that share an id are not
    deduplicated against each other. A row with a null id has no words removed and causes no removals elsewhere.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # Anchors span at least a third of the window, so that chance matches are rare.
    passes = _SubstringDedupPasses(
        window,
        max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 3 * period <= 2 * window
        ),
    )
    # All passes reuse this join and its join key, so the texts are shuffled only once.
    texts = _flag_exact_duplicates(select_id_and_text(docs, id_col, text_col))

    unique_anchors = (
        map_text_batches(texts, passes.anchors, "anchor long, doc_id long")
        .groupBy("anchor")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        .filter("doc_id = last_id")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("own_anchors"))
    )
    texts_with_anchors = texts.join(unique_anchors.hint("merge"), "doc_id", "left")
    first_seen_windows = (
        map_text_batches(
            texts_with_anchors, passes.windows, "low long, high long, doc_id long"
        )
        .groupBy("low", "high")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("low").alias("own_windows"))
    )
    return map_text_batches(
        texts_with_anchors.join(first_seen_windows.hint("merge"), "doc_id", "left"),
        passes.cut,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )
