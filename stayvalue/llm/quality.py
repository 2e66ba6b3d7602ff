"""Text quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012). Binary n-gram indicators are scaled by their
log-count ratio between the two classes, and a hinge-loss model is fitted to them by dual coordinate
descent (Hsieh et al., 2008).

There are two feature families: word n-grams and word-shape n-grams. A shape encodes a word's character classes
and whether it repeats the previous word, so it also detects junk in out-of-vocabulary words. Each family is
L2-normalized separately; otherwise the many word features of a long text would dominate its few shape features.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.llm.batches import (
    select_id_and_text,
    to_list_array,
    map_text_batches,
    quoted_col,
    to_byte_buffer,
    apply_text_udf,
)
from stayvalue.llm.sampling import bounded_sample
from stayvalue.llm.words import TokenizedTexts, hash_ngrams, splitmix64, sorted_distinct
from stayvalue.sources.folders import materialize, release

# The lowest bit of a feature index encodes its family (word or shape).
FEATURE_BITS = 21
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4)
# Character classes that word shapes distinguish. All other characters count as lowercase letters.
SHAPE_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, *string.punctuation)
# Coordinate descent stops once every example's margin violation is below this value.
CONVERGENCE_TOLERANCE = 0.05


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Return a hash of each word's shape."""
    class_bits = np.full(256, 2, np.uint64)
    for bit, characters in enumerate(SHAPE_CHARACTER_CLASSES, start=2):
        class_bits[list(characters.encode())] = 1 << bit
    vocabulary, word_ids = words.vocabulary
    data, offsets = to_byte_buffer(vocabulary)
    class_masks = np.bitwise_or.reduceat(
        class_bits[np.frombuffer(data, np.uint8)], offsets[:-1]
    )
    return splitmix64(
        class_masks[word_ids]
        | ((word_ids == np.roll(word_ids, 1)) & (words.positions > 0))
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, hashed n-gram) pairs as two arrays, sorted by row."""
    words = TokenizedTexts(texts)
    pairs = []
    for family, (hashes, ngram_sizes) in enumerate(
        [
            (words.hashes[0], WORD_NGRAM_SIZES),
            (_hash_word_shapes(words), SHAPE_NGRAM_SIZES),
        ]
    ):
        for ngram_size in ngram_sizes:
            starts = words.starts(ngram_size)
            features = (
                hash_ngrams(hashes, starts, ngram_size) >> (65 - FEATURE_BITS) << 1
                | family
            )
            pairs.append(words.rows[starts] << FEATURE_BITS | features.view(np.int64))
    pairs = sorted_distinct(np.concatenate(pairs))
    return pairs >> FEATURE_BITS, (pairs & (NUM_FEATURES - 1)).astype(np.int32)


def _scale_features(
    rows: np.ndarray | int, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio, L2-normalized per text and feature family."""
    values = ratios.take(features)
    vector_ids = 2 * rows + (features & 1)
    norms = np.sqrt(np.bincount(vector_ids, values * values))
    return values / np.where(norms > 0, norms, 1).take(vector_ids)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Fitted classifier with a log-count ratio and a weight for each of the ``NUM_FEATURES`` hashed n-grams."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's margin mapped to [0, 1], with the decision boundary at 0.5."""
        rows, features = _extract_ngram_features(texts)
        dot_products = np.bincount(
            rows,
            _scale_features(rows, features, self.ratios) * self.weights.take(features),
            len(texts),
        )
        return pa.array((1 + np.tanh(dot_products + self.bias)) / 2)


def _log_count_ratios(
    examples: list[np.ndarray], signs: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each n-gram's log-count ratio of good to bad texts, or 0 if it occurs in fewer than two texts."""
    counts = np.zeros((2, NUM_FEATURES))
    for features, sign in zip(examples, signs, strict=True):
        counts[int(sign > 0), features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth in proportion to class size so that rare n-grams are not biased toward the minority class.
    log_prob_bad, log_prob_good = np.log(counts / totals + smoothing / totals.min())
    return np.where(counts.sum(axis=0) > 1, log_prob_good - log_prob_bad, 0)


def _fit_linear_svm(
    examples: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_epochs: int,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize regularized hinge loss on the scaled features."""
    scaled_values = [
        _scale_features(0, features, ratios).astype(np.float32) for features in examples
    ]
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(seed)
    for _ in range(max_epochs):
        max_violation = 0.0
        for index in rng.permutation(len(examples)):
            features, values, sign = examples[index], scaled_values[index], signs[index]
            gradient = sign * (weights.take(features) @ values + bias) - 1
            step = min(
                max(-gradient / (values @ values + 1), -duals[index]),
                cost - duals[index],
            )
            if step:
                duals[index] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_violation = max(max_violation, abs(gradient))
        if max_violation < CONVERGENCE_TOLERANCE:
            break
    return weights, float(bias)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_nonzeros: int, seed: int
) -> pa.Table:
    """Collect ``label`` and ``features`` for a sample within both size limits, in a deterministic seeded order."""

    def featurize(batch: pa.RecordBatch) -> dict:
        rows, features = _extract_ngram_features(batch["text"])
        feature_lists = to_list_array(
            features, np.searchsorted(rows, np.arange(len(batch) + 1))
        )
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "size": feature_lists.value_lengths(),
            "features": feature_lists,
        }

    matched_labels = materialize(
        labels.join(texts.select("doc_id"), "doc_id", "left_semi").distinct(), "labels"
    )
    sampled_texts = texts.join(
        F.broadcast(
            bounded_sample(matched_labels, matched_labels.count(), max_rows, seed)
        ),
        "doc_id",
    )
    distinct_texts = sampled_texts.select(
        F.xxhash64(F.lit(seed), "text", "label").alias("draw"), "label", "text"
    ).distinct()
    examples = materialize(
        map_text_batches(
            distinct_texts,
            featurize,
            "draw long, label int, size int, features array<int>",
        ),
        "fit",
    )
    sizes = examples.select("draw", "size").toArrow().sort_by("draw")
    over_limit_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_nonzeros
    ]
    sample = (
        examples.filter(F.col("draw") < int(over_limit_hashes[0]))
        if len(over_limit_hashes)
        else examples
    ).toArrow()
    release(matched_labels, examples)
    return sample.sort_by("draw")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 12_000,
    max_indicators: int = 15_000_000,
    cost: float = 1.0,
    smoothing: float = 1.0,
    passes: int = 20,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on documents labeled 1 (good) or 0 (bad). Features come from the text only.

    The model is fitted in driver memory on a seeded sample of at most ``max_rows`` untruncated labeled
    documents, with at most ``max_indicators`` n-gram features in total at eight bytes each.

    Labels that are null, are not 0 or 1, or match no document are ignored. Duplicate texts count once per
    label. With only one class, the model always predicts that class; with no labels, every text scores 0.5.
    """
    valid_labels = labels.filter(quoted_col(label_col).isin(0, 1)).select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        quoted_col(label_col).cast("int").alias("label"),
    )
    sample = _sample_training_data(
        select_id_and_text(docs, id_col, text_col),
        valid_labels,
        max_rows,
        max_indicators,
        seed,
    )
    examples = [features.values.to_numpy() for features in sample["features"]]
    signs = 2.0 * sample["label"].to_numpy() - 1
    ratios = (
        _log_count_ratios(examples, signs, smoothing)
        if len(set(signs)) == 2
        else np.zeros(NUM_FEATURES)
    )
    weights, bias = _fit_linear_svm(examples, signs, ratios, cost, passes, seed)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def _score(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))
    return apply_text_udf(
        quoted_col(text_col),
        lambda texts: QualityModel(**broadcast_params.value).scores(texts),
        "double",
    )


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5, else 0).

    Each row is scored independently, including duplicates and rows with a null id. A text with no words has
    no n-grams, so its score depends only on the model's bias.
    """
    scored = docs.select(
        quoted_col(id_col).alias("doc_id"), _score(docs, model, text_col).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``."""
    return docs.filter(_score(docs, model, text_col) >= min_score)
