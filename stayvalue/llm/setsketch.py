"""SetSketch: a set summary made of 16-bit registers (Ertl, "SetSketch", 2021).

Each element generates an exponentially distributed value for each register. A register stores the minimum,
quantized on a negative log scale with base ``BASE``. The sketch of a union is the register-wise maximum of the
sketches, and the probability that two sets match in a register approximates their Jaccard similarity.
"""

import math

import numpy as np

from stayvalue.llm.words import GOLDEN_GAMMA, splitmix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
BISECTION_STEPS = 8


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set. ``elements`` holds the concatenated 64-bit element hashes of all sets.

    Each element generates ascending values with exponential gaps, each for a random register. It stops early once
    they exceed all register minima of its set, so a large set costs little more than one value per element.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    elements = elements.view(np.uint64)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = (
            np.arange(num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64)[
                :, None
            ]
            + 1
        )
        random_bits = splitmix64(elements + GOLDEN_GAMMA * steps)
        gaps = np.log(((random_bits >> 24) + 0.5) / 2.0**40) / (-RATE * num_registers)
        values = last_values + np.cumsum(gaps, axis=0)
        register_indices = set_indices * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), values.ravel())
        is_active = values[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_values = values[-1][is_active]
        num_draws = num_draws + len(steps)
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of pairs of non-empty sets, given their sketches and sizes.

    The likelihood uses the counts of registers where the left sketch is greater than, less than and equal to the
    right. The log-likelihood is concave in the similarity, so bisection on its derivative finds the maximum.
    """
    relative_sizes = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)
    greater_counts = np.stack(
        [np.count_nonzero(left > right, axis=1), np.count_nonzero(left < right, axis=1)]
    )
    equal_counts = left.shape[1] - greater_counts.sum(axis=0)
    low = np.zeros(len(equal_counts))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        log_arg = 1 - (relative_sizes - relative_sizes[::-1] * mid) * (1 - 1 / BASE)
        greater_probs = -np.log(log_arg) / math.log(BASE)
        slope = (
            relative_sizes[::-1]
            / log_arg
            * (
                equal_counts / (1 - greater_probs.sum(axis=0))
                - greater_counts / greater_probs
            )
        ).sum(axis=0)
        low = np.where(slope > 0, mid, low)
        high = np.where(slope > 0, high, mid)
    return (low + high) / 2
