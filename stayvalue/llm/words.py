"""Vectorised word tokenization and n-gram fingerprinting for batches of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stayvalue.llm.batches import from_byte_buffer, lengths_to_offsets, to_byte_buffer

WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of the ``width`` consecutive hashes at each start index."""
    combined = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(GOLDEN_GAMMA * np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        combined += hashes[offset:][starts] * multiplier
    return splitmix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is many times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


class TokenizedTexts:
    """The words of a batch of texts as one flat array. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    A word is a maximal run of bytes containing none of the ASCII ``separators``. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, offsets = to_byte_buffer(texts)
        is_word_byte = ~byte_membership_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.words = from_byte_buffer(
            data.translate(_LOWERCASE_TABLE if lower else None, separators),
            lengths_to_offsets(ends - starts),
        )
        self.bounds = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.words)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.words))

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding of the words: the distinct words and each word's index into them."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 128-bit hash of each word, as a uint64 array of shape ``(2, n_words)``."""
        distinct_words, indices = self.vocabulary
        digests = b"".join(
            map(xxhash.xxh3_128_digest, distinct_words.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(indices, axis=1)

    def starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word n-grams that lie within a single text."""
        return np.flatnonzero(self.remaining >= width)

    def fingerprints(self, starts: np.ndarray, width: int, half: int = 0) -> np.ndarray:
        """Return one int64 ``half`` (0 or 1) of the 128-bit fingerprint of the ``width``-word n-gram at each start."""
        return hash_ngrams(self.hashes[half], starts, width).view(np.int64)

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``word_indices`` with single spaces, producing one text per pair of consecutive offsets."""
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.words.take(word_indices)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        )


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in ``[start, start + width)`` for any of ``starts``."""
    cumulative_starts = np.cumsum(np.bincount(starts, minlength=size))
    return (
        cumulative_starts
        > np.concatenate([np.zeros(width, cumulative_starts.dtype), cumulative_starts])[
            :size
        ]
    )
