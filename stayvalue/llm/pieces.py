"""Split texts at boundaries that no token can span, and tokenize each distinct piece once.

Pieces are roughly one word long, so the tokenizer never holds a long text at once, and the cache hit rate
on ordinary prose is about 90%. A span with no safe split point is passed to the tokenizer whole.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from stayvalue.llm.batches import slice_by_bytes, from_byte_buffer, to_byte_buffer
from stayvalue.llm.words import byte_membership_mask

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Safe delimiters: no match crosses from non-whitespace into whitespace, or from a letter or digit into punctuation.
BYTE_LEVEL_DELIMITERS = b" \n.,"
MEMO_BYTES = 32 << 20

# The last UTF-8 byte of every whitespace character. A split after any other byte cannot follow whitespace.
_WHITESPACE_LAST_BYTES = bytes(
    {
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    }
)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_into_pieces(texts: pa.Array, before: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the pieces of all texts, and the offsets that delimit each text's pieces.

    Texts are split before the delimiters in ``before``: whitespace that follows non-whitespace, and punctuation
    that follows an ASCII letter or digit. The last character of a text is never split off.
    """
    data, offsets = to_byte_buffer(texts)
    punctuation = b"".join(before.split())
    whitespace = before.translate(None, punctuation)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        byte_membership_mask(data, whitespace)[1:]
        & ~byte_membership_mask(data, _WHITESPACE_LAST_BYTES)[:-1]
    )
    is_boundary[1:-1] |= (
        byte_membership_mask(data, punctuation)[1:]
        & byte_membership_mask(data, _ALPHANUMERIC)[:-1]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, piece_offsets).view(
        pa.large_string()
    ), np.searchsorted(piece_offsets, offsets)


class PieceCache:
    """Per-task cache of ``encode`` results for each piece, cleared when it exceeds ``MEMO_BYTES``."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self.encode = encode
        self.known = self.results = None

    def __call__(self, pieces: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self.known is None or self.known.nbytes + self.results.nbytes > MEMO_BYTES:
            self.known, self.results = pa.array([], pieces.type), self.encode([])
        dict_array = pa.concat_arrays([self.known, pieces]).dictionary_encode()
        uncached = dict_array.dictionary[len(self.known) :]
        indices = dict_array.indices[len(self.known) :]
        new_results = (
            self.encode(uncached[chunk].to_numpy(zero_copy_only=False).tolist())
            for chunk in slice_by_bytes(uncached)
        )
        self.known, self.results = dict_array.dictionary, pa.concat_arrays(
            [self.results, *new_results]
        )
        return self.results.take(indices)
