"""Byte-level BPE: encode text to token ids with character offsets, and decode token ids to bytes and text.

The tokenizers library works on characters, so every byte is mapped to one printable character. A token
may end in the middle of a multi-byte character, so decoding maps tokens back to bytes and concatenates them
before interpreting the result as UTF-8.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from stayvalue.llm.batches import (
    select_id_and_text,
    to_list_array,
    map_text_batches,
    quoted_col,
    lengths_to_offsets,
)
from stayvalue.llm.pieces import (
    BYTE_LEVEL_DELIMITERS,
    BYTE_LEVEL_PATTERN,
    PieceCache,
    split_into_pieces,
)

# Printable Latin-1 bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
DECODE_BATCH_ROWS = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, ...]:
    """Return the pair that rank-ordered merging combines into ``token``, if any. The pair is the same in any text."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merges = [
            (ranks[pair], index)
            for index, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        if not merges:
            break
        index = min(merges)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts) if len(parts) == 2 else ()


def _to_byte_level_string(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


class ByteBpe:
    """A BPE vocabulary without special tokens, where a token's rank is both its id and its merge priority.

    Each match of ``pattern`` is encoded independently, producing the same ids as the tiktoken library.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = filter(
            None,
            (_find_merge_pair(token, ranks) for token in sorted(ranks, key=ranks.get)),
        )
        vocabulary = {
            _to_byte_level_string(token): rank for token, rank in ranks.items()
        }
        self.tokenizer = Tokenizer(
            models.BPE(
                vocabulary,
                [tuple(map(_to_byte_level_string, pair)) for pair in merges],
                ignore_merges=True,
            )
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.cuts = BYTE_LEVEL_DELIMITERS if pattern == BYTE_LEVEL_PATTERN else b""

    def token_bytes(self) -> pa.Array:
        """Return a lookup table from token id to bytes. The last entry is the replacement for unknown ids."""
        vocabulary = self.tokenizer.get_vocab()
        id_to_bytes = [REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            id_to_bytes[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(id_to_bytes, pa.binary())


def _make_encoder(
    tokenizer: Broadcast, delimiters: bytes
) -> Callable[[pa.Array], dict]:
    """Return a function that encodes texts into the list columns ``token_ids``, ``starts`` and ``ends``."""

    def encode_pieces(pieces: list[str]) -> pa.Array:
        encoding = tokenizer.value.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
        fields = {
            "id": np.array(encoding.ids, np.int32),
            "start": spans[::2],
            "end": spans[1::2],
        }
        tokens = pa.StructArray.from_arrays(
            list(map(pa.array, fields.values())), list(fields)
        )
        return to_list_array(
            tokens, np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
        )

    piece_cache = PieceCache(encode_pieces)

    def encode(texts: pa.Array) -> dict:
        pieces, text_bounds = split_into_pieces(texts, delimiters)
        encoded = piece_cache(pieces)
        token_counts = encoded.value_lengths().to_numpy()
        ids, starts, ends = (field.to_numpy() for field in encoded.flatten().flatten())
        char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
        piece_starts = char_offsets[:-1] - np.repeat(
            char_offsets[text_bounds[:-1]], np.diff(text_bounds)
        )
        shift = np.repeat(piece_starts.astype(np.int32), token_counts)
        offsets = lengths_to_offsets(token_counts)[text_bounds]
        columns = {"token_ids": ids, "starts": starts + shift, "ends": ends + shift}
        return {
            name: to_list_array(values, offsets) for name, values in columns.items()
        }

    return encode


def _decode(token_ids: pa.Array, id_to_bytes: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = id_to_bytes.take(
        np.where((ids >= 0) & (ids < len(id_to_bytes)), ids, len(id_to_bytes) - 1)
    )
    return pc.binary_join(
        to_list_array(
            tokens,
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        ),
        b"",
    )


def encode_documents(
    docs: DataFrame,
    bpe: ByteBpe,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and the code point offsets ``starts`` and ``ends``.

    If a character is split across tokens, each of them spans the whole character. With ``round_trip``, the ids
    are also decoded in the same pass into the binary column ``decoded``.

    Null or empty text yields no tokens. Duplicate rows and rows with a null id are encoded like any other row.
    """
    sc = docs.sparkSession.sparkContext
    encode = _make_encoder(sc.broadcast(bpe.tokenizer), bpe.cuts)
    id_to_bytes = sc.broadcast(bpe.token_bytes())

    def encode_batch(batch: pa.RecordBatch) -> dict:
        columns = {"doc_id": batch["doc_id"], **encode(batch["text"])}
        return (
            {**columns, "decoded": _decode(columns["token_ids"], id_to_bytes.value)}
            if round_trip
            else columns
        )

    schema = "doc_id long, token_ids array<int>, starts array<int>, ends array<int>"
    return map_text_batches(
        select_id_and_text(docs, id_col, text_col),
        encode_batch,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode_documents(
    encoded_df: DataFrame,
    bpe: ByteBpe,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, the ``decoded`` bytes and the ``text``.

    A slice of a longer id sequence may begin or end inside a character. The bytes are still exact, but the
    text has U+FFFD at that position. Null or unknown ids decode to U+FFFD; null or empty lists give empty output.
    """
    id_to_bytes = encoded_df.sparkSession.sparkContext.broadcast(bpe.token_bytes())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            for start in range(0, len(token_ids), DECODE_BATCH_ROWS):
                yield _decode(
                    token_ids.slice(start, DECODE_BATCH_ROWS), id_to_bytes.value
                )

    decoded_df = encoded_df.select(
        quoted_col(id_col).alias("doc_id"), decode(quoted_col(ids_col)).alias("decoded")
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
