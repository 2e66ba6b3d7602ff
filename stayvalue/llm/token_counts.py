"""Count tokens per document. The Python workers return only the counts, never the tokens."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stayvalue.llm.batches import (
    select_id_and_text,
    map_text_batches,
    lengths_to_offsets,
)
from stayvalue.llm.pieces import BYTE_LEVEL_DELIMITERS, PieceCache, split_into_pieces

TokenCounter = Callable[[pa.Array], pa.Array]


def _make_counter(
    count_piece_tokens: Callable[[list[str]], list[int]], delimiters: bytes
) -> TokenCounter:
    """Return a function that splits texts at ``delimiters`` and sums the cached token counts of their pieces."""
    cache = PieceCache(lambda pieces: pa.array(count_piece_tokens(pieces), pa.int64()))

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        pieces, offsets = split_into_pieces(texts, delimiters)
        cumulative_counts = lengths_to_offsets(cache(pieces).to_numpy())[offsets]
        return pa.array(cumulative_counts[1:] - cumulative_counts[:-1])

    return count_text_tokens


def _get_safe_delimiters(tokenizer: Tokenizer) -> bytes:
    """Return the delimiters at which this tokenizer is known to split, or none if pre-splitting may be unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not is_standard_byte_level
        or tokenizer.normalizer
        or any(token.lstrip or token.rstrip for token in added_tokens)
    ):
        return b""
    return BYTE_LEVEL_DELIMITERS.translate(
        None, "".join(token.content for token in added_tokens).encode()
    )


def _make_tokenizers_counter(context: SparkContext, path: str) -> TokenCounter:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = context.broadcast(tokenizer)
    return _make_counter(
        lambda pieces: list(
            map(
                len,
                broadcast_tokenizer.value.encode_batch_fast(
                    pieces, add_special_tokens=False
                ),
            )
        ),
        _get_safe_delimiters(tokenizer),
    )


def _make_sentencepiece_counter(context: SparkContext, path: str) -> TokenCounter:
    model = SentencePieceProcessor(model_file=path)
    broadcast_model = context.broadcast(model)

    def count_piece_tokens(pieces: list[str]) -> list[int]:
        return list(map(len, broadcast_model.value.encode(pieces, num_threads=1)))

    has_multiword_tokens = any(
        "▁" in model.id_to_piece(token_id).lstrip("▁") for token_id in range(len(model))
    )
    if has_multiword_tokens or model.normalize("a") != "▁a":
        return _make_counter(count_piece_tokens, b"")
    # The model prepends a space to its input, so make every piece start with a space and strip it before encoding.
    counter = _make_counter(
        lambda pieces: count_piece_tokens([piece[1:] for piece in pieces]), b" "
    )
    return lambda texts: counter(pc.binary_replace_slice(texts, 0, 0, " "))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a Hugging Face tokenizers ``.json``, and only needs to
    exist on the driver. Counts match the library's output for the whole text, without added special tokens,
    truncation or padding. Special-token strings inside a text are counted as the library encodes them.

    A null or empty text has zero bytes and tokens. Duplicate rows and rows with a null id are counted as usual.
    """
    make_counter = (
        _make_sentencepiece_counter
        if str(tokenizer_file).endswith(".model")
        else _make_tokenizers_counter
    )
    counter = make_counter(docs.sparkSession.sparkContext, str(tokenizer_file))

    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": counter(batch["text"]),
        }

    token_counts = map_text_batches(
        select_id_and_text(docs, id_col, text_col),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
