"""Test token counts and byte-level BPE against reference tokenizer libraries run on unsplit texts."""

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stayvalue.llm import pieces, queries
from stayvalue.llm.byte_bpe import (
    ByteBpe,
    decode_documents,
    encode_documents,
    read_ranks,
)
from stayvalue.llm.pieces import (
    BYTE_LEVEL_DELIMITERS,
    BYTE_LEVEL_PATTERN,
    PieceCache,
    split_into_pieces,
    tokenizer_path,
)
from stayvalue.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    sha256,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.rows import create_df

FRAGMENTS = [
    *"    \n\n\t\r.,.'s1é日🙂▁\u00a0\u3000\x85\x1c",
    "the",
    "ll",
    "in",
    "aaa",
    "<|endoftext|>",
    "</s>",
]


@pytest.fixture(scope="module")
def bpe():
    return queries.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def ranked():
    ranks = read_ranks(tokenizer_path(queries.BPE_RANKS_FILE))
    return tiktoken.Encoding(
        "ranked", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def rows(rng):
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    return build_rows_with_edge_cases(
        [
            " ".join(rng.choices(generate_words(rng, 500), k=60_000)),
            "日本" * 3_000,
            " " * 3_000,
            *texts,
        ]
    )


def make_reference_token_counter(tokenizer_file):
    if tokenizer_file.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_path(tokenizer_file))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def compute_expected_counts(rows, tokenizer_file, token_limit):
    token_counter = make_reference_token_counter(tokenizer_file)
    counts = [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text in rows
    ]
    return [(*row, row[-1] > token_limit) for row in counts]


def test_splits_text_only_after_words_or_punctuation():
    text_pieces, offsets = split_into_pieces(
        pa.array(["So,  it is...\nDone ", "", "x"]), BYTE_LEVEL_DELIMITERS
    )
    assert text_pieces.to_pylist() == ["So", ",", "  it", " is", "...", "\nDone ", "x"]
    assert list(offsets) == [0, 6, 6, 7]


def test_encodes_each_piece_once_until_cache_is_full(monkeypatch):
    encoded_pieces = []
    cache = PieceCache(
        lambda texts: encoded_pieces.extend(texts)
        or pa.array(map(len, texts), pa.int64())
    )
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() + cache(
        pa.array(["ccc", "bb"])
    ).to_pylist() == [1, 2, 1, 3, 2]
    monkeypatch.setattr(pieces, "MEMO_BYTES", 1)
    assert cache(pa.array(["bb"])).to_pylist() == [2]
    assert encoded_pieces == ["a", "bb", "ccc", "bb"]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_tokenizing_unsplit_texts(spark, rows, name):
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_path(name), limit=10
    )
    assert_same_rows(counts_df, compute_expected_counts(rows, name, 10))


def test_token_ids_match_tiktoken_and_round_trip(spark, rows, bpe, ranked):
    def build_expected_row(doc_id, text):
        starts, ends = (
            [span[i] for span in bpe.tokenizer.encode(text).offsets] for i in (0, 1)
        )
        return doc_id, ranked.encode_ordinary(text), starts, ends, text.encode()

    encoded_df = encode_documents(
        create_documents_df(spark, rows), bpe, round_trip=True
    )
    assert_same_rows(
        encoded_df, [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, rows), bpe), bpe
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_custom_pattern_is_applied_to_unsplit_texts(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"a ": 256,
        b"a b": 257,
        b"xyz": 258,
    }
    encoded_df = encode_documents(
        create_documents_df(spark, [(1, "a bc-xyz-xyzx")]), ByteBpe(ranks, "[a-z ]+")
    )
    assert encoded_df.first().token_ids == [257, *b"c", 258, *b"xyzx"]


def test_decodes_split_multibyte_characters_and_unknown_ids(spark, bpe, ranked):
    first, second, third = (
        ranked.encode_single_token(bytes([byte])) for byte in "日".encode()
    )
    token_id_lists = [
        [first, second, third],
        [first, second],
        [None, -1, 50_256, 10**9],
        [],
        None,
    ]
    tokens_df = add_conflicting_columns(
        create_df(
            spark, "doc_id long, token_ids array<int>", list(enumerate(token_id_lists))
        )
    )
    expected_bytes = ["日".encode(), "日".encode()[:2], "\ufffd".encode() * 4, b"", b""]
    expected = [
        (doc_id, data, data.decode(errors="replace"))
        for doc_id, data in enumerate(expected_bytes)
    ]
    assert_same_rows(decode_documents(tokens_df, bpe), expected)


def test_handles_empty_input(spark, bpe):
    empty_df = create_documents_df(spark, [])
    assert (
        count_tokens(
            empty_df, tokenizer_path(queries.TOKEN_COUNT_TOKENIZER_FILE)
        ).count()
        == 0
    )
    assert decode_documents(encode_documents(empty_df, bpe), bpe).count() == 0


def test_queries_match_reference_tokenizers(spark, sample, ranked):
    rows = (
        queries.read_table(spark, sample.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.token_counts(spark, sample.folder),
        compute_expected_counts(rows, "byte_bpe_50k.json", 1024),
    )
    encoded_rows = [
        (doc_id, ranked.encode_ordinary(text), text) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for doc_id, token_ids, text in encoded_rows
    ]
    assert_same_rows(queries.token_round_trip(spark, sample.folder), expected)
