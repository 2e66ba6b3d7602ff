"""Queries that run each corpus operator on a directory of Parquet tables, replacing large outputs with digests.

The directory holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). Each query requires only the
tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.llm.byte_bpe import ByteBpe, encode_documents, read_ranks
from stayvalue.llm.decontamination import find_contamination
from stayvalue.llm.embeddings import find_embedding_duplicates
from stayvalue.llm.licences import scan_licences
from stayvalue.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from stayvalue.llm.pieces import tokenizer_path
from stayvalue.llm.quality import QualityModel, fit_quality_model, score_quality
from stayvalue.llm.secrets import SECRET_PATTERNS, find_secrets
from stayvalue.llm.substrings import remove_repeated_passages
from stayvalue.llm.token_counts import count_tokens
from stayvalue.llm.urls import count_words, classify_urls, strip_html_tags

TOKEN_COUNT_TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Hold out a third of the documents from quality model training.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"
# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labeled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def load_bpe_vocabulary() -> ByteBpe:
    """Load the multilingual BPE vocabulary used to encode documents."""
    return ByteBpe(read_ranks(tokenizer_path(BPE_RANKS_FILE)))


def _array_sha256(values: Column) -> Column:
    """Return the SHA-256 of an array's comma-joined values."""
    return F.sha2(F.array_join(values, ","), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links at cosine similarity 0.98, its group and whether it is the representative."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, label_col="label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages repeated from an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. Hostnames are segmented using word counts from the pages."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(
        pages,
        rules,
        count_words(pages.select(strip_html_tags(F.col("html")).alias("text"))),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKEN_COUNT_TOKENIZER_FILE),
        limit=1024,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), load_bpe_vocabulary(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _array_sha256(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of the matches and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _array_sha256(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence sentences, detected licences and how restrictive they are."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group at Jaccard similarity 0.8 on word bigrams, and whether it is the representative."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle=2, threshold=0.8),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_sha256(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )
