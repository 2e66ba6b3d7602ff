"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the table directory described in
``stayvalue.llm.queries``. Run the pipeline with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.llm.byte_bpe import encode_documents
from stayvalue.llm.decontamination import drop_contaminated
from stayvalue.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from stayvalue.llm.quality import drop_low_quality
from stayvalue.llm.queries import load_bpe_vocabulary, train_quality_model, read_table
from stayvalue.llm.secrets import redact_secrets
from stayvalue.session import build_session
from stayvalue.sources.folders import replace_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest ID in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if the column is present."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``token_ids``, token count and the SHA-256 of the decoded bytes."""
    return encode_documents(docs, load_bpe_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
