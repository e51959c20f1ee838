"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, redaction and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from shardwright.llm import bpe, decontamination, jobs, minhash, quality, secret_scan
from shardwright.runtime import new_work_path, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels.

    Null text is scored as an empty string. If no document is labeled, all documents are kept.
    """
    return quality.drop_low_quality(
        docs,
        jobs.train_quality_model(
            spark, sf_dir, quality.compute_document_statistics(docs)
        ),
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 similarity threshold on 5-word shingles), keeping the smallest id.

    Documents with no words or no id never match other documents. Identical rows are reduced to one.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.MinMaxHash(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items. Documents with no words are kept."""
    return decontamination.remove_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust `n_chars` accordingly. Rows with no credentials or null text are unchanged."""
    text_length = coalesce(length("text"), lit(0))
    offset_df = docs.withColumn("n_chars", col("n_chars") - text_length)
    redacted_df = secret_scan.redact_secrets(
        offset_df, jobs.train_secret_model(spark), path="source"
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text of each document. Null text produces no token ids."""
    encoded_df = bpe.encode_documents(
        docs, jobs.load_word_tokenizer(spark), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage's output is written to shared storage and read back."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = jobs.read(spark, sf_dir, "documents")
    output_path = new_work_path(spark, "corpus")
    with scratch_tables(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
