"""Jobs that run the operators on the sample corpus. Each job takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from shardwright.jobs.tables import path
from shardwright.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    minhash,
    quality,
    secret_scan,
    token_counts,
)
from shardwright.llm.discriminant import QuadraticDiscriminant
from shardwright.llm.secret_examples import generate_synthetic_findings
from shardwright.llm.token_store import write_token_store
from shardwright.llm.tokenizer import TokenizerFile, get_tokenizer_path
from shardwright.runtime import materialize, new_work_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOD_TOKEN_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, table))


def load_word_tokenizer(spark: SparkSession) -> TokenizerFile:
    return TokenizerFile(spark, get_tokenizer_path(WORD_TOKENIZER_FILE))


def train_secret_model(spark: SparkSession) -> secret_scan.SecretModel:
    """Train the secret scanner on synthetic findings, since the sample corpus has no reviewed ones."""
    vocabulary = secret_scan.extract_vocabulary_words(load_word_tokenizer(spark))
    return secret_scan.train_secret_model(
        generate_synthetic_findings(spark, vocabulary), vocabulary
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, stats_df: DataFrame
) -> QuadraticDiscriminant:
    """Fit the quality model on 80% of the labels, holding out the rest for evaluation."""
    return quality.fit_quality_model(
        stats_df, read(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    encoded_df = bpe.encode_documents(
        read(spark, data_dir, "documents"),
        load_word_tokenizer(spark),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credentials in every document, and return them with the redacted text."""
    return secret_scan.scan_secrets(
        read(spark, data_dir, "documents"), train_secret_model(spark), path="source"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict the language of every document."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and flag contaminated documents."""
    report = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each one back through the store's index."""
    documents = read(spark, data_dir, "documents")
    output_dir = new_work_path(spark, "tokens")
    store = write_token_store(
        documents, load_word_tokenizer(spark), output_dir, EOD_TOKEN_ID
    )
    stored_df = store.read(store.keys(), as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the quality labels, and score every document."""
    stats_df = materialize(
        quality.compute_document_statistics(read(spark, data_dir, "documents"))
    )
    scores = quality.score_quality(
        stats_df, train_quality_model(spark, data_dir, stats_df)
    )
    predicted_label = (col("score") >= quality.MIN_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def count_tokens_by_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, and attribute them to its sentences."""
    tokenizer = TokenizerFile(spark, get_tokenizer_path(BYTE_TOKENIZER_FILE))
    documents = read(spark, data_dir, "documents")
    return token_counts.attribute_tokens(
        documents, token_counts.sentence_sections(), tokenizer
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return minhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), minhash.MinMaxHash(shingle_words=2)
    )


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold
