"""Jobs that compute individual index tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from shardwright.index.writer import FILE_SORT_COLUMNS
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import exact, numeric_id_column, shard, text
from shardwright.maintenance import inspection
from shardwright.names import ID, SHARD
from shardwright.operators import inversion
from shardwright.operators.sharding import cluster_by_shard, shard_by_key
from shardwright.operators.validation import reject_invalid
from shardwright.runtime import new_work_path
from shardwright.sources.parquet import write_table


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize article titles and bodies, and return each token with its position."""
    mapping = indices.mapping({"title": text(), "body": text()})
    tokens_df = inversion.analyze_text(_read_articles(spark, data_dir), mapping)
    return tokens_df.select(
        numeric_id_column("article_id"),
        "field",
        col("position").alias("token_position"),
        "term",
    )


def text_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings for each report's path and message, in 8 shards keyed by tenant."""
    reports_df = shard_by_key(tables.read(spark, data_dir, "file_records"), "tenant", 8)
    documents_df = reports_df.withColumnsRenamed({"seq": ID, "file_path": "path"})
    postings_df = inversion.text_postings(
        documents_df, indices.mapping({"path": text(), "message": text()})
    )
    return postings_df.select(
        "field", "term", numeric_id_column("seq"), shard(), "tf", "positions"
    )


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms and frequencies of article titles and bodies, in 4 shards keyed by site."""
    articles_df = shard_by_key(_read_articles(spark, data_dir), "site", 4)
    postings_df = inversion.text_postings(
        articles_df, indices.mapping({"title": text(), "body": text()})
    )
    return inversion.build_term_dictionary(postings_df).withColumnRenamed(
        SHARD, "shard"
    )


def catch_all_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of each article's concatenated fields, for queries that do not specify a field."""
    fields = ["site", "topic", "published_on", "view_count", "title", "body"]
    documents_df = _read_articles(spark, data_dir).select(ID, *fields)
    postings_df = inversion.text_postings(
        documents_df, indices.mapping({}, catch_all=True)
    )
    return postings_df.select(
        numeric_id_column("article_id"),
        "term",
        "tf",
        get("positions", 0).alias("first_position"),
    )


def exact_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the articles' exact-value index, partitioned by shard and sorted for lookups."""
    field_types = {
        "site": "string",
        "topic": "string",
        "published_on": "date",
        "view_count": "long",
        "rating": "double",
    }
    request = indices.make_articles_request(
        data_dir,
        indices.mapping(
            {name: exact(field_type) for name, field_type in field_types.items()}
        ),
    )
    accepted_df, _ = reject_invalid(indices.read_all_versions(spark, request))
    clustered_df = cluster_by_shard(accepted_df, request.index.shard_count)
    values_df = inversion.exact_value_index(clustered_df, request.index.mapping)
    written_df = write_table(
        values_df, new_work_path(spark, "values"), FILE_SORT_COLUMNS["values"]
    )
    return written_df.select(
        "field", numeric_id_column("article_id"), shard(), *inversion.VALUE_COLUMNS
    )


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, vocabulary and length statistics for article titles and bodies, in 4 shards keyed by site."""
    mapping = indices.mapping({"title": text(), "body": text()})
    postings_df = inversion.text_postings(
        shard_by_key(_read_articles(spark, data_dir), "site", 4), mapping
    )
    articles_df = shard_by_key(tables.read(spark, data_dir, "articles"), "site", 4)
    return inspection.compute_field_statistics(
        articles_df, postings_df, list(mapping.fields)
    ).withColumnRenamed(SHARD, "shard")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "articles").withColumnRenamed("article_id", ID)
