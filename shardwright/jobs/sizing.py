"""Jobs that profile the source data before an index build: shard keys, ids, sizes and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from shardwright.functions.text import Analyzer
from shardwright.functions.times import utc_month
from shardwright.jobs import tables
from shardwright.jobs.indices import numeric_id_column, shard
from shardwright.names import ID, SHARD
from shardwright.operators.sharding import shard_by_key
from shardwright.runtime import materialize, new_work_path
from shardwright.sizing import audits, inference, routing, sketches
from shardwright.sizing.topics import TopicalSharding, compute_term_vectors
from shardwright.sources.parquet import write_table


def plan_shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shard skew of a reports index for each candidate shard key and shard count."""
    return routing.compute_shard_skew(
        _read_reports(spark, data_dir),
        ["tenant", "kind", "record_id"],
        [2, 5, 8, 16, 31, 64],
    )


def split_oversized_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting from 4 shards keyed by tenant, recursively split those with over 5% of the reports where possible."""
    reports = _read_reports(spark, data_dir)
    shards = routing.split_oversized(
        reports, "tenant", first_modulus=4, last_modulus=65536, max_percent=5
    )
    return shards.withColumnRenamed("keys", "tenants")


def balance_key_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a routing table that assigns tenants to 8 shards of near-equal size."""
    routing_table = routing.build_balanced_routing(
        _read_reports(spark, data_dir), "tenant", 8
    )
    return write_table(
        routing_table, new_work_path(spark, "routing")
    ).withColumnRenamed("key", "tenant")


def audit_cross_shard_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report ids that would be routed to more than one of 8 shards because their tenant changed."""
    cross_shard_ids = audits.find_cross_shard_ids(
        shard_by_key(_read_reports(spark, data_dir), "tenant", 8), "record_id", "seq"
    )
    return cross_shard_ids.withColumnRenamed("newest_version", "newest_seq")


def audit_hashed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions among hash-generated ids that would make distinct reports overwrite each other."""
    collisions = audits.find_hashed_id_collisions(
        _read_reports(spark, data_dir), "record_id", tables.RECORD_TEXT_COLUMNS, "seq"
    )
    return collisions.withColumnsRenamed(
        {ID: "doc_id", "first_version": "first_seq", "last_version": "last_seq"}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tenants and ids that each account for roughly 1% or more of the reports."""
    return sketches.find_hot_keys(
        _read_reports(spark, data_dir), ["tenant", "record_id"], share=0.01
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text column in the reports, by month and overall."""
    return sketches.estimate_field_cardinality(
        _read_reports(spark, data_dir),
        tables.RECORD_TEXT_COLUMNS,
        utc_month(col("received_at")),
    )


def approx_value_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split article view counts and ratings into 16 buckets of near-equal size."""
    return sketches.estimate_quantile_splits(
        tables.read(spark, data_dir, "articles"), ["view_count", "rating"], parts=16
    )


def approx_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of an 8-shard index of the report messages, per shard and in total."""
    reports = shard_by_key(_read_reports(spark, data_dir), "tenant", 8)
    return sketches.estimate_index_size(
        reports, col("message"), Analyzer()
    ).withColumnRenamed(SHARD, "shard")


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inferred mapping for the prepared documents, and return each field's type and statistics."""
    field_types = materialize(
        inference.infer_field_types(
            tables.read(spark, data_dir, "prepared_docs"), "entries"
        )
    )
    inference.write_inferred_mapping(
        field_types, f"{new_work_path(spark, 'proposal')}/mapping.json"
    )
    return field_types


def topical_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into 8 shards by vocabulary similarity, and write the model and the assignments.

    `cluster` is the learned topic. It is null for articles with no tokens, which are
    sharded by a hash of their id instead.
    """
    tokens = Analyzer().tokens(concat_ws(" ", "title", "body"))
    articles = tables.read(spark, data_dir, "articles")
    term_vectors = compute_term_vectors(
        articles.select(
            col("article_id").cast("string").alias(ID), tokens.alias("tokens")
        )
    )
    model = TopicalSharding.learn(term_vectors, shard_count=8)
    output_path = new_work_path(spark, "topical-shards")
    model.save(spark, f"{output_path}/model")
    assignments = model.assign(term_vectors).select(
        numeric_id_column("article_id"), shard(), col("topic").alias("cluster")
    )
    return write_table(assignments, f"{output_path}/assignment")


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "file_records")
