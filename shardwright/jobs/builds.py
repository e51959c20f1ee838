"""End-to-end builds from Parquet to a snapshot. Each job returns data read back from its snapshot."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, size, when

from shardwright.index.batches import build_monthly, run_requests
from shardwright.index.build import build_index, save_documents
from shardwright.index.snapshot import union_snapshot_tables
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import (
    doc_id,
    exact,
    create_repository,
    sequence,
    shard,
    text,
    unindexed_field,
)
from shardwright.names import GENERATED_ID, ID, INDEX, SHARD, SOURCE
from shardwright.operators.documents import body_from_entries
from shardwright.operators.sharding import shard_by_key, shard_by_routing
from shardwright.plans.request import BuildRequest, IndexSpec
from shardwright.runtime import run_in_parallel, new_work_path
from shardwright.sizing.routing import build_balanced_routing
from shardwright.sources.parquet import write_table

DELIVERY_TABLES = ("file_records", "late_records")
ALLOWED_SOURCE_TABLES = ("cars", "articles", *DELIVERY_TABLES)


def build_index_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index cars, which have no id or shard key, in two evenly sized shards."""
    numeric_types = {
        "mpg": "integer",
        "cyl": "integer",
        "disp": "integer",
        "carb": "integer",
        "qsec": "float",
    }
    fields = {"carmake": text(store=True)} | {
        name: exact(field_type, store=True)
        for name, field_type in numeric_types.items()
    }
    request = BuildRequest(
        index=IndexSpec("cars", "car", "cars", 2, indices.mapping(fields)),
        paths=[tables.path(data_dir, "cars")],
        schema=tables.schema("cars"),
        field_map={"carmake": "name"} | {name: name for name in numeric_types},
    )
    return (
        build_index(request, create_repository(spark))
        .documents()
        .select(shard(), doc_id(), *fields)
    )


def build_index_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the latest valid version of each report, sharded by tenant, and quarantine invalid rows."""
    fields = {
        "path": text(store=True),
        "seen_at": exact("date", store=True),
        "size_kb": exact("integer", store=True),
        "score": exact("float", store=True),
        "message": text(store=True),
    }
    snapshot = build_index(
        indices.make_records_request(data_dir, fields, 8, "tenant"),
        create_repository(spark),
    )
    return snapshot.documents().select(shard(), doc_id(), sequence(), *fields)


def build_index_multi_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the initial and late-arriving reports, sharded by id to deduplicate across the index."""
    fields = {
        "tenant": exact("string", store=True),
        "path": unindexed_field("string"),
        "score_text": unindexed_field("string"),
    }
    request = indices.make_records_request(
        data_dir, fields, 5, "record_id", DELIVERY_TABLES
    )
    return (
        build_index(request, create_repository(spark))
        .documents()
        .select(doc_id(), shard(), sequence(), *fields)
    )


def build_index_even_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index reports without a shard key, and return each id's latest version and number of copies.

    Deduplication only happens within a shard, so the same id can appear in all four shards.
    """
    fields = {"seq": unindexed_field("long"), "path": exact("string", store=True)}
    snapshot = build_index(
        indices.make_records_request(data_dir, fields, 4, None),
        create_repository(spark),
    )
    return (
        snapshot.documents()
        .groupBy(doc_id())
        .agg(
            F.max("seq").alias("seq"),
            max_by("path", "seq").alias("path"),
            count("*").cast("int").alias("copies"),
        )
    )


def build_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-text index of the documents, sharded by source, and return each shard's term dictionary."""
    request = BuildRequest(
        index=IndexSpec(
            "documents", "document", "documents", 4, indices.mapping({"text": text()})
        ),
        paths=[tables.path(data_dir, "documents")],
        schema=tables.schema("documents"),
        field_map={"doc_id": "doc_id", "text": "text"},
        id_field="doc_id",
        partition_field="source",
        version_field="doc_id",
        unique_ids=True,
    )
    terms_df = build_index(request, create_repository(spark)).table("terms")
    return terms_df.select(shard(), "term", "doc_freq", "total_tf")


def build_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index order lines by exact value in 4 evenly sized shards, and return each field's count and range."""
    field_types = {
        "orderkey": "long",
        "partkey": "long",
        "quantity": "integer",
        "extendedprice": "double",
        "returnflag": "string",
        "shipdate": "date",
    }
    mapping = indices.mapping(
        {name: exact(field_type) for name, field_type in field_types.items()}
    )
    request = BuildRequest(
        index=IndexSpec("order-lines", "line", "order-lines", 4, mapping),
        paths=[tables.path(data_dir, "lineitem")],
        schema=tables.schema("lineitem"),
        field_map={name: f"l_{name}" for name in field_types},
    )
    numeric_value = coalesce("v_double", col("v_long").cast("double"))
    return (
        build_index(request, create_repository(spark))
        .table("values")
        .groupBy("field")
        .agg(
            count("*").alias("entries"),
            F.min(numeric_value).alias("lowest"),
            F.max(numeric_value).alias("highest"),
        )
    )


def save_article_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard article headers by topic, save them unchanged, and return each shard's table row counts."""
    headers_df = tables.read(spark, data_dir, "articles").select(
        "article_id", "topic", "title", "view_count"
    )
    index = IndexSpec(
        "headers", "article", "headers", 6, indices.mapping({"title": text(store=True)})
    )
    snapshot = save_documents(
        shard_by_key(headers_df, "topic", index.shard_count),
        create_repository(spark),
        index,
        id_field="article_id",
        shard_column=SHARD,
        sequence_column="article_id",
    )
    return snapshot.table("shards").select(
        shard(), "n_docs", "n_postings", "n_terms", "n_values"
    )


def build_routed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the reports in 8 shards using a balanced routing table instead of hashing the tenant.

    Returns each shard's document count and the count it would have with hash sharding.
    """
    reports_df = tables.read(spark, data_dir, "file_records").select(
        "seq", "tenant", "kind"
    )
    routing_df = write_table(
        build_balanced_routing(reports_df, "tenant", 8), new_work_path(spark, "routing")
    )
    snapshot = save_documents(
        shard_by_routing(reports_df, "tenant", routing_df, 8, salt_by="seq"),
        create_repository(spark),
        IndexSpec(
            "arrivals",
            "report",
            "arrivals",
            8,
            indices.mapping({"tenant": exact("string", store=True)}),
        ),
        id_field="seq",
        shard_column=SHARD,
        sequence_column="seq",
    )
    hash_counts_df = (
        shard_by_key(routing_df, "key", 8)
        .groupBy(SHARD)
        .agg(F.sum("row_count").alias("if_hashed"))
    )
    comparison_df = (
        snapshot.table("shards")
        .join(hash_counts_df, SHARD, "left")
        .fillna({"if_hashed": 0})
    )
    return comparison_df.select(shard(), col("n_docs").alias("documents"), "if_hashed")


def save_prepared_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save schemaless documents to the shards assigned by their producer."""
    prepared_df = tables.read(spark, data_dir, "prepared_docs")
    mapping = indices.mapping({"retries": exact("integer", store=True)}, source=True)
    snapshot = save_documents(
        body_from_entries(prepared_df, "entries"),
        create_repository(spark),
        indices.make_tickets_spec(prepared_df, mapping),
        id_field="uid",
        shard_column="partition_no",
        sequence_column="doc_seq",
    )
    return snapshot.table("docs").select(
        sequence("doc_seq"),
        shard(),
        when(~col(GENERATED_ID), col(ID)).alias("given_id"),
        "retries",
        size(SOURCE).alias("field_count"),
    )


def build_configured_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted build requests, run the valid ones, and return their statuses and row counts."""
    source_paths = {
        table: [tables.path(data_dir, table)] for table in ALLOWED_SOURCE_TABLES
    }
    requests_df = tables.read(spark, data_dir, "index_jobs")
    return run_requests(requests_df, source_paths, create_repository(spark)).drop(
        "reason"
    )


def build_monthly_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one report index per month, and publish the months that have no malformed timestamps."""
    request = indices.make_records_request(
        data_dir, {"seen_at": exact("date", store=True)}, 2, "record_id"
    )
    repository = create_repository(spark)
    build = build_monthly(
        replace(request, strict_times=True), "received_at", repository
    )
    months_df = build.months.selectExpr(
        "index_name",
        "if(malformed_rows > 0, 'failed', 'published') AS status",
        "rows_read",
        "malformed_rows",
    )
    if repository.publish() is None:
        return months_df.withColumn("documents", lit(None).cast("bigint"))
    published_snapshots = repository.restore_all(
        [snapshot.index.name for snapshot in build.snapshots]
    )
    docs_by_index = union_snapshot_tables(published_snapshots, "docs").groupBy(
        col(INDEX).alias("index_name")
    )
    return months_df.join(
        docs_by_index.agg(count("*").alias("documents")), "index_name", "left"
    )


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, publish a rebuild that includes late-arriving records, and restore both by name."""
    repository = create_repository(spark)
    fields = {"path": exact("string", store=True)}
    build_index(
        indices.make_records_request(data_dir, fields, 3, "record_id"), repository
    )
    first_generation = repository.publish()
    build_index(
        indices.make_records_request(data_dir, fields, 3, "record_id", DELIVERY_TABLES),
        repository,
    )
    latest_generation = repository.publish()

    first_snapshot, latest_snapshot = run_in_parallel(
        spark,
        [
            lambda: repository.restore("records", first_generation),
            lambda: repository.restore("records"),
        ],
    )
    first_df, latest_df = (
        snapshot.documents().select(
            lit(generation).cast("bigint").alias("generation"),
            doc_id(),
            sequence(),
            "path",
        )
        for generation, snapshot in (
            (first_generation, first_snapshot),
            (latest_generation, latest_snapshot),
        )
    )
    return first_df.unionByName(latest_df)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the reports in 64 shards keyed by tenant, and return each shard's row counts."""
    request = indices.make_records_request(
        data_dir, {"size_kb": exact("integer", store=True)}, 64, "tenant"
    )
    snapshot = build_index(request, create_repository(spark))
    id_columns = {
        "index_id": lit(snapshot.manifest.index_id),
        "snapshot_uuid": lit(snapshot.manifest.snapshot_uuid),
    }
    shard_counts_df = snapshot.table("shards").select(
        shard(), "n_rows", "n_docs", "n_rejected", "n_replaced"
    )
    return shard_counts_df.withColumns(id_columns)
