"""Jobs that modify and compare snapshots. Each job first builds its own input snapshots."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    from_json,
)

from shardwright.functions.times import utc_month
from shardwright.index.batches import build_monthly
from shardwright.index.build import build_index
from shardwright.index.ledger import union_tables
from shardwright.index.snapshot import Snapshot, union_snapshot_tables
from shardwright.index.writer import write_snapshot
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import (
    doc_id,
    exact,
    create_repository,
    numeric_id_column,
    sequence,
    shard,
    text,
    unindexed_field,
)
from shardwright.maintenance import compaction, inspection, rewrites
from shardwright.names import ID, INDEX, SHARD, SOURCE
from shardwright.operators.documents import upsert_by_id
from shardwright.operators.sharding import cluster_by_shard, shard_by_key
from shardwright.runtime import run_in_parallel, new_work_path
from shardwright.search.matching import find_by_term
from shardwright.search.values import find_by_value
from shardwright.sources.literals import literal_map, create_local_df

QUARTERLY_STATS_SCHEMA = "index_name string, months int, documents_in bigint, documents bigint, postings bigint, terms bigint"


def update_index_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving reports into the published index and return the updated term dictionary."""
    repository = create_repository(spark)
    fields = {"message": text()}
    base_snapshot = build_index(
        indices.make_records_request(data_dir, fields, 5, "record_id"), repository
    )
    repository.publish()
    update_request = indices.make_records_request(
        data_dir, fields, 5, "record_id", ["late_records"]
    )
    updated_snapshot = rewrites.apply_delivery(
        base_snapshot, update_request, repository
    )
    repository.publish()
    return (
        updated_snapshot.table("terms")
        .groupBy("term")
        .agg(F.sum("doc_freq").alias("doc_freq"), F.sum("total_tf").alias("total_tf"))
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that a rebuild with late-arriving records would add, remove or change.

    Each snapshot excludes reports whose latest version marks the file as deleted.
    """
    fields = {
        name: unindexed_field("string")
        for name in ("file_path", "kind", "message", "tenant")
    }
    repository = create_repository(spark)

    def build_snapshot(source_tables: Sequence[str]) -> Snapshot:
        request = indices.make_records_request(
            data_dir, fields, 5, "record_id", source_tables
        )
        latest_df = upsert_by_id(indices.read_all_versions(spark, request))
        return write_snapshot(
            latest_df.filter("kind IS DISTINCT FROM 'deleted'"),
            repository,
            request.index,
        )

    old_snapshot, new_snapshot = run_in_parallel(
        spark,
        [
            partial(build_snapshot, ["file_records"]),
            partial(build_snapshot, ["file_records", "late_records"]),
        ],
    )
    changes_df = inspection.diff_snapshots(old_snapshot, new_snapshot, list(fields))
    return changes_df.select(
        doc_id(), "change", array_join("changed_fields", ",").alias("changed_fields")
    )


def reshard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard reports from 8 shards keyed by tenant to 5 keyed by ID, deduplicating by ID."""
    repository = create_repository(spark)
    old_snapshot = build_index(
        indices.make_records_request(data_dir, {"path": text(store=True)}, 8, "tenant"),
        repository,
    )
    new_snapshot, reassignments_df = rewrites.reshard(old_snapshot, ID, 5, repository)
    return (
        new_snapshot.documents()
        .join(reassignments_df, [ID, SHARD])
        .select(
            doc_id(),
            col(SHARD).alias("new_shard"),
            "old_shard",
            sequence(),
            "path",
            "copies_dropped",
        )
    )


def reindex_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an index of exact-match strings from `_source`, with analyzed paths and numeric sizes."""
    repository = create_repository(spark)
    string_mapping = indices.mapping(
        {name: exact("string") for name in ("path", "size_kb", "kind")}, source=True
    )
    old_snapshot = build_index(
        indices.make_arrivals_request(data_dir, string_mapping, 4), repository
    )
    fields = {
        "path": text(),
        "size_kb": exact("long", store=True),
        "kind": exact("string", store=True),
    }
    new_snapshot = rewrites.reindex(old_snapshot, indices.mapping(fields), repository)
    term_counts_df = new_snapshot.table("postings").groupBy(ID, SHARD).count()
    return (
        new_snapshot.documents()
        .join(term_counts_df, [ID, SHARD], "left")
        .select(
            numeric_id_column("seq"),
            "size_kb",
            "kind",
            expr("int(coalesce(count, 0)) AS path_terms"),
        )
    )


def merge_monthly_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly report indices into quarterly indices and return their size statistics."""
    repository = create_repository(spark)
    request = indices.make_records_request(
        data_dir, {"message": text()}, 2, "record_id"
    )
    snapshots_by_quarter = defaultdict(list)
    for snapshot in build_monthly(request, "received_at", repository).snapshots:
        year_prefix, month = snapshot.index.name.rsplit("-", 1)
        snapshots_by_quarter[f"{year_prefix}-q{(int(month) + 2) // 3}"].append(snapshot)
    if not snapshots_by_quarter:
        return create_local_df(spark, [], QUARTERLY_STATS_SCHEMA)
    quarterly_snapshots = rewrites.consolidate(snapshots_by_quarter, repository)

    monthly_snapshots = [
        snapshot for group in snapshots_by_quarter.values() for snapshot in group
    ]
    quarter_by_index = literal_map(
        {
            snapshot.index.name: name
            for name, group in snapshots_by_quarter.items()
            for snapshot in group
        }
    )
    # Every index has a shard 0, so counting those rows gives the number of monthly indices.
    monthly_stats_df = union_snapshot_tables(monthly_snapshots, "shards").select(
        quarter_by_index[col(INDEX)].alias(INDEX),
        expr(f"{SHARD} = 0 AS is_month"),
        expr("n_docs AS n_docs_in"),
    )
    quarterly_stats_df = union_snapshot_tables(quarterly_snapshots, "shards").select(
        INDEX, "n_docs", "n_postings"
    )
    vocabulary_df = (
        union_snapshot_tables(quarterly_snapshots, "terms")
        .select(INDEX, "term")
        .distinct()
    )
    return (
        union_tables(monthly_stats_df, quarterly_stats_df, vocabulary_df)
        .groupBy(col(INDEX).alias("index_name"))
        .agg(
            count_if("is_month").cast("int").alias("months"),
            F.sum("n_docs_in").alias("documents_in"),
            F.sum("n_docs").alias("documents"),
            F.sum("n_postings").alias("postings"),
            count("term").alias("terms"),
        )
    )


def delete_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete reports matching `path:copy` or `kind:deleted` and compare shard statistics before and after."""
    repository = create_repository(spark)
    mapping = indices.mapping({"path": text(), "kind": exact("string")})
    old_snapshot = build_index(
        indices.make_arrivals_request(data_dir, mapping, 8), repository
    )
    to_delete_df = find_by_term(old_snapshot, "path", "copy").union(
        find_by_value(old_snapshot, "kind", "deleted")
    )
    new_snapshot = rewrites.delete_documents(old_snapshot, to_delete_df, repository)
    stats_before_df = old_snapshot.table("shards").selectExpr(
        SHARD, "n_docs AS documents_before"
    )
    return stats_before_df.join(new_snapshot.table("shards"), SHARD).selectExpr(
        f"{SHARD} AS shard",
        "documents_before",
        "documents_before - n_docs AS deleted",
        "n_docs AS documents_after",
        "n_postings AS postings_after",
        "n_terms AS terms_after",
    )


def rebuild_text_from_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each article's searchable body from an index that neither stored nor kept it."""
    request = indices.make_articles_request(data_dir, indices.mapping({"body": text()}))
    recovered_df = inspection.recover_text(
        build_index(request, create_repository(spark)), "body"
    )
    return recovered_df.select(
        numeric_id_column("article_id"), "token_count", "recovered_text"
    )


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an article index as bulk requests for a search cluster and parse the exported records."""
    fields = {
        "title": text(),
        "published_on": exact("date"),
        "view_count": exact("long"),
    }
    request = indices.make_articles_request(
        data_dir, indices.mapping(fields, source=True)
    )
    exported_df = build_index(request, create_repository(spark)).export(
        new_work_path(spark, "export")
    )
    parsed_df = exported_df.withColumn(
        "body", from_json(SOURCE, "title string, published_on date, view_count bigint")
    )
    return parsed_df.select(
        col(INDEX).alias("index_name"), numeric_id_column("article_id"), "body.*"
    )


def optimize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an index of report paths and return shard statistics with file counts before and after."""
    repository = create_repository(spark)
    old_snapshot = build_index(
        indices.make_arrivals_request(data_dir, indices.mapping({"path": text()}), 4),
        repository,
    )
    new_snapshot = rewrites.optimize(old_snapshot, repository)

    def count_posting_files(snapshot: Snapshot, output_col: str) -> DataFrame:
        return (
            snapshot.table("postings")
            .groupBy(SHARD)
            .agg(count_distinct("_metadata.file_path").alias(output_col))
        )

    return (
        new_snapshot.table("shards")
        .join(count_posting_files(old_snapshot, "files_before"), SHARD, "left")
        .join(count_posting_files(new_snapshot, "files_after"), SHARD, "left")
        .select(
            shard(), "n_docs", "n_postings", "n_terms", "files_before", "files_after"
        )
        .fillna(0)
    )


def compact_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports partitioned by shard and month, compact each shard, and return its file statistics."""
    work_dir = new_work_path(spark, "compaction")
    reports_df = shard_by_key(tables.read(spark, data_dir, "file_records"), "tenant", 8)
    monthly_df = reports_df.withColumn("month", utc_month(col("received_at")))
    cluster_by_shard(monthly_df, 8, split_by="seq").write.partitionBy(
        SHARD, "month"
    ).parquet(f"{work_dir}/pieces")
    partitioned_df = spark.read.schema(monthly_df.schema).parquet(f"{work_dir}/pieces")

    compacted_df = compaction.compact_shards(
        partitioned_df.drop("month"), f"{work_dir}/compacted", "seq", 1_000_000
    )
    stats_before_df = partitioned_df.groupBy(SHARD).agg(
        count_distinct("month").alias("pieces_before")
    )
    stats_after_df = compacted_df.groupBy(SHARD).agg(
        count("*").alias("documents"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        expr("coalesce(sum(length(message)), 0) AS message_chars"),
        count_distinct("_metadata.file_path").alias("files_after"),
    )
    return stats_before_df.join(stats_after_df, SHARD).select(shard(), "*").drop(SHARD)
