"""Publishing and maintenance jobs that run across multiple snapshot repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shardwright.catalog import audits, listings, model, moves, publishing, retention
from shardwright.catalog.model import first_snapshot_field
from shardwright.jobs import tables
from shardwright.jobs.tables import read_current_catalogs, create_catalog_store
from shardwright.operators.lookup import Lookup
from shardwright.runtime import new_work_path


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every staged manifest, and resolve the id and first snapshot of its indices."""
    return model.scan_manifests(_read_manifests(spark, data_dir))


def stitch_staged_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the separately built shards of each build, unless a shard is missing its snapshot."""
    output_path = new_work_path(spark, "stitched")
    return listings.stitch_staged_shards(
        _read_manifests(spark, data_dir), _files(spark, data_dir), output_path
    )


def plan_staged_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the moves of staged files into their repositories, and detect name collisions."""
    return moves.plan_moves(
        _files(spark, data_dir), new_work_path(spark, "moves")
    ).entries


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ordered snapshot list that each repository would have after publishing."""
    merged_catalogs = publishing.preview_publication(
        read_current_catalogs(spark, data_dir), _read_manifests(spark, data_dir)
    )
    snapshots_df = publishing.with_snapshot_ordinal(merged_catalogs.snapshots)
    return snapshots_df.select(
        "repo_id",
        "ordinal",
        "snapshot_name",
        "snapshot_uuid",
        publishing.entry_origin(),
    )


def merge_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the entry that publishing would keep for each index name, with its source manifest."""
    merged_catalogs = publishing.preview_publication(
        read_current_catalogs(spark, data_dir), _read_manifests(spark, data_dir)
    )
    return merged_catalogs.indices.select(
        "repo_id", "index_name", "index_id", "manifest_id"
    )


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staged manifests, and return the indices in the new generations."""
    store = create_catalog_store(spark, data_dir)
    join_keys = ["repo_id", "generation"]
    publish_results_df = publishing.publish(
        store, _read_manifests(spark, data_dir), skip_published=False
    )
    new_generations_df = publish_results_df.filter("status = 'published'").selectExpr(
        "repo_id", "latest_generation AS generation"
    )
    snapshot_counts_df = (
        store.latest("snapshots")
        .groupBy(join_keys)
        .agg(count("*").alias("catalog_snapshots"))
    )
    published_df = Lookup(snapshot_counts_df.join(new_generations_df, join_keys)).join(
        store.latest("indices"), join_keys, salt_by="index_name"
    )
    return published_df.select(
        "repo_id",
        "index_name",
        "generation",
        "index_id",
        first_snapshot_field("uuid"),
        publishing.entry_origin(),
        "catalog_snapshots",
    )


def resume_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a publish that wrote its catalogs but did not update the pointers, and return the result.

    The retry rewrites and commits those generations. The next run is a no-op.
    """
    store = create_catalog_store(spark, data_dir)
    manifests_df = _read_manifests(spark, data_dir)
    publishing.prepare(store, publishing.read_staged_manifests(store, manifests_df))
    publish_results_df = publishing.publish(store.reopened(), manifests_df)
    publishing.publish(store.reopened(), manifests_df)

    final_catalogs = store.reopened().current()
    count_dfs = [
        entries_df.groupBy("repo_id").agg(count("*").alias(name))
        for name, entries_df in (
            ("indices", final_catalogs.indices),
            ("snapshots", final_catalogs.snapshots),
        )
    ]
    return (
        final_catalogs.pointers.join(publish_results_df, "repo_id")
        .join(count_dfs[0], "repo_id", "left")
        .join(count_dfs[1], "repo_id", "left")
        .selectExpr(
            "repo_id",
            "status",
            "generation",
            "if(status = 'failed', NULL, coalesce(indices, 0)) AS index_count",
            "if(status = 'failed', NULL, coalesce(snapshots, 0)) AS snapshot_count",
        )
    )


def expire_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all but the three latest indices of each dated series, and return the expired indices' sizes."""
    expired_df = retention.expire_indices(create_catalog_store(spark, data_dir), keep=3)
    return retention.with_index_sizes(expired_df, _files(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indices added, removed or replaced in each generation of each repository."""
    return audits.get_index_changes(
        _read_repositories(spark, data_dir), _read_catalog_files(spark, data_dir)
    )


def dangling_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that republishing left unreferenced by any index, or listed more than once."""
    return audits.find_dangling_snapshots(read_current_catalogs(spark, data_dir))


def snapshot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indices that share snapshots and must therefore be moved or archived together."""
    return audits.group_indices_by_shared_snapshots(
        read_current_catalogs(spark, data_dir)
    )


def orphan_index_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index folders that no current catalog references, and report whether they are still needed."""
    return listings.orphan_index_folders(
        _read_repositories(spark, data_dir),
        _read_catalog_files(spark, data_dir),
        _read_manifests(spark, data_dir),
        _files(spark, data_dir),
    )


def check_restorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published index has all the files required to restore it."""
    return listings.check_restorable(
        read_current_catalogs(spark, data_dir), _files(spark, data_dir)
    )


def forecast_repository_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each repository's daily growth, and forecast its size 30 days after it last grew."""
    return retention.forecast_growth(_files(spark, data_dir), days_ahead=30)


def _read_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "repositories")


def _read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "catalog_files")


def _read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "staged_manifests")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "snapshot_files")
