"""Merge staged manifests into their repositories' catalogs.

Staged manifests are rows of (manifest_id, repo_id, folder, body). Within a repository, a higher
`manifest_id` means a newer manifest.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, min_by, struct

from shardwright.catalog.model import (
    Catalogs,
    explode_indices,
    parse_bodies,
    explode_snapshots,
)
from shardwright.catalog.store import SNAPSHOT_KEY, CatalogStore
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import running_sums
from shardwright.runtime import materialize

logger = logging.getLogger(__name__)

# Sort orders for deduplicating by index name; the first entry is kept. `~` reverses numeric order.
STAGED_FIRST = ("~added_in", "folder", "~manifest_id")
LATEST_MANIFEST_FIRST = ("manifest_id IS NULL", "~manifest_id")


@dataclass(frozen=True)
class Publication:
    """Generations that have been written but not yet committed.

    Attributes:
        decisions: The publish status of each repository; see `decide_publish_status`.
        id: The id to pass to `CatalogStore.commit`, or None if there is nothing to publish.
    """

    decisions: DataFrame
    id: str | None


def publish(
    store: CatalogStore, manifests: DataFrame, skip_published: bool = True
) -> DataFrame:
    """Publish the next generation of each repository with staged changes.

    With `skip_published`, manifests with no new snapshots are skipped. This makes publishing
    idempotent: staging never needs clearing, and a run interrupted at any point can be retried.
    Returns the publish decision for every repository.
    """
    publication = prepare(
        store, read_staged_manifests(store, manifests, skip_published)
    )
    if publication.id:
        store.commit(publication.id)
    return publication.decisions


def read_staged_manifests(
    store: CatalogStore, manifests: DataFrame, skip_published: bool = True
) -> DataFrame:
    """Parse manifests for `prepare`. Unusable ones are kept because they block their repository from publishing."""
    staged = materialize(
        parse_bodies(manifests.select("manifest_id", "repo_id", "folder", "body"))
    )
    if not skip_published:
        return staged
    keys = ["repo_id", "folder", "manifest_id"]
    # Treat retired snapshots as published so they are not re-added after retention drops them.
    unpublished_snapshots = (
        explode_snapshots(staged, *keys)
        .filter("snapshot_uuid IS NOT NULL")
        .join(store.ever_published(), SNAPSHOT_KEY, "left_anti")
    )
    return materialize(
        staged.join(unpublished_snapshots, keys, "left_semi").unionByName(
            staged.filter("NOT usable")
        )
    )


def prepare(
    store: CatalogStore, staged: DataFrame, precedence: Sequence[str] = STAGED_FIRST
) -> Publication:
    """Write new generations from the parsed manifests without committing them."""
    current = store.current()
    decisions = Lookup(decide_publish_status(current.pointers, staged))
    status_counts = decisions.table.groupBy("status", "reason").count().collect()
    for status, reason, repo_count in status_counts:
        if status == "failed":
            logger.warning("%d repositories cannot publish: %s", repo_count, reason)
    if not any(row.status == "published" for row in status_counts):
        return Publication(decisions.table, None)
    updated_catalogs = build_next_generation(current, staged, decisions, precedence)
    return Publication(decisions.table, store.prepare(updated_catalogs))


def decide_publish_status(pointers: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each repository's publish `status`, failure `reason` (if any) and generation.

    The whole repository is 'failed' if its catalog or any of its manifests is unusable. Otherwise
    it is 'published' if any manifest lists a snapshot, and 'unchanged' if none does.
    `latest_generation` is the value of its pointer after publishing.
    """
    manifest_summary = staged.groupBy("repo_id").agg(
        expr("bool_or(NOT usable) AS broken"),
        expr("bool_or(size(snapshots) > 0) AS has_news"),
    )
    return (
        pointers.join(manifest_summary, "repo_id", "left")
        .selectExpr(
            "*",
            """CASE WHEN NOT readable THEN 'the current catalog is missing or unusable'
                    WHEN broken THEN 'a staged manifest is unusable' END AS reason""",
        )
        .selectExpr(
            "repo_id",
            """CASE WHEN reason IS NOT NULL THEN 'failed' WHEN has_news THEN 'published'
                    ELSE 'unchanged' END AS status""",
            "reason",
            """if(reason IS NULL AND has_news, coalesce(generation + 1, 0), generation)
               AS latest_generation""",
        )
    )


def build_next_generation(
    current: Catalogs,
    staged: DataFrame,
    decisions: Lookup,
    precedence: Sequence[str] = STAGED_FIRST,
) -> Catalogs:
    """Build the merged catalogs for repositories marked 'published' in `decisions`."""

    def assign_next_generation(entries: DataFrame, salt_by: str) -> DataFrame:
        added_in_col = (
            "added_in" if "added_in" in entries.columns else "latest_generation"
        )
        return (
            decisions.join(entries, ["repo_id"], salt_by)
            .filter("status = 'published'")
            .withColumns(
                {"added_in": col(added_in_col), "generation": col("latest_generation")}
            )
            .drop("status", "reason", "latest_generation")
        )

    keep_cols = ("repo_id", "folder", "manifest_id")
    return Catalogs(
        pointers=decisions.table.filter("status = 'published'").selectExpr(
            "repo_id", "latest_generation AS generation", "true AS readable"
        ),
        indices=merge_indices(
            assign_next_generation(explode_indices(staged, *keep_cols), "manifest_id"),
            assign_next_generation(current.indices, "index_name"),
            precedence,
        ),
        snapshots=merge_snapshots(
            assign_next_generation(
                explode_snapshots(staged, *keep_cols), "manifest_id"
            ),
            assign_next_generation(current.snapshots, "snapshot_uuid"),
        ),
    )


def preview_publication(current: Catalogs, manifests: DataFrame) -> Catalogs:
    """Return the catalogs that publishing all `manifests` would write (a dry run)."""
    staged = materialize(parse_bodies(manifests))
    return build_next_generation(
        current, staged, Lookup(decide_publish_status(current.pointers, staged))
    )


def merge_indices(
    staged: DataFrame, existing: DataFrame, precedence: Sequence[str] = STAGED_FIRST
) -> DataFrame:
    """Merge staged and existing indices, keeping the first row by `precedence` per repository and index name."""
    keys = ["repo_id", "index_name"]
    entry = struct(*[name for name in existing.columns if name not in keys])
    sort_key = struct(*[expr(sort_expr) for sort_expr in precedence])
    deduplicated = (
        staged.unionByName(existing)
        .groupBy(keys)
        .agg(min_by(entry, sort_key).alias("entry"))
    )
    return deduplicated.select(*keys, "entry.*")


def merge_snapshots(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Union the snapshot lists, keeping duplicates.

    Each row includes its own sort keys, so existing entries do not need renumbering.
    """
    return staged.unionByName(existing)


def with_snapshot_ordinal(snapshots: DataFrame) -> DataFrame:
    """Add each entry's zero-based `ordinal` within its repository's snapshot list.

    Entries are sorted by the generation that added them (newest first), then folder, then manifest
    (newest first), then position within the manifest.
    """
    order_by = [desc("added_in"), "folder", desc("manifest_id"), "position"]
    numbered = running_sums(snapshots, ["repo_id"], order_by, {"ordinal": lit(1)})
    return numbered.withColumn("ordinal", (col("ordinal") - 1).cast("int"))


def entry_origin() -> Column:
    """Return an `origin` column: 'staged' if a manifest added the entry in this generation, otherwise 'existing'."""
    is_new = "added_in = generation AND manifest_id IS NOT NULL"
    return expr(f"if({is_new}, 'staged', 'existing') AS origin")
