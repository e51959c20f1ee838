"""Catalog audits: index change history, dangling snapshots and indices that share snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    count,
    create_map,
    explode,
    expr,
    lit,
    map_filter,
    map_zip_with,
    min_by,
    struct,
)

from shardwright.catalog.model import Catalogs, parse_bodies, with_latest_generation
from shardwright.operators.components import connected_components
from shardwright.operators.ordering import with_previous_value, with_group_totals
from shardwright.runtime import materialize


def get_index_changes(repositories: DataFrame, catalog_files: DataFrame) -> DataFrame:
    """Return the indices 'added', 'removed' or 'replaced' by each published generation.

    Each generation is compared with the previous usable one. Generations are joined as single
    rows and diffed as maps, so unchanged entries are never exploded into rows.
    """
    published = with_latest_generation(catalog_files, repositories).filter(
        "generation <= latest_generation"
    )
    generations = materialize(
        parse_bodies(published.select("repo_id", "generation", "body"))
        .filter("usable")
        .selectExpr(
            "repo_id",
            "generation",
            # Wrap the id in a struct to distinguish a null id from a missing index name.
            "map_from_entries(transform(indices, i -> (i.name, named_struct('id', i.entry.id)))) AS ids",
        )
    )
    generation_pairs = with_previous_value(
        generations.drop("ids"), ["repo_id"], "generation", "previous_generation"
    )
    previous_generations = generations.toDF("repo_id", "previous_generation", "old_ids")
    id_pairs = map_zip_with(
        coalesce("old_ids", create_map()),
        "ids",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    changes = map_filter(id_pairs, lambda _, pair: ~pair["old"].eqNullSafe(pair["new"]))
    return (
        generations.join(generation_pairs, ["repo_id", "generation"])
        .join(previous_generations, ["repo_id", "previous_generation"], "left")
        .select(*generation_pairs.columns, explode(changes).alias("index_name", "pair"))
        .selectExpr(
            "repo_id",
            "generation",
            "index_name",
            "previous_generation",
            """CASE WHEN pair.old IS NULL THEN 'added' WHEN pair.new IS NULL THEN 'removed'
                    ELSE 'replaced' END AS change""",
            "pair.old.id AS old_index_id",
            "pair.new.id AS new_index_id",
        )
    )


def find_dangling_snapshots(catalogs: Catalogs) -> DataFrame:
    """Return listed snapshots that are not referenced by any index or are listed more than once."""
    keys = ["repo_id", "snapshot_uuid"]
    sort_key = expr("struct(~added_in, folder, ~manifest_id, position)")
    listed_snapshots = (
        catalogs.snapshots.filter("snapshot_uuid IS NOT NULL")
        .groupBy(keys)
        .agg(
            min_by("snapshot_name", sort_key).alias("snapshot_name"),
            count("*").alias("times_listed"),
        )
    )
    reference_counts = (
        _index_snapshot_pairs(catalogs)
        .groupBy(keys)
        .agg(count("*").alias("index_count"))
    )
    snapshot_usage = listed_snapshots.join(reference_counts, keys, "left").fillna(
        {"index_count": 0}
    )
    return snapshot_usage.filter("index_count = 0 OR times_listed > 1")


def group_indices_by_shared_snapshots(catalogs: Catalogs) -> DataFrame:
    """Group indices into connected components linked by shared snapshots.

    Each group is named after its smallest index name. Indices that share a snapshot are linked to
    the one with the smallest name (the hub), not pairwise, so the edge count is linear in catalog size.
    """
    keys = ["repo_id", "index_name"]
    members = materialize(
        with_group_totals(
            _index_snapshot_pairs(catalogs),
            ["repo_id", "snapshot_uuid"],
            "index_name",
            F.min,
            hub="index_name",
        )
    )
    edges = members.selectExpr(
        "struct(repo_id, index_name) AS member",
        "struct(repo_id, hub AS index_name) AS hub",
    )
    roots = connected_components(edges).selectExpr("node.*", "root.index_name AS root")
    # Count each snapshot only at its hub to avoid double counting within a group.
    snapshot_counts = members.filter("index_name = hub").groupBy(keys).count()
    labeled_indices = (
        catalogs.indices.join(roots, keys, "left")
        .join(snapshot_counts, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(root, index_name) AS group_name",
            "coalesce(count, 0) AS hub_of",
        )
    )
    totals = {"group_indices": lit(1), "group_snapshots": "hub_of"}
    groups = with_group_totals(
        labeled_indices, ["repo_id", "group_name"], "index_name", F.sum, **totals
    )
    return groups.select(*keys, "group_name", *totals)


def _index_snapshot_pairs(catalogs: Catalogs) -> DataFrame:
    """Return one row per index and distinct non-null snapshot UUID that it references."""
    uuids = array_distinct(array_compact("snapshots.uuid"))
    return catalogs.indices.select(
        "repo_id", "index_name", explode(uuids).alias("snapshot_uuid")
    )
