"""Catalog data model and JSON parsing.

Catalogs and single-build manifests share this JSON structure:

    {"snapshots": [{"name": ..., "uuid": ...}],
     "indices": {NAME: {"id": ..., "snapshots": [{"name": ..., "uuid": ...}]}}}

Each parsed entry becomes its own row, so a large repository is distributed across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from shardwright.functions.arrays import deduplicate_by_key
from shardwright.operators.lookup import Lookup
from shardwright.runtime import materialize

SNAPSHOT_ENTRY_SCHEMA = "struct<name: string, uuid: string>"
INDEX_ENTRY_SCHEMA = f"struct<id: string, snapshots: array<{SNAPSHOT_ENTRY_SCHEMA}>>"
TOP_LEVEL_SCHEMA = "struct<snapshots: array<string>, indices: map<string, string>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

POINTERS_SCHEMA = "repo_id bigint, generation bigint, readable boolean"
_BASE_ENTRY_SCHEMA = "repo_id bigint, generation bigint, added_in bigint, folder string, manifest_id bigint"
INDICES_SCHEMA = f"{_BASE_ENTRY_SCHEMA}, index_name string, index_id string, snapshots array<{SNAPSHOT_ENTRY_SCHEMA}>"
SNAPSHOTS_SCHEMA = (
    f"{_BASE_ENTRY_SCHEMA}, position int, snapshot_name string, snapshot_uuid string"
)


@dataclass(frozen=True)
class Catalogs:
    """Catalog tables for multiple repositories, with one generation per repository.

    Attributes:
        pointers: One row per repository. `generation` is null if nothing has been published yet, and
            `readable` is false if that generation is missing or unusable.
        indices: One row per index. The lineage columns `added_in`, `folder` and `manifest_id`
            identify the generation and staged manifest that added it.
        snapshots: One row per snapshot list entry, with the same lineage columns and its
            `position` in the source list.
    """

    pointers: DataFrame
    indices: DataFrame
    snapshots: DataFrame

    @classmethod
    def from_json(cls, repositories: DataFrame, catalog_files: DataFrame) -> Catalogs:
        """Parse each repository's current catalog from the `body` at its `latest_generation`."""
        pointers = repositories.select(
            "repo_id", col("latest_generation").alias("generation")
        )
        bodies = catalog_files.select("repo_id", "generation", "body")
        current = materialize(
            parse_bodies(bodies.join(pointers, ["repo_id", "generation"]))
        )
        entries = current.selectExpr(
            "*",
            "generation AS added_in",
            "CAST(NULL AS string) AS folder",
            "CAST(NULL AS bigint) AS manifest_id",
        )
        keep_cols = ("repo_id", "generation", "added_in", "folder", "manifest_id")
        return cls(
            pointers.join(
                current.select("repo_id", "usable"), "repo_id", "left"
            ).selectExpr(
                "repo_id",
                "generation",
                "coalesce(usable, generation IS NULL) AS readable",
            ),
            explode_indices(entries, *keep_cols),
            explode_snapshots(entries, *keep_cols),
        )


def with_latest_generation(
    catalog_files: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Join the catalog files of known repositories to their repository's `latest_generation`."""
    pointers = Lookup(repositories.select("repo_id", "latest_generation"))
    return pointers.join(catalog_files, ["repo_id"], salt_by="generation")


def parse_bodies(df: DataFrame) -> DataFrame:
    """Replace the JSON `body` column with a `usable` flag and `snapshots` and `indices` arrays.

    A body is usable if it is a single JSON object with a snapshots array and an indices object.
    Otherwise both arrays are null. Entries are then parsed individually, so a malformed entry
    produces nulls without affecting the others.
    """
    # Spark's parser stops after the first JSON value. Wrap the body in an envelope with a final
    # sentinel key to detect both trailing content and truncated input.
    envelope = concat(lit('{"bodies":['), "body", lit('],"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"bodies array<{TOP_LEVEL_SCHEMA}>, closed boolean",
        STRICT_JSON_OPTIONS,
    )

    def parse_index_entry(entry: Column) -> Column:
        return struct(
            entry["key"].alias("name"),
            F.from_json(entry["value"], INDEX_ENTRY_SCHEMA).alias("entry"),
        )

    other_cols = [name for name in df.columns if name != "body"]
    is_usable = col("usable")
    return (
        # The generator blocks predicate pushdown, which would otherwise parse the JSON again.
        df.select(*other_cols, inline(array(parsed)))
        .selectExpr(
            *other_cols,
            """coalesce(closed AND size(bodies) = 1 AND get(bodies, 0).snapshots IS NOT NULL
                        AND get(bodies, 0).indices IS NOT NULL, false) AS usable""",
            "get(bodies, 0).snapshots AS snapshots",
            "map_entries(get(bodies, 0).indices) AS indices",
        )
        .withColumns(
            {
                "snapshots": when(
                    is_usable,
                    transform(
                        "snapshots",
                        lambda entry: F.from_json(entry, SNAPSHOT_ENTRY_SCHEMA),
                    ),
                ),
                "indices": when(
                    is_usable,
                    transform(
                        deduplicate_by_key(col("indices"), "key"), parse_index_entry
                    ),
                ),
            }
        )
    )


def explode_indices(
    parsed: DataFrame, *keep_cols: str, outer: bool = False
) -> DataFrame:
    """Explode parsed bodies into one row per index. With `outer`, bodies with no indices also produce a row."""
    inline_fn = inline_outer if outer else inline
    return parsed.select(*keep_cols, inline_fn("indices")).selectExpr(
        *keep_cols,
        "name AS index_name",
        "entry.id AS index_id",
        "entry.snapshots AS snapshots",
    )


def explode_snapshots(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode parsed bodies into one row per entry in the top-level snapshot list."""
    return parsed.select(
        *keep_cols, posexplode("snapshots").alias("position", "entry")
    ).selectExpr(
        *keep_cols,
        "position",
        "entry.name AS snapshot_name",
        "entry.uuid AS snapshot_uuid",
    )


def first_snapshot_field(field_name: str) -> Column:
    """Return the 'name' or 'uuid' of an index's first snapshot, which is the one used for restores."""
    return get("snapshots", 0)[field_name].alias(f"snapshot_{field_name}")


def scan_manifests(manifests: DataFrame) -> DataFrame:
    """Return one row per index in each manifest, or a single row for an 'empty' or 'unusable' manifest."""
    parsed = parse_bodies(manifests).selectExpr(
        "*",
        "array_size(snapshots) AS listed_snapshots",
        """CASE WHEN NOT usable THEN 'unusable' WHEN size(indices) = 0 THEN 'empty' ELSE 'ok' END
           AS status""",
    )
    indices = explode_indices(
        parsed, "manifest_id", "repo_id", "status", "listed_snapshots", outer=True
    )
    return indices.select(
        "manifest_id",
        "index_name",
        "repo_id",
        "status",
        "index_id",
        first_snapshot_field("name"),
        first_snapshot_field("uuid"),
        "listed_snapshots",
    )
