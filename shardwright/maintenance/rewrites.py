"""Copy-on-write operations that derive new snapshots from existing ones.

Only `reindex` reanalyzes existing text; other operations reuse each document's postings and values.
Deletions and deliveries rewrite only the affected shards and share the rest with the old snapshot,
unless the target is another repository. Every rewrite carries forward the rejects and the shard
table's counts, so a snapshot accounts for every row ever ingested into it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from shardwright.errors import InvalidRequest
from shardwright.functions.hashing import shard_for_key
from shardwright.index.build import (
    extract_sharded_fields,
    build_request_contents,
    apply_index_mapping,
)
from shardwright.index.ledger import (
    counts_after_removal,
    prior_dropped_counts,
    intake,
    union_tables,
)
from shardwright.index.manifest import Manifest, Part
from shardwright.index.repository import Repository
from shardwright.index.snapshot import Snapshot, union_snapshot_tables
from shardwright.index.writer import (
    SnapshotContents,
    index_contents,
    stage_contents,
    total_shards,
    write_shards,
)
from shardwright.names import (
    ID,
    INDEX,
    ORIGIN,
    ROWS,
    SHARD,
    VERSION,
    document_key,
    shard_key_columns,
)
from shardwright.operators.documents import column_as_text
from shardwright.operators.inversion import SORTED_ROW_BYTES
from shardwright.operators.lookup import Lookup
from shardwright.operators.sharding import cluster_by_shard, join_by_shard
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import BuildRequest, IndexSpec
from shardwright.runtime import materialize
from shardwright.sources.literals import literal_map, create_local_df
from shardwright.sources.parquet import fingerprint_files, scan_parquet

# Tables in which each row belongs to one document. Terms are recomputed from the postings.
DOCUMENT_TABLES = ("postings", "values", "docs")
CARRIED_TABLES = (*DOCUMENT_TABLES, "rejects")


def delete_documents(
    snapshot: Snapshot, keys_to_delete: DataFrame, repository: Repository
) -> Snapshot:
    """Stage a version of `snapshot` without the documents matching the given `_shard` and `_id` keys."""
    key_lookup = Lookup(keys_to_delete.select(ID, SHARD))
    parts = _replace_shards(
        snapshot,
        key_lookup.table,
        _exclude_documents(snapshot, key_lookup, deleted=True),
        repository,
    )
    return _stage_next_version(snapshot, snapshot.index, parts, repository)


def apply_delivery(
    snapshot: Snapshot, request: BuildRequest, repository: Repository
) -> Snapshot:
    """Upsert an incremental delivery and stage the result as a new version of `snapshot`.

    `request` is the snapshot's original request with the delivery's paths. Each accepted document
    replaces the one with the same id and shard, so the result matches a full rebuild from all paths,
    including rejects and counts. Paths whose file fingerprint has already been ingested are skipped.
    """
    if (
        replace(request.index, snapshot_name=snapshot.index.snapshot_name)
        != snapshot.index
    ):
        raise InvalidRequest(
            "a delivery must keep the index's name, type, shard count and mapping"
        )
    origin = col(ORIGIN)
    ingested = snapshot.manifest.deliveries
    df = scan_parquet(snapshot.spark, request.paths, request.schema)
    fingerprints = [fingerprint_files(snapshot.spark, [path]) for path in request.paths]
    new_deliveries = {
        i: fingerprint
        for i, fingerprint in enumerate(fingerprints)
        if fingerprint not in ingested
    }
    last_delivery = (
        snapshot.table("docs").agg(F.max(f"{VERSION}.delivery")).collect()[0][0] or 0
    )
    df = df.filter(origin["delivery"].isin(list(new_deliveries)))
    df = df.withColumn(
        ORIGIN, origin.withField("delivery", origin["delivery"] + (last_delivery + 1))
    )
    with build_request_contents(
        extract_sharded_fields(df, request), request
    ) as delivery:
        retained = _exclude_documents(
            snapshot, Lookup(delivery.tables["docs"].select(ID, SHARD)), deleted=False
        )
        parts = _replace_shards(
            snapshot, delivery.intake, _union_contents(retained, delivery), repository
        )
    return repository.stage(
        Manifest.new(
            request.index, parts, request.schema, [*ingested, *new_deliveries.values()]
        )
    )


def reindex(snapshot: Snapshot, mapping: Mapping, repository: Repository) -> Snapshot:
    """Rebuild `snapshot` from its stored sources with a new mapping and stage the result.

    Ids, shards and versions are preserved. Documents incompatible with the new mapping are rejected.
    """
    index = replace(snapshot.index, mapping=mapping)
    prior_dropped = SnapshotContents(
        _load_tables(snapshot, ["rejects"]),
        prior_dropped_counts(snapshot.table("shards")),
    )
    documents = apply_index_mapping(
        cluster_by_shard(snapshot.sources(), index.shard_count), mapping
    )
    with index_contents(documents, mapping, index.shard_count) as contents:
        return _rewrite(
            snapshot, index, _union_contents(contents, prior_dropped), repository
        )


def optimize(snapshot: Snapshot, repository: Repository) -> Snapshot:
    """Stage the same index with each shard's sorted files merged into one sorted run."""
    tables = _load_tables(snapshot)
    contents = SnapshotContents(
        tables,
        union_tables(
            intake(tables["docs"]), prior_dropped_counts(snapshot.table("shards"))
        ),
    )
    return _rewrite(snapshot, snapshot.index, contents.merged(), repository)


def reshard(
    snapshot: Snapshot, shard_key: str, shard_count: int, repository: Repository
) -> tuple[Snapshot, DataFrame]:
    """Stage `snapshot` in `shard_count` shards keyed by `_id` or by a retrievable field.

    Duplicate ids within a new shard are deduplicated, keeping the latest version. Previously rejected,
    replaced or deleted rows no longer have a shard key, so they are counted under their old shard
    modulo `shard_count`. Returns the staged snapshot and a DataFrame with each retained document's
    `_id`, new `_shard`, `old_shard` and `copies_dropped`.
    """
    documents = snapshot.documents()
    if shard_key not in documents.columns:
        raise InvalidRequest(
            f"field {shard_key!r} is neither stored nor kept in the source"
        )
    moves = _plan_moves(
        documents,
        SHARD,
        shard_for_key(column_as_text(documents, shard_key), shard_count),
    )
    contents = _apply_moves(
        moves,
        _load_tables(snapshot),
        snapshot.table("shards"),
        SHARD,
        col(SHARD) % shard_count,
    )
    index = replace(snapshot.index, shard_count=shard_count)
    return _rewrite(
        snapshot, index, contents.clustered(shard_count), repository
    ), moves.selectExpr(
        ID,
        f"_target AS {SHARD}",
        f"{SHARD} AS old_shard",
        f"int({ROWS} - 1) AS copies_dropped",
    )


def consolidate(
    groups: dict[str, Sequence[Snapshot]], repository: Repository
) -> list[Snapshot]:
    """Merge each group of snapshots into one index named after the group's key, in a single pass.

    All snapshots must have the same sharding and mapping. The latest version of each id is kept per shard.
    """
    snapshots = [snapshot for group in groups.values() for snapshot in group]
    target_by_source = {
        snapshot.index.name: name
        for name, group in groups.items()
        for snapshot in group
    }
    if not snapshots:
        return []
    first_snapshot = snapshots[0]
    if len(target_by_source) < len(snapshots):
        raise InvalidRequest("the indices to merge must have different names")
    layouts = [
        (snapshot.index.shard_count, snapshot.index.mapping) for snapshot in snapshots
    ]
    if any(layout != layouts[0] for layout in layouts):
        raise InvalidRequest(
            "the indices to merge must have the same shard count and mapping"
        )

    table_names = [
        name
        for name in CARRIED_TABLES
        if any(snapshot.has(name) for snapshot in snapshots)
    ]
    tables = {name: union_snapshot_tables(snapshots, name) for name in table_names}
    indices = [
        replace(first_snapshot.index, name=name, snapshot_name=name) for name in groups
    ]
    target_index = literal_map(target_by_source)[col(INDEX)]
    moves = _plan_moves(tables["docs"], INDEX, target_index)
    recorded_stats = union_snapshot_tables(snapshots, "shards")
    shard_stats = create_local_df(
        first_snapshot.spark, recorded_stats.collect(), recorded_stats.schema
    )
    postings = tables.pop("postings", None)
    contents = _apply_moves(moves, tables, shard_stats, INDEX, target_index).clustered(
        total_shards(indices)
    )
    if postings is not None:
        contents.tables["postings"] = _merge_postings(
            moves, postings, shard_stats, target_index
        )
    return stage_contents(
        contents, repository, indices, first_snapshot.manifest.input_schema
    )


def _merge_postings(
    moves: DataFrame, postings: DataFrame, shard_stats: DataFrame, target_index: Column
) -> DataFrame:
    """Return the retained documents' postings, assigned to `target_index` and clustered by shard.

    Sizes are known up front from the shard table, so one shuffle serves both the join and the output layout.
    """

    def assign_target_index(df: DataFrame) -> DataFrame:
        return df.withColumn("_from", col(INDEX)).withColumn(INDEX, target_index)

    shard_bytes = Counter()
    for index, shard, row_count in (
        shard_stats.filter("n_docs > 0")
        .select(target_index, SHARD, expr("n_postings + n_docs"))
        .collect()
    ):
        shard_bytes[index, shard] += row_count * SORTED_ROW_BYTES
    return join_by_shard(
        assign_target_index(postings),
        assign_target_index(moves.select(document_key(moves))),
        shard_bytes,
    ).drop("_from")


def _load_tables(
    snapshot: Snapshot, table_names: Sequence[str] = CARRIED_TABLES
) -> dict[str, DataFrame]:
    return {name: snapshot.table(name) for name in table_names if snapshot.has(name)}


def _union_contents(*parts: SnapshotContents) -> SnapshotContents:
    table_names = dict.fromkeys(name for part in parts for name in part.tables)
    tables = {
        name: union_tables(
            *[part.tables[name] for part in parts if name in part.tables]
        )
        for name in table_names
    }
    return SnapshotContents(tables, union_tables(*[part.intake for part in parts]))


def _stage_next_version(
    snapshot: Snapshot, index: IndexSpec, parts: list[Part], repository: Repository
) -> Snapshot:
    return repository.stage(
        Manifest.new(
            index, parts, snapshot.manifest.input_schema, snapshot.manifest.deliveries
        )
    )


def _rewrite(
    snapshot: Snapshot,
    index: IndexSpec,
    contents: SnapshotContents,
    repository: Repository,
) -> Snapshot:
    part = write_shards(contents, repository, [index], range(index.shard_count))
    return _stage_next_version(snapshot, index, [part], repository)


def _replace_shards(
    snapshot: Snapshot,
    changes: DataFrame,
    contents: SnapshotContents,
    repository: Repository,
) -> list[Part]:
    """Write `contents` for the shards present in `changes`, and return the manifest parts for all shards."""
    changed_shards = set(range(snapshot.index.shard_count))
    if repository.root == snapshot.root:
        changed_shards &= {
            shard for (shard,) in changes.select(SHARD).distinct().collect()
        }
    parts = [
        replace(part, shards=part.shards - changed_shards)
        for part in snapshot.manifest.parts
        if part.shards - changed_shards
    ]
    if changed_shards:
        changed_contents = contents.of_shards(changed_shards).clustered(
            len(changed_shards)
        )
        parts.append(
            write_shards(changed_contents, repository, [snapshot.index], changed_shards)
        )
    return parts


def _exclude_documents(
    snapshot: Snapshot, key_lookup: Lookup, deleted: bool
) -> SnapshotContents:
    """Return the snapshot's contents without the given documents, which are `deleted` or about to be replaced."""
    tables = {
        name: (
            key_lookup.join(df, [ID, SHARD], how="left_anti")
            if name in DOCUMENT_TABLES
            else df
        )
        for name, df in _load_tables(snapshot).items()
    }
    return SnapshotContents(
        tables, counts_after_removal(snapshot.table("shards"), tables["docs"], deleted)
    )


def _plan_moves(docs: DataFrame, partition_column: str, target: Column) -> DataFrame:
    """Determine which documents to retain when `partition_column` is reassigned to `target`.

    Returns one row per retained document: its current key, its `_target`, and in `_rows` the number
    of copies at that target before deduplication.
    """
    unchanged_keys = [
        name for name in shard_key_columns(docs) if name != partition_column
    ]
    moves = docs.groupBy(ID, *unchanged_keys, target.alias("_target")).agg(
        max_by(partition_column, VERSION).alias(partition_column),
        count("*").alias(ROWS),
    )
    return materialize(moves)


def _apply_moves(
    moves: DataFrame,
    tables: dict[str, DataFrame],
    shard_stats: DataFrame,
    partition_column: str,
    dropped_target: Column,
) -> SnapshotContents:
    """Move documents to their planned partitions, and rejects and prior dropped counts to `dropped_target`."""

    def assign_target(df: DataFrame) -> DataFrame:
        return df.withColumn(partition_column, col("_target")).drop("_target")

    def reassign_rows(table_name: str, df: DataFrame) -> DataFrame:
        if table_name in DOCUMENT_TABLES:
            return assign_target(df.join(moves.drop(ROWS), document_key(df)))
        return df.withColumn(partition_column, dropped_target)

    intake_counts = union_tables(
        intake(assign_target(moves)),
        reassign_rows("shards", prior_dropped_counts(shard_stats)),
    )
    return SnapshotContents(
        {name: reassign_rows(name, df) for name, df in tables.items()}, intake_counts
    )
