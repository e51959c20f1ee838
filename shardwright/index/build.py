"""Build an index, either from Parquet using a build request or from caller-supplied documents."""

from __future__ import annotations

import hashlib
import logging
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shardwright.errors import IncompleteSnapshot, InvalidRequest
from shardwright.index.ledger import verify_row_counts
from shardwright.index.manifest import Manifest, Part
from shardwright.index.repository import Repository
from shardwright.index.snapshot import Snapshot
from shardwright.index.writer import (
    SnapshotContents,
    index_contents,
    stage_contents,
    write_shards,
    write_snapshot,
)
from shardwright.names import (
    BODY,
    ERRORS,
    INDEX,
    ORIGIN,
    SHARD,
    VERSION,
    column,
    column_names,
)
from shardwright.operators.documents import (
    assign_auto_id,
    extract_id,
    field_mapping,
    fill_missing_id,
    promote_body_fields,
)
from shardwright.operators.inversion import keep_source
from shardwright.operators.sharding import (
    cluster_by_shard,
    shard_by_key,
    shard_round_robin,
    upsert_by_shard,
)
from shardwright.operators.validation import apply_mapping, convert_local_times
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import BuildRequest, IndexSpec
from shardwright.runtime import materialize
from shardwright.sources.commits import CommitLog
from shardwright.sources.parquet import fingerprint_files, scan_parquet

logger = logging.getLogger(__name__)


def build_index(request: BuildRequest, repository: Repository) -> Snapshot:
    """Build an index from Parquet and stage its snapshot in `repository`.

    With `request.shards_per_step`, progress is checkpointed after each step. Rerunning the same request
    on unchanged input files resumes from the last checkpoint and skips the rows of completed shards.
    """
    for warning in request.warnings():
        logger.warning("%s: %s", request.index.name, warning)
    source_df = scan_parquet(repository.spark, request.paths, request.schema)
    sharded_df = extract_sharded_fields(source_df, request)
    if request.shards_per_step is not None:
        return _build_with_checkpoints(sharded_df, request, repository)
    with build_request_contents(sharded_df, request) as contents:
        return stage_contents(contents, repository, [request.index], request.schema)[0]


def stage_variant(
    snapshot: Snapshot, index: IndexSpec, repository: Repository
) -> Snapshot:
    """Stage the documents of `snapshot` as another index that differs only in names and search settings.

    Neither affects the tables, so the new index gets its own manifest that references the same folders.
    """

    def get_indexing_config(spec: IndexSpec) -> tuple:
        return (
            spec.shard_count,
            spec.mapping.fields,
            spec.mapping.catch_all,
            spec.mapping.keeps_source,
        )

    manifest = snapshot.manifest
    if get_indexing_config(index) != get_indexing_config(snapshot.index):
        raise InvalidRequest(
            "a variant must keep the shard count, the mapping and the analyzers"
        )
    if repository.root != snapshot.root or any(
        INDEX in part.tables["docs"].names for part in manifest.parts
    ):
        raise InvalidRequest(
            "only an index that was built on its own in this repository can share its tables"
        )
    for warning in index.mapping.warnings():
        logger.warning("%s: %s", index.name, warning)
    return repository.stage(
        Manifest.new(index, manifest.parts, manifest.input_schema, manifest.deliveries)
    )


def build_request_contents(
    sharded_df: DataFrame, request: BuildRequest, indices: int | None = 1
) -> AbstractContextManager[SnapshotContents]:
    """Return the `index_contents` for the output of `extract_sharded_fields`.

    `indices` is the number of identically configured indices being built, or None if unknown.

    Versioned documents must be validated before the upsert, whose shuffle also clusters them by shard.
    Unversioned documents keep their input partitioning until each table repartitions the data it needs.
    They are clustered up front only if rejects must be separated, which requires bounded task sizes,
    or if each build step should read only its own shards. That shuffle runs before validation, so it
    does not include ids, sources or errors.
    """
    total_shards = (indices or 1) * request.index.shard_count
    documents = _to_validated_documents(sharded_df, request)
    is_clustered = True
    if request.has_versions:
        documents = upsert_by_shard(documents, total_shards if indices else None)
    elif ERRORS in documents.columns or request.shards_per_step is not None:
        documents = _to_validated_documents(
            cluster_by_shard(sharded_df, total_shards, split_by=ORIGIN), request
        )
    else:
        is_clustered = False
    return index_contents(
        documents,
        request.index.mapping,
        total_shards,
        request.merge_files,
        is_clustered,
    )


def to_documents(df: DataFrame, request: BuildRequest) -> DataFrame:
    """Convert each scanned row to a typed document with a shard, an id and a version. Does not shuffle."""
    return _to_validated_documents(extract_sharded_fields(df, request), request)


def extract_sharded_fields(df: DataFrame, request: BuildRequest) -> DataFrame:
    """Extract the mapped fields of each scanned row, along with its shard, origin and version.

    Order matters. Missing ids are filled first, because the id hashes source columns and may be the
    shard key. The shard is assigned next, because the shard key may not be among the extracted fields.
    """
    sources = request.source_columns
    fields = request.field_columns
    if request.version_field is None:
        df = df.withColumn(VERSION, col(ORIGIN))
    else:
        df = df.withColumn(
            VERSION, _version(col(ORIGIN)["delivery"], sources[request.version_field])
        )
    if request.id_field is not None:
        df = fill_missing_id(
            df,
            sources[request.id_field],
            [sources[name] for name in request.hashed_columns],
        )
    if request.partition_field is None:
        df = shard_round_robin(df, request.index.shard_count)
    else:
        df = shard_by_key(
            df, sources[request.partition_field], request.index.shard_count
        )
    return field_mapping(
        df,
        {fields[name]: sources[source] for name, source in request.field_map.items()},
    )


def _to_validated_documents(sharded_df: DataFrame, request: BuildRequest) -> DataFrame:
    fields = request.field_columns
    date_fields = [fields[name] for name in fields if name in request.date_fields]
    documents = convert_local_times(
        sharded_df, date_fields, request.time_zone, request.strict_times
    )
    return apply_index_mapping(
        assign_auto_id(extract_id(documents, fields.get(request.id_field))),
        request.index.mapping,
    )


def apply_index_mapping(documents: DataFrame, mapping: Mapping) -> DataFrame:
    """Preserve the original body if the mapping keeps sources, then coerce and validate its fields."""
    documents = keep_source(documents, mapping)
    if BODY in documents.columns:
        documents = promote_body_fields(
            documents,
            [name for name, field in mapping.fields.items() if field.needs_column],
        )
    return apply_mapping(documents, mapping)


def save_documents(
    documents: DataFrame,
    repository: Repository,
    index: IndexSpec,
    *,
    id_field: str | None = None,
    shard_column: str | None = None,
    sequence_column: str | None = None,
) -> Snapshot:
    """Stage documents that the caller has already built and sharded.

    Args:
        documents: One column per field or, after `body_from_entries`, a single map of all fields.
        repository: The repository to stage the snapshot in.
        index: The index name, document type, snapshot name, shard count, mapping and settings.
        id_field: The field that holds the id. It is removed from the body. If it is null or missing,
            an id is generated.
        shard_column: The column that holds each document's shard. Defaults to the document's Spark
            partition id.
        sequence_column: A column that is unique per row and increases with each version. Defaults
            to partition order, then row order within the partition. Like `shard_column`, it
            does not become a field.
    """
    for warning in index.mapping.warnings():
        logger.warning("%s: %s", index.name, warning)
    columns = column_names(documents.columns, reserved=())
    documents = documents.toDF(*columns.values())
    id_field, shard_column, sequence_column = (
        columns.get(n, n) for n in (id_field, shard_column, sequence_column)
    )
    shard = spark_partition_id() if shard_column is None else column(shard_column)
    sequence = (
        monotonically_increasing_id()
        if sequence_column is None
        else column(sequence_column)
    )
    sharded_df = documents.withColumns({SHARD: shard.cast("int"), VERSION: sequence})
    sharded_df = sharded_df.drop(
        *({shard_column, sequence_column} - {None, id_field, SHARD, VERSION})
    )
    if shard_column is None or sequence_column is None:
        # Materialize the shard and sequence: recomputing the caller's plan could repartition or reorder rows.
        sharded_df = materialize(sharded_df)
    # These documents have no source file, so each call uses a unique synthetic file path.
    origin = f"struct(0 AS delivery, '{uuid.uuid4().hex}' AS file_path, {VERSION} AS row_index)"
    sharded_df = sharded_df.withColumns(
        {ORIGIN: expr(origin), VERSION: _version(lit(0), VERSION)}
    )
    validated_df = apply_index_mapping(
        assign_auto_id(extract_id(sharded_df, id_field)), index.mapping
    )
    return write_snapshot(validated_df, repository, index, upsert=id_field is not None)


def _build_with_checkpoints(
    sharded_df: DataFrame, request: BuildRequest, repository: Repository
) -> Snapshot:
    index = request.index
    shards = range(request.index.shard_count)
    steps = [
        shards[start : start + request.shards_per_step]
        for start in shards[:: request.shards_per_step]
    ]
    build_key = f"{request!r} {fingerprint_files(repository.spark, request.paths)}"
    checkpoint_log = repository.progress(hashlib.sha256(build_key.encode()).hexdigest())
    parts = _load_completed_parts(checkpoint_log, index, repository)
    remaining_steps = steps[len(parts) :]
    with build_request_contents(
        sharded_df.filter(col(SHARD) >= remaining_steps[0].start), request
    ) as contents:
        for step_number, step in enumerate(remaining_steps, len(parts)):
            parts.append(
                write_shards(contents.of_shards(step), repository, [index], step)
            )
            # The last step needs no checkpoint because the manifest records it.
            if step != steps[-1]:
                checkpoint_log.add(step_number, parts[step_number].to_dict())
    return repository.stage(Manifest.new(index, parts, request.schema))


def _load_completed_parts(
    checkpoint_log: CommitLog, index: IndexSpec, repository: Repository
) -> list[Part]:
    """Load the parts checkpointed by earlier attempts and verify that they are still complete."""
    parts = [
        Part.from_dict(checkpoint_log.read(step_number))
        for step_number in range(checkpoint_log.count())
    ]
    if parts:
        logger.info("%s: %d steps are finished already", index.name, len(parts))
        try:
            verify_row_counts(
                [
                    Snapshot(
                        repository.spark,
                        repository.root,
                        Manifest.new(index, parts, None),
                    )
                ]
            )
        except IncompleteSnapshot as error:
            raise IncompleteSnapshot(
                f"cannot resume: {error}; remove {checkpoint_log.root} to begin anew"
            ) from error
    return parts


def _version(delivery: Column, sequence_column: str) -> Column:
    return struct(delivery.alias("delivery"), column(sequence_column).alias("sequence"))
