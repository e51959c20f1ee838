"""Write snapshots: write the tables, validate every shard, and write the manifest last."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit, struct, when
from pyspark.sql.types import StructType

from shardwright.functions.hashing import term_bucket
from shardwright.index import ledger
from shardwright.index.manifest import Manifest, Part
from shardwright.index.repository import Repository
from shardwright.index.screening import write_by_outcome
from shardwright.index.snapshot import Snapshot
from shardwright.names import (
    BODY,
    ERRORS,
    ID,
    INDEX,
    SHARD,
    TERM_BUCKET,
    VERSION,
    in_shards,
    shard_key_columns,
)
from shardwright.operators import inversion
from shardwright.operators.sharding import (
    cluster_by_shard,
    repartition_for_sort,
    compute_shard_totals,
    upsert_by_shard,
)
from shardwright.operators.validation import is_accepted, reject_invalid
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import IndexSpec
from shardwright.runtime import run_in_parallel, scratch_path
from shardwright.sources.parquet import write_table

# Sort order within each file, which enables data skipping on lookups.
FILE_SORT_COLUMNS = {
    "postings": (TERM_BUCKET, "term", "field"),
    "terms": (TERM_BUCKET, "term", "field"),
    "values": ("field", *inversion.VALUE_COLUMNS),
    "docs": (ID,),
    "rejects": (VERSION,),
}


@dataclass(frozen=True)
class SnapshotContents:
    """A snapshot that is ready to be written.

    Attributes:
        tables: 'docs', plus any of 'postings', 'values' and 'rejects' that can have rows. These
            should already be clustered by shard, because they are written without a shuffle.
        intake: Input row counts from `ledger.intake`, used to validate the written tables.
    """

    tables: dict[str, DataFrame]
    intake: DataFrame

    def of_shards(self, shards: Collection[int]) -> SnapshotContents:
        shard_filter = in_shards(shards)
        return SnapshotContents(
            {name: df.filter(shard_filter) for name, df in self.tables.items()},
            self.intake.filter(shard_filter),
        )

    def clustered(self, shard_count: int) -> SnapshotContents:
        """Repartition each table so that a partition contains only a few shards."""
        tables = {
            name: cluster_by_shard(
                df, shard_count, split_by=VERSION if name == "rejects" else ID
            )
            for name, df in self.tables.items()
        }
        return SnapshotContents(tables, self.intake)

    def merged(self) -> SnapshotContents:
        """Range-partition each table so that a shard's files form a single sorted run.

        A lookup by term, value or id then reads one file. The id is the last range key, so the
        postings of a very common term can span multiple files.
        """
        tables = {
            name: _with_sort_columns(name, df).repartitionByRange(
                *shard_key_columns(df), *FILE_SORT_COLUMNS[name], ID
            )
            for name, df in self.tables.items()
        }
        return SnapshotContents(tables, self.intake)


def write_snapshot(
    documents: DataFrame,
    repository: Repository,
    index: IndexSpec,
    input_schema: StructType | None = None,
    upsert: bool = False,
) -> Snapshot:
    """Index typed documents that already have a shard, id and version, and stage the snapshot.

    Documents are shuffled once, by shard. With `upsert`, only the latest version of each id is kept.
    """
    clustered_df = (upsert_by_shard if upsert else cluster_by_shard)(
        documents, index.shard_count
    )
    with index_contents(clustered_df, index.mapping, index.shard_count) as contents:
        return stage_contents(contents, repository, [index], input_schema)[0]


@contextmanager
def index_contents(
    documents: DataFrame,
    mapping: Mapping,
    shards: int,
    merge: bool = False,
    clustered: bool = True,
) -> Iterator[SnapshotContents]:
    """Yield the index tables for `documents`, clustered by shard and valid until the context exits.

    The documents are materialized in a scratch table, so all tables stay consistent even if executors
    are lost, and each reads only the columns it needs. If the documents are not yet `clustered`, only
    those columns are shuffled. Postings and values are much larger than their source documents, so
    their input goes through `repartition_for_sort` first. Their size estimates are stored in the
    scratch table and aggregated with the input row counts in one pass that reads no document fields.
    With `merge`, the tables go through `SnapshotContents.merged`, which sorts them in separate tasks.
    """
    size_estimates = _estimate_sort_bytes(documents, mapping)
    needs_sizing = bool(size_estimates) and not merge
    if needs_sizing:
        documents = documents.withColumn(
            "_size",
            struct(*[size.alias(name) for name, size in size_estimates.items()]),
        )
    with scratch_path(documents.sparkSession) as scratch_dir:
        staged_df = write_by_outcome(documents, f"{scratch_dir}/documents")
        accepted_df = staged_df.filter("_outcome = 'accepted'").drop(
            "_outcome", "_size", ERRORS
        )
        if needs_sizing:
            size_columns = {name: col("_size")[name] for name in size_estimates}
            input_counts, shard_loads = compute_shard_totals(
                ledger.intake(staged_df, **size_columns), clustered
            )
            sort_inputs = {
                name: repartition_for_sort(accepted_df, shard_loads[name])
                for name in size_estimates
            }
        else:
            input_counts, sort_inputs = ledger.intake(staged_df), dict.fromkeys(
                size_estimates, accepted_df
            )

        tables = {}
        if "postings" in sort_inputs:
            tables["postings"] = inversion.text_postings(
                sort_inputs["postings"], mapping
            )
        if "values" in sort_inputs:
            tables["values"] = inversion.exact_value_index(
                sort_inputs["values"], mapping
            )
        docs_df = inversion.stored_fields(accepted_df, mapping)
        tables["docs"] = (
            docs_df if clustered or merge else cluster_by_shard(docs_df, shards)
        )
        if ERRORS in staged_df.columns:
            _, rejected_df = reject_invalid(staged_df.filter("_outcome = 'rejected'"))
            tables["rejects"] = cluster_by_shard(rejected_df, shards, split_by=VERSION)
        contents = SnapshotContents(tables, input_counts)
        yield contents.merged() if merge else contents


def stage_contents(
    contents: SnapshotContents,
    repository: Repository,
    indices: Sequence[IndexSpec],
    input_schema: StructType | None = None,
) -> list[Snapshot]:
    """Write, validate and stage one snapshot for each of `indices`.

    Multiple indices are written in a single pass and must have the same shard count. In that case,
    the `_index` column identifies the index each row belongs to.
    """
    part = write_shards(contents, repository, indices, range(indices[0].shard_count))
    return [
        repository.stage(Manifest.new(index, [part], input_schema)) for index in indices
    ]


def write_shards(
    contents: SnapshotContents,
    repository: Repository,
    indices: Sequence[IndexSpec],
    shards: Collection[int],
) -> Part:
    """Write `contents` to a new folder and validate that it contains exactly `shards`, each complete."""
    folder = repository.new_build_folder()
    path = f"{repository.root}/{folder}"
    written_tables = _write_tables(contents.tables, path, len(indices) * len(shards))
    shard_manifest_df = ledger.build_shard_manifest(
        _expected_shards(written_tables["docs"], indices, shards),
        contents.intake,
        written_tables,
    )
    written_tables["shards"] = write_table(
        shard_manifest_df, f"{path}/shards", by_shard=False
    )
    ledger.require_complete(written_tables["shards"])
    return Part(
        folder,
        frozenset(shards),
        {name: df.schema for name, df in sorted(written_tables.items())},
    )


def total_shards(indices: Sequence[IndexSpec]) -> int:
    """Return the total shard count of `indices`, which is the number of shard folders per table."""
    return sum(index.shard_count for index in indices)


def _estimate_sort_bytes(documents: DataFrame, mapping: Mapping) -> dict[str, Column]:
    """Estimate the bytes to sort per accepted document for 'postings' and 'values', if they can have rows."""
    sizes = {}
    if inversion.analyzed_fields(documents, mapping):
        sizes["postings"] = inversion.estimate_postings_bytes(documents, mapping)
    if inversion.exact_fields(documents, mapping) or BODY in documents.columns:
        sizes["values"] = inversion.estimate_values_bytes(documents, mapping)
    return {
        name: when(is_accepted(documents), greatest(size, lit(1)))
        for name, size in sizes.items()
    }


def _write_tables(
    tables: dict[str, DataFrame], path: str, shards: int
) -> dict[str, DataFrame]:
    """Write the index tables in parallel, add the term dictionary, and return them all as read back."""
    written_tables = {}

    def write(name: str, df: DataFrame) -> None:
        written_tables[name] = write_table(
            _with_sort_columns(name, df), f"{path}/{name}", FILE_SORT_COLUMNS[name]
        )
        if name == "postings":
            terms_df = inversion.build_term_dictionary(written_tables[name])
            write("terms", cluster_by_shard(terms_df, shards, split_by="term"))

    run_in_parallel(
        tables["docs"].sparkSession,
        [partial(write, *table) for table in tables.items()],
    )
    return written_tables


def _with_sort_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Add the term bucket column if the table's `FILE_SORT_COLUMNS` include it."""
    return (
        df.withColumn(TERM_BUCKET, term_bucket("term"))
        if TERM_BUCKET in FILE_SORT_COLUMNS[table_name]
        else df
    )


def _expected_shards(
    docs_df: DataFrame, indices: Sequence[IndexSpec], shards: Collection[int]
) -> DataFrame:
    """Return one row per expected shard, with the same shard key columns as `docs_df`."""
    shard_ids_df = docs_df.sparkSession.range(
        0, indices[0].shard_count, numPartitions=1
    )
    index_names = explode(lit([index.name for index in indices])).alias(INDEX)
    return (
        shard_ids_df.select(expr(f"int(id) AS {SHARD}"), index_names)
        .filter(in_shards(shards))
        .select(shard_key_columns(docs_df))
    )
