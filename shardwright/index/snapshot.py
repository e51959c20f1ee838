"""Read access to a snapshot's tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from shardwright.errors import IncompleteSnapshot, InvalidRequest
from shardwright.index.manifest import Manifest, Part
from shardwright.names import (
    BODY,
    GENERATED_ID,
    ID,
    INDEX,
    SHARD,
    SOURCE,
    TERM_BUCKET,
    VERSION,
    in_shards,
)
from shardwright.operators.documents import serialize_documents
from shardwright.operators.inversion import retrievable_fields
from shardwright.plans.request import IndexSpec
from shardwright.sources.json_lines import write_bulk_requests
from shardwright.sources.literals import create_local_df

# Schemas of the tables that are not written when the mapping produces no data for them.
_KEY_SCHEMA = f"{ID} string, {SHARD} int, field string"
OPTIONAL_TABLES = {
    "postings": f"{_KEY_SCHEMA}, term string, tf bigint, positions array<int>, length int, {TERM_BUCKET} int",
    "terms": f"{SHARD} int, field string, term string, doc_freq bigint, total_tf bigint, {TERM_BUCKET} int",
    "values": f"{_KEY_SCHEMA}, v_long bigint, v_double double, v_string string",
    "rejects": f"{_KEY_SCHEMA}, raw_value string, reason string",
}


@dataclass(frozen=True)
class Snapshot:
    """A completed build of one index. Snapshots are immutable; maintenance jobs write a new one.

    Tables:
        docs: One row per document, with its version, stored fields, source and token counts.
        postings: One row per document, analyzed field and term.
        terms: One row per shard, analyzed field and term.
        values: One row per document and exact field.
        rejects: One row per rejected document and invalid field.
        shards: One row per shard, reconciling input and written row counts.
    """

    spark: SparkSession
    root: str
    manifest: Manifest

    @property
    def index(self) -> IndexSpec:
        return self.manifest.index

    def has(self, table: str) -> bool:
        return any(table in part.tables for part in self.manifest.parts)

    def table(self, table: str) -> DataFrame:
        return union_snapshot_tables([self], table).drop(INDEX)

    def documents(self) -> DataFrame:
        """Return each document's id, shard, version and retrievable fields."""
        return retrievable_fields(self.table("docs"))

    def sources(self) -> DataFrame:
        """Return the original documents, before type coercion, with their ids and versions."""
        if not self.index.mapping.keeps_source:
            raise InvalidRequest(
                f"index {self.index.name!r} was built with its source disabled"
            )
        docs = self.table("docs")
        is_struct = isinstance(docs.schema[SOURCE].dataType, StructType)
        body = col(f"{SOURCE}.*") if is_struct else col(SOURCE).alias(BODY)
        return docs.select(ID, SHARD, VERSION, GENERATED_ID, body)

    def export(self, path: str) -> DataFrame:
        """Write the source documents as bulk requests for a search cluster and read them back.

        Ids that appear in several shards are deduplicated to the latest version, so the files can be
        loaded in any order.
        """
        records = serialize_documents(
            self.sources(), self.index.name, self.index.document_type
        )
        latest_records = records.groupBy(INDEX, "_type", ID).agg(
            max_by(SOURCE, VERSION).alias(SOURCE)
        )
        return write_bulk_requests(latest_records, path)


def union_snapshot_tables(
    snapshots: Sequence[Snapshot], table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Union one table across several snapshots, with the index name in `_index`.

    If `columns` is given, select only those columns plus the index and shard, so that snapshots
    with different schemas can be read together. Indices built in one pass share a folder and
    are read in a single scan.
    """
    snapshots_by_part = defaultdict(list)
    for snapshot in snapshots:
        for part in snapshot.manifest.parts:
            # Without an index column, all of a table's rows belong to every index that shares it.
            index_name = (
                None if INDEX in part.tables["docs"].names else snapshot.index.name
            )
            snapshots_by_part[snapshot.root, part, index_name].append(snapshot)
    scans = (
        _read_part(part, part_snapshots, table)
        for (_, part, _), part_snapshots in snapshots_by_part.items()
    )
    if columns is not None:
        scans = (df.select(INDEX, SHARD, *columns) for df in scans)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def _read_part(part: Part, snapshots: Sequence[Snapshot], table: str) -> DataFrame:
    first_snapshot = snapshots[0]
    if table not in part.tables:
        return create_local_df(
            first_snapshot.spark, [], f"{INDEX} string, {OPTIONAL_TABLES[table]}"
        )
    path = f"{first_snapshot.root}/{part.folder}/{table}"
    try:
        df = first_snapshot.spark.read.schema(part.tables[table]).parquet(path)
    except AnalysisException as error:
        raise IncompleteSnapshot(f"cannot read {path}") from error
    if len(part.shards) < first_snapshot.index.shard_count:
        df = df.filter(in_shards(part.shards))
    if INDEX in part.tables[table].names:
        return df.filter(
            col(INDEX).isin([snapshot.index.name for snapshot in snapshots])
        )
    return df.withColumn(INDEX, lit(first_snapshot.index.name))
