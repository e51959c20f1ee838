"""Sample notes index and helpers shared by the build, maintenance and streaming tests."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from shardwright import BuildRequest, IndexSpec, Snapshot
from shardwright.jobs.indices import exact, mapping, text
from tests.comparison import rows

SCHEMA = "seq bigint, id string, owner string, size string, note string"
FIELDS = {
    "owner": exact("string", store=True),
    "size": exact("integer", store=True),
    "note": text(),
}

# With 3 shards, owners 'c' and null are routed to shard 0, 'a' to shard 1 and 'b' to shard 2.
NOTES = [
    (1, "n1", "a", "10", "Old words"),
    (2, "n1", "a", "11.9", "New words NEW"),
    (3, "n1", "a", "many", "A later version that is rejected"),
    (4, "n1", "b", "12", "Moved"),
    (5, "n2", "b", None, None),
    (6, "", None, "-3", " \t "),
    (7, "N1", "c", "7", "words\u2003İ"),
]


def make_build_request(
    *paths: str, shard_count: int = 3, source: bool = False, **overrides
) -> BuildRequest:
    """Create a build request for notes keyed by `id` and sharded by `owner`, with optional attribute overrides."""
    default_request = BuildRequest(
        index=IndexSpec(
            "notes", "note", "first", shard_count, mapping(FIELDS, source=source)
        ),
        paths=paths,
        schema=StructType.fromDDL(SCHEMA),
        field_map={name: name for name in ("id", *FIELDS)},
        id_field="id",
        partition_field="owner",
        version_field="seq",
    )
    return replace(default_request, **overrides)


def folder(snapshot: Snapshot, table_name: str) -> Path:
    """Return a table's directory. The snapshot must have exactly one part."""
    (part,) = snapshot.manifest.parts
    return Path(snapshot.root, part.folder, table_name)


def term_order(file: Path) -> list[tuple]:
    """Return the (`_bucket`, `term`) sort keys of a postings file in row order."""
    return list(
        zip(*pq.ParquetFile(file).read(["_bucket", "term"]).to_pydict().values())
    )


def collect_snapshot_tables(snapshot: Snapshot) -> dict[str, list[tuple]]:
    """Collect all snapshot tables in a form that is comparable regardless of how the snapshot was built."""
    rejects = rows(
        snapshot.table("rejects"), "_shard", "_id", "field", "raw_value", "reason"
    )
    return collect_searchable_data(snapshot) | {
        "rejects": rejects,
        "shards": rows(snapshot.table("shards")),
    }


def get_row_counts(snapshot: Snapshot) -> tuple:
    """Return a snapshot's input, retained, rejected, replaced and deleted row counts."""
    sum_exprs = [
        f"sum(n_{name})" for name in ("rows", "docs", "rejected", "replaced", "deleted")
    ]
    return rows(snapshot.table("shards"), *sum_exprs)[0]


def collect_searchable_data(snapshot: Snapshot) -> dict[str, list[tuple]]:
    """Collect the rows of a snapshot's searchable tables, keyed by table name."""
    return {
        "docs": rows(
            snapshot.table("docs"),
            "_shard",
            "_id",
            "_version.sequence",
            "owner",
            "size",
            "_lengths.note",
        ),
        "postings": rows(
            snapshot.table("postings"),
            "_shard",
            "_id",
            "field",
            "term",
            "tf",
            "positions",
            "length",
        ),
        "terms": rows(
            snapshot.table("terms"), "_shard", "field", "term", "doc_freq", "total_tf"
        ),
        "values": rows(
            snapshot.table("values"), "_shard", "_id", "field", "v_long", "v_string"
        ),
    }
