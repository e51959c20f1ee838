"""Build sharded search-index snapshots from Parquet with Spark, and publish and maintain them."""

from shardwright.errors import (
    CommitConflict,
    IncompleteSnapshot,
    InvalidRequest,
    NotPublished,
    ShardwrightError,
)
from shardwright.index.build import build_index, save_documents, stage_variant
from shardwright.index.repository import Repository
from shardwright.index.snapshot import Snapshot
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import BuildRequest, IndexSpec

__all__ = [
    "BuildRequest",
    "CommitConflict",
    "IncompleteSnapshot",
    "IndexSpec",
    "InvalidRequest",
    "Mapping",
    "NotPublished",
    "Repository",
    "ShardwrightError",
    "Snapshot",
    "build_index",
    "save_documents",
    "stage_variant",
]
