"""Snapshot repository for staging, publishing and restoring builds.

    builds/<id>/<table>/_shard=K/    tables from one attempt to build an index or a subset of its shards
    progress/<fingerprint>/          checkpoints of a multi-step build
    indices/<index id>.json          manifest of a completed build, used for restores
    staging/<snapshot uuid>.json     copy of the manifest for the publisher; written last
    catalog/                         published generations

Each attempt writes to its own folder, which is not referenced until its tables are verified. An
interrupted attempt is therefore never published and cannot leak into a later one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from shardwright.catalog import publishing
from shardwright.catalog.store import CatalogStore
from shardwright.errors import IncompleteSnapshot, NotPublished
from shardwright.index.ledger import verify_row_counts
from shardwright.index.manifest import Manifest
from shardwright.index.snapshot import Snapshot
from shardwright.sources.commits import CommitLog
from shardwright.sources.files import Folder

# A catalog store can serve many repositories. A repository's embedded store uses only this id.
LOCAL_REPO_ID = 0


class Repository:
    """Snapshot repository at `root`. Manifests are staged under it unless a `staging` folder is given."""

    def __init__(self, spark: SparkSession, root: str, staging: str | None = None):
        self.spark = spark
        self._files = Folder(spark, root)
        self._staging = Folder(spark, staging or self._files.path("staging"))

    @property
    def root(self) -> str:
        return self._files.root

    def catalog(self) -> CatalogStore:
        """Return the current catalog."""
        return CatalogStore(
            self.spark, self._files.path("catalog"), founders=[LOCAL_REPO_ID]
        )

    def new_build_folder(self) -> str:
        """Return a unique folder path for one build attempt's tables, relative to the root."""
        return f"builds/{uuid.uuid4().hex}"

    def progress(self, fingerprint: str) -> CommitLog:
        """Return the checkpoint log for the build with this fingerprint."""
        return CommitLog(self.spark, self._files.path(f"progress/{fingerprint}"))

    def stage(self, manifest: Manifest) -> Snapshot:
        """Mark a build as complete by staging its manifest. Its tables must already be written and verified."""
        body = manifest.to_dict()
        self._files.create(f"indices/{manifest.index_id}.json", body)
        self._staging.create(f"{manifest.snapshot_uuid}.json", body)
        return Snapshot(self.spark, self.root, manifest)

    def publish(self) -> int | None:
        """Publish all newly staged builds as one generation and return its number.

        If several builds share an index name, the latest wins. No data is moved. If nothing new
        is staged, write nothing and return None.
        """
        catalog = self.catalog()
        pending_paths = (
            self._unpublished_files(catalog) if self._staging.exists() else []
        )
        if not pending_paths:
            return None
        manifests = _to_manifest_rows(
            self.spark.read.text(pending_paths, wholetext=True)
        )
        (result,) = publishing.publish(catalog, manifests).collect()
        if result.status == "failed":
            raise IncompleteSnapshot(
                f"cannot publish from {self._staging.root}: {result.reason}"
            )
        return result.latest_generation if result.status == "published" else None

    def arriving_manifests(self) -> Callable[[SparkSession], DataFrame]:
        """Return a function that opens a stream of staged manifests for a `ContinuousPublisher`."""
        self._staging.make()
        return lambda session: _to_manifest_rows(
            session.readStream.text(self._staging.root, wholetext=True)
        )

    def restore(self, index_name: str, generation: int | None = None) -> Snapshot:
        """Open a published index at the given generation, defaulting to the latest."""
        return self.restore_all([index_name], generation)[0]

    def restore_all(
        self, index_names: Sequence[str], generation: int | None = None
    ) -> list[Snapshot]:
        """Look up indices in the catalog, open them, and verify that no shards are missing."""
        catalog = self.catalog()
        if generation is None:
            entries = catalog.current().indices
        else:
            entries = catalog.history("indices").filter(col("generation") == generation)
        requested_entries = entries.filter(col("index_name").isin(list(index_names)))
        ids_by_name = dict(requested_entries.select("index_name", "index_id").collect())
        for name in index_names:
            if name not in ids_by_name:
                location = (
                    "the catalog" if generation is None else f"generation {generation}"
                )
                raise NotPublished(
                    f"index {name!r} is not in {location} of {self.root}"
                )
        snapshots = [self._open(ids_by_name[name]) for name in index_names]
        if snapshots:
            verify_row_counts(snapshots)
        return snapshots

    def _open(self, index_id: str) -> Snapshot:
        manifest_path = f"indices/{index_id}.json"
        if not self._files.exists(manifest_path):
            raise IncompleteSnapshot(
                f"the manifest {self._files.path(manifest_path)} is missing"
            )
        return Snapshot(
            self.spark, self.root, Manifest.from_dict(self._files.read(manifest_path))
        )

    def _unpublished_files(self, catalog: CatalogStore) -> list[str]:
        """List staged files whose names match no published snapshot UUID, without reading their contents."""
        files_df = self.spark.read.format("binaryFile").load(self._staging.root)
        staged_df = files_df.select(
            "path", regexp_extract("path", r"([^/]*)\.json\z", 1).alias("snapshot_uuid")
        )
        return [
            row.path
            for row in staged_df.join(
                catalog.ever_published(), "snapshot_uuid", "left_anti"
            ).collect()
        ]


def _to_manifest_rows(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        """coalesce(try_cast(get_json_object(value, '$.build.created_micros') AS bigint),
                    unix_micros(_metadata.file_modification_time)) AS manifest_id""",
        f"bigint({LOCAL_REPO_ID}) AS repo_id",
        "'' AS folder",
        "value AS body",
    )
