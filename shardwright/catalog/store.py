"""Storage for catalog generations and latest-generation pointers.

    publications/<id>/indices, snapshots   new generations of the repositories that changed
    publications/<id>/pointers             every repository's pointer after this publication
    publications/<id>/retired              all snapshots dropped so far, if this publication dropped any
    commits/<number>.json                  commit record that makes one publication visible

The store is append-only, so every committed generation stays readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from shardwright.catalog import model
from shardwright.catalog.model import Catalogs
from shardwright.operators.lookup import Lookup
from shardwright.runtime import run_in_parallel
from shardwright.sources.commits import CommitLog
from shardwright.sources.files import Folder
from shardwright.sources.literals import create_local_df

SCHEMAS = {
    "pointers": f"{model.POINTERS_SCHEMA}, publication string",
    "indices": model.INDICES_SCHEMA,
    "snapshots": model.SNAPSHOTS_SCHEMA,
    "retired": "repo_id bigint, snapshot_uuid string",
}
SNAPSHOT_KEY = ["repo_id", "snapshot_uuid"]


class CatalogStore:
    """A view of the store at `root` as of this instance's creation or its last commit.

    Uses optimistic concurrency control to prevent lost updates: `commit` raises `CommitConflict` if
    another publisher has committed since then. `founders` lists the initial repository ids of a new store.
    """

    def __init__(self, spark: SparkSession, root: str, founders: Sequence[int] = ()):
        self.spark = spark
        self.root = root
        self._founders = founders
        self._log = CommitLog(spark, f"{root}/commits")
        self._commits = self._log.count()
        empty_head = {"latest": [], "live": [], "retired": [], "last_batches": {}}
        self._head = self._log.read(self._commits - 1) if self._commits else empty_head

    def last_batch(self, stream_name: str) -> int:
        """Return the last batch id committed by the stream, or -1 if there is none."""
        return self._head["last_batches"].get(stream_name, -1)

    def reopened(self) -> CatalogStore:
        """Return a new instance of this store at its latest commit."""
        return CatalogStore(self.spark, self.root, self._founders)

    def current(self) -> Catalogs:
        """Return the current catalog generation of each repository."""
        pointers = self._pointers().drop("publication")
        live_publications = self._head["live"]
        indices = self._read("indices", live_publications)
        snapshots = self._read("snapshots", live_publications)
        if len(live_publications) > 1:
            # Older publications can also contain superseded generations, so filter those out.
            keys = ["repo_id", "generation"]
            current_generations = Lookup(pointers.select(keys))
            indices = current_generations.join(indices, keys, salt_by="index_name")
            snapshots = current_generations.join(
                snapshots, keys, salt_by="snapshot_uuid"
            )
        return Catalogs(pointers, indices, snapshots)

    def history(self, table_name: str) -> DataFrame:
        """Read the 'indices' or 'snapshots' table for all committed generations. Not needed for publishing."""
        return self._read(
            table_name,
            [self._log.read(version)["latest"][0] for version in range(self._commits)],
        )

    def latest(self, table_name: str) -> DataFrame:
        """Read the 'indices' or 'snapshots' table written by the latest publication."""
        return self._read(table_name, self._head["latest"])

    def ever_published(self) -> DataFrame:
        """Return the `repo_id` and `snapshot_uuid` of every current or retired snapshot."""
        return (
            self.current()
            .snapshots.select(SNAPSHOT_KEY)
            .union(self._read("retired", self._head["retired"]))
        )

    def prepare(
        self, updated_catalogs: Catalogs, dropped_snapshots: DataFrame | None = None
    ) -> str:
        """Write new generations, which stay invisible to readers until the returned id is committed.

        `dropped_snapshots` must list any snapshots that are in the current generations but not the new ones.
        """
        publication_id = uuid.uuid4().hex
        updated_pointers = updated_catalogs.pointers.withColumn(
            "publication", lit(publication_id)
        )
        unchanged_pointers = self._pointers().join(
            updated_catalogs.pointers, "repo_id", "left_anti"
        )
        tables = {
            "pointers": updated_pointers.unionByName(unchanged_pointers),
            "indices": updated_catalogs.indices,
            "snapshots": updated_catalogs.snapshots,
        }
        if dropped_snapshots is not None:
            tables["retired"] = dropped_snapshots.select(SNAPSHOT_KEY).union(
                self._read("retired", self._head["retired"])
            )
        run_in_parallel(
            self.spark,
            [
                partial(df.write.parquet, self._path(publication_id, name))
                for name, df in tables.items()
            ],
        )
        return publication_id

    def commit(
        self, publication_id: str, batch_ids: dict[str, int] | None = None
    ) -> None:
        """Atomically update the pointers of all repositories in a prepared publication.

        `batch_ids` maps stream names to the batch ids to record in the same commit.
        """
        referenced_publications = self._read("pointers", [publication_id]).agg(
            collect_set("publication")
        )
        has_retired_table = Folder(
            self.spark, self._path(publication_id, "retired")
        ).exists()
        head = {
            "latest": [publication_id],
            "live": sorted(referenced_publications.collect()[0][0]),
            "retired": [publication_id] if has_retired_table else self._head["retired"],
            "last_batches": self._head["last_batches"] | (batch_ids or {}),
        }
        self._log.add(self._commits, head)
        self._head, self._commits = head, self._commits + 1

    def put(
        self, updated_catalogs: Catalogs, dropped_snapshots: DataFrame | None = None
    ) -> None:
        """Write new generations and commit them."""
        self.commit(self.prepare(updated_catalogs, dropped_snapshots))

    def _pointers(self) -> DataFrame:
        if self._commits:
            return self.latest("pointers")
        rows = [(repo_id, None, True, None) for repo_id in self._founders]
        return create_local_df(self.spark, rows, SCHEMAS["pointers"])

    def _read(self, table_name: str, publication_ids: Sequence[str]) -> DataFrame:
        if not publication_ids:
            return create_local_df(self.spark, [], SCHEMAS[table_name])
        paths = [
            self._path(publication_id, table_name) for publication_id in publication_ids
        ]
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(*paths)

    def _path(self, publication_id: str, table_name: str) -> str:
        return f"{self.root}/publications/{publication_id}/{table_name}"
