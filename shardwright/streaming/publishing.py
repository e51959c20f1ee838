"""Continuous publishing of staged manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwright.catalog.model import parse_bodies
from shardwright.catalog.publishing import LATEST_MANIFEST_FIRST, prepare
from shardwright.catalog.store import CatalogStore
from shardwright.runtime import run_in_parallel, materialize
from shardwright.streaming.base import StreamingJob
from shardwright.streaming.tables import RollingTable


class ContinuousPublisher(StreamingJob):
    """Writes one generation per batch for each repository with staged snapshots.

    Invalid manifests are quarantined without blocking the others. When entries share an index name,
    the highest `manifest_id` takes precedence regardless of arrival order. Pointers are updated in
    the same commit that records the batch, so no batch is published twice.

    Attributes:
        quarantine: Invalid manifests, with their original text in `raw_body`.
    """

    def __init__(self, spark: SparkSession, root: str, store: CatalogStore):
        super().__init__(spark, root)
        self._store = store
        self.quarantine = RollingTable(spark, f"{root}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        manifests = stream_df.selectExpr(
            "manifest_id", "repo_id", "folder", "body", "body AS text"
        )
        return parse_bodies(manifests).selectExpr(
            "* EXCEPT (text)", "if(usable, NULL, text) AS raw_body"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self._store.reopened()
        if batch_id <= store.last_batch(self.root):
            return
        manifests = materialize(batch_df)
        invalid_df = manifests.filter("NOT usable").select(
            "manifest_id", "repo_id", "folder", "raw_body"
        )
        staged_df = manifests.filter("usable AND size(snapshots) > 0")
        _, publication = run_in_parallel(
            self.spark,
            [
                lambda: self.quarantine.add(batch_id, invalid_df),
                lambda: prepare(store, staged_df, LATEST_MANIFEST_FIRST),
            ],
        )
        if publication.id:
            store.commit(publication.id, {self.root: batch_id})
