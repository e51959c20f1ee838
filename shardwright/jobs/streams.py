"""Streaming jobs. Each one replays a stored table, restarting after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardwright.catalog.model import first_snapshot_field
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import doc_id, sequence, shard, text, unindexed_field
from shardwright.names import ROWS
from shardwright.runtime import new_work_path
from shardwright.streaming.base import StreamingJob
from shardwright.streaming.indexing import DocumentUpserts, TermDictionary
from shardwright.streaming.monitoring import IngestMonitor
from shardwright.streaming.publishing import ContinuousPublisher

REPLAY_BATCH_COUNT = 3


def stream_index_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each report as files arrive, and return the final table."""
    request = indices.make_records_request(
        data_dir,
        {"path": unindexed_field("string"), "size_kb": unindexed_field("integer")},
        8,
        "tenant",
    )
    job = DocumentUpserts(spark, new_work_path(spark, "upserts"), request)
    _replay(job, data_dir, "file_records")
    version_count = col(ROWS).alias("versions")
    return job.documents.read().select(
        shard(), doc_id(), sequence(), "path", "size_kb", version_count
    )


def stream_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index the late delivery, which contains duplicates, and return the final term dictionary."""
    mapping = indices.mapping(
        {"message": text(), "received_at": unindexed_field("date")}
    )
    request = indices.make_arrivals_request(data_dir, mapping, 4, "late_records")
    job = TermDictionary(
        spark, new_work_path(spark, "dictionary"), request, "received_at"
    )
    _replay(job, data_dir, "late_records")
    return job.terms.read().select(
        shard(), "term", "doc_freq", "total_tf", "first_received"
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of reports that lack an id, have an invalid timestamp, or arrive over a day late."""
    job = IngestMonitor(
        spark,
        new_work_path(spark, "monitor"),
        id_field="record_id",
        local_time_field="seen_local",
        received_field="received_at",
    )
    _replay(job, data_dir, "file_records")
    return job.days.read()


def stream_publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish manifests as they arrive, and return the indices of every repository's final catalog."""
    store = tables.create_catalog_store(spark, data_dir)
    _replay(
        ContinuousPublisher(spark, new_work_path(spark, "publisher"), store),
        data_dir,
        "staged_manifests",
    )
    final_indices = store.reopened().current().indices
    return final_indices.select(
        "repo_id", "index_name", "index_id", first_snapshot_field("uuid"), "manifest_id"
    )


def _replay(job: StreamingJob, data_dir: str, table: str) -> None:
    job.replay(tables.path(data_dir, table), tables.schema(table), REPLAY_BATCH_COUNT)
