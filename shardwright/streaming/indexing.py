"""Streaming indexing jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shardwright.index.build import to_documents
from shardwright.names import ID, ROWS, SHARD, VERSION, column
from shardwright.operators.documents import upsert_by_id
from shardwright.operators.inversion import text_postings
from shardwright.operators.sharding import cluster_by_shard
from shardwright.operators.validation import reject_invalid
from shardwright.plans.request import BuildRequest
from shardwright.runtime import run_in_parallel
from shardwright.streaming.base import StreamingJob
from shardwright.streaming.tables import RollingTable


class DocumentUpserts(StreamingJob):
    """Upserts the latest valid version of each document, regardless of arrival order.

    Attributes:
        documents: One row per shard and id, with the number of valid versions in `_rows`.
            `write_snapshot` can build an index from this table at any time.
        rejects: One row per rejected row and invalid field.
    """

    def __init__(self, spark: SparkSession, root: str, request: BuildRequest):
        super().__init__(spark, root)
        self._request = request
        by_shard = partial(cluster_by_shard, shard_count=request.index.shard_count)
        self.documents = RollingTable(
            spark, f"{root}/documents", upsert_by_id, by_shard, [ID]
        )
        self.rejects = RollingTable(
            spark, f"{root}/rejects", cluster=partial(by_shard, split_by=VERSION)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return to_documents(stream_df, self._request).withColumn(
            ROWS, lit(1).cast("bigint")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df):
            valid_df, rejects_df = reject_invalid(batch_df)
            _add_batch_to_tables(
                self.spark,
                batch_id,
                {self.documents: valid_df, self.rejects: rejects_df},
            )


class TermDictionary(StreamingJob):
    """Indexes immutable documents from a source with at-least-once delivery.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every id. The state
    is stored on disk and looked up by key, so per-batch cost does not grow with the number of ids
    already seen. `time_field` must be one of the request's fields.

    Attributes:
        rejects: One row per rejected document and invalid field.
        postings: One row per document, field and term.
        terms: One row per shard, field and term, with the earliest timestamp in `first_received`.
    """

    def __init__(
        self, spark: SparkSession, root: str, request: BuildRequest, time_field: str
    ):
        super().__init__(spark, root)
        self._request = request
        self._time_field = time_field
        by_shard = partial(cluster_by_shard, shard_count=request.index.shard_count)
        sort_columns = ["term", "field"]
        self.rejects = RollingTable(
            spark, f"{root}/rejects", cluster=partial(by_shard, split_by=VERSION)
        )
        self.postings = RollingTable(
            spark, f"{root}/postings", cluster=by_shard, order=sort_columns
        )
        self.terms = RollingTable(
            spark,
            f"{root}/terms",
            _aggregate_term_stats,
            partial(by_shard, split_by="term"),
            sort_columns,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return to_documents(stream_df, self._request).dropDuplicates([ID, SHARD])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df):
            # State is only committed when the batch is evaluated, so force evaluation even on replay.
            batch_df.count()
            valid_df, rejects_df = reject_invalid(batch_df)
            postings_df = text_postings(
                valid_df, self._request.index.mapping, keep=[self._time_field]
            )
            terms_df = postings_df.select(
                SHARD,
                "field",
                "term",
                lit(1).cast("bigint").alias("doc_freq"),
                col("tf").alias("total_tf"),
                column(self._time_field).alias("first_received"),
            )
            updates = {
                self.postings: postings_df.drop(self._time_field),
                self.terms: terms_df,
                self.rejects: rejects_df,
            }
            _add_batch_to_tables(self.spark, batch_id, updates)


def _aggregate_term_stats(terms: DataFrame) -> DataFrame:
    return terms.groupBy(SHARD, "field", "term").agg(
        F.sum("doc_freq").alias("doc_freq"),
        F.sum("total_tf").alias("total_tf"),
        F.min("first_received").alias("first_received"),
    )


def _add_batch_to_tables(
    spark: SparkSession, batch_id: int, updates: dict[RollingTable, DataFrame]
) -> None:
    run_in_parallel(
        spark, [partial(table.add, batch_id, df) for table, df in updates.items()]
    )


@contextmanager
def _cached(table: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse across table writes. Lost blocks are recomputed from the source files."""
    table.persist()
    try:
        yield
    finally:
        table.unpersist()
