"""Index definitions shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shardwright.index.build import to_documents
from shardwright.index.repository import Repository
from shardwright.jobs import tables
from shardwright.names import ID, SHARD, VERSION
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import BuildRequest, IndexSpec
from shardwright.runtime import new_work_path
from shardwright.sources.parquet import scan_parquet

INDEX_SETTINGS = {
    "analysis": {
        "analyzer": {"words": {"tokenizer": "whitespace", "filter": ["lowercase"]}}
    }
}

# Shard count used by the upstream producer of the prepared documents. Some shards may be empty.
PREPARED_SHARD_COUNT = 8

# Maps report fields to their source columns where the names differ.
RECORD_SOURCE_COLUMNS = {
    "path": "file_path",
    "seen_at": "seen_local",
    "size_kb": "size_text",
    "score": "score_text",
}


def text(store: bool = False) -> dict:
    """Define an analyzed field for full-text search."""
    return {"type": "string", "analyzer": "words", "store": store}


def exact(mapped_type: str, store: bool = False) -> dict:
    """Define a non-analyzed field for exact-match search."""
    return {"type": mapped_type, "index": "not_analyzed", "store": store}


def unindexed_field(mapped_type: str, store: bool = True) -> dict:
    """Define a field that is not indexed and cannot be searched."""
    return {"type": mapped_type, "index": "no", "store": store}


def mapping(
    fields: dict[str, dict],
    source: bool = False,
    catch_all: bool = False,
    settings: dict | None = None,
) -> Mapping:
    definition = {
        "_all": {"enabled": catch_all, "analyzer": "words"},
        "_source": {"enabled": source},
        "properties": fields,
    }
    return Mapping.parse(definition, INDEX_SETTINGS | (settings or {}))


def create_repository(spark: SparkSession) -> Repository:
    return Repository(spark, new_work_path(spark, "repository"))


def make_records_request(
    data_dir: str,
    fields: dict[str, dict],
    shard_count: int,
    shard_key: str | None,
    source_tables: Sequence[str] = ("file_records",),
) -> BuildRequest:
    """Create a request to index the latest version of each file report, keyed by `record_id`."""
    return BuildRequest(
        index=IndexSpec("records", "report", "records", shard_count, mapping(fields)),
        paths=[tables.path(data_dir, table) for table in source_tables],
        schema=tables.schema("file_records"),
        field_map={
            name: RECORD_SOURCE_COLUMNS.get(name, name)
            for name in ("record_id", *fields)
        },
        id_field="record_id",
        partition_field=shard_key,
        date_fields=["seen_at"] if "seen_at" in fields else [],
        version_field="seq",
        hashed_columns=tables.RECORD_TEXT_COLUMNS,
    )


def make_arrivals_request(
    data_dir: str, index_mapping: Mapping, shard_count: int, table: str = "file_records"
) -> BuildRequest:
    """Create a request to index every received file report, keyed by `seq` and sharded by tenant."""
    return BuildRequest(
        index=IndexSpec("arrivals", "report", "arrivals", shard_count, index_mapping),
        paths=[tables.path(data_dir, table)],
        schema=tables.schema(table),
        field_map={
            name: RECORD_SOURCE_COLUMNS.get(name, name)
            for name in ("seq", *index_mapping.fields)
        },
        id_field="seq",
        partition_field="tenant",
        version_field="seq",
        # IDs are never missing, so avoid reading other columns for the fallback hash.
        hashed_columns=["seq"],
        unique_ids=table == "file_records",
    )


def make_articles_request(
    data_dir: str, index_mapping: Mapping, shard_count: int = 4
) -> BuildRequest:
    """Create a request to index the articles, keyed by `article_id` and sharded by site."""
    return BuildRequest(
        index=IndexSpec("articles", "article", "articles", shard_count, index_mapping),
        paths=[tables.path(data_dir, "articles")],
        schema=tables.schema("articles"),
        field_map={name: name for name in ("article_id", *index_mapping.fields)},
        id_field="article_id",
        partition_field="site",
        version_field="article_id",
        hashed_columns=["article_id"],
        unique_ids=True,
    )


def make_tickets_spec(prepared_df: DataFrame, index_mapping: Mapping) -> IndexSpec:
    """Create the tickets index spec with the producer's shard count, increased if needed to cover every partition."""
    max_shard = prepared_df.agg(F.max("partition_no")).collect()[0][0] or 0
    return IndexSpec(
        "tickets",
        "ticket",
        "tickets",
        max(PREPARED_SHARD_COUNT, max_shard + 1),
        index_mapping,
    )


def read_all_versions(spark: SparkSession, request: BuildRequest) -> DataFrame:
    """Return one typed document per input row of the request, before deduplication."""
    return to_documents(scan_parquet(spark, request.paths, request.schema), request)


def shard() -> Column:
    return col(SHARD).alias("shard")


def doc_id() -> Column:
    return col(ID).alias("doc_id")


def numeric_id_column(name: str) -> Column:
    """Cast a numeric document ID to bigint and alias it to its source column name."""
    return col(ID).cast("bigint").alias(name)


def sequence(name: str = "seq") -> Column:
    """Return the version field value from the document's source row."""
    return col(f"{VERSION}.sequence").alias(name)
