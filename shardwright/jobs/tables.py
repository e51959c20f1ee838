"""Schemas and readers for the source tables. Each is a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardwright.catalog.model import Catalogs
from shardwright.catalog.store import CatalogStore
from shardwright.runtime import new_work_path
from shardwright.sources.parquet import with_origin

# The text columns of a file report, in the order they are hashed to generate an id when one is missing.
RECORD_TEXT_COLUMNS = (
    "record_id",
    "tenant",
    "kind",
    "file_path",
    "seen_local",
    "size_text",
    "score_text",
    "message",
)
_RECORDS_SCHEMA = "seq bigint, received_at timestamp, " + ", ".join(
    f"{name} string" for name in RECORD_TEXT_COLUMNS
)

SCHEMAS = {
    # File reports. `seq` is the arrival sequence number, and all versions of a report share a `record_id`.
    "file_records": _RECORDS_SCHEMA,
    # A later delivery of the same feed. Its files have schema drift, but are read with the same schema.
    "late_records": _RECORDS_SCHEMA,
    # Vehicle models, without ids.
    "cars": """name string, mpg int, cyl int, disp int, hp int, drat float, wt float, qsec float,
               vs int, am int, gear int, carb int""",
    # Text corpora for search.
    "articles": """article_id bigint, site string, topic string, published_on date,
                   view_count bigint, rating double, title string, body string""",
    "documents": "doc_id bigint, text string, source string",
    # Order line items, without ids.
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double,
                   l_returnflag string, l_shipdate timestamp_ntz""",
    # Documents already built and sharded by the caller, each a list of field-value pairs.
    "prepared_docs": """doc_seq bigint, partition_no int,
                        entries array<struct<field: string, content: string>>""",
    # Versioned product listings, with typed, multi-valued and nested fields.
    "products": """seq bigint, product_id string, seller string, title string, listed_on date,
                   updated_at timestamp, margin double, active_text string, released_text string,
                   tags array<string>, notes array<string>,
                   maker struct<name: string, address: struct<city: string>>,
                   offers array<struct<shop: string, stock: string>>""",
    # Raw index build requests.
    "index_jobs": """job_id bigint, source_table string, index_name string, document_type string,
                     snapshot_name string, shard_count int, table_schema string, field_map string,
                     mapping_json string, settings_json string, id_field string,
                     partition_field string, date_fields string""",
    # Snapshot repository metadata: generation pointers, catalogs, staged manifests and a file listing.
    "repositories": "repo_id bigint, latest_generation bigint",
    "catalog_files": "repo_id bigint, generation bigint, body string",
    "staged_manifests": "manifest_id bigint, repo_id bigint, folder string, shard_count int, body string",
    "snapshot_files": "repo_id bigint, file_path string, size_bytes bigint, modified_at timestamp",
    # Saved article searches, and relevance judgments for their results.
    "saved_searches": """search_id bigint, query_text string, excluded_text string, site string,
                         min_views bigint, max_views bigint""",
    "relevance_labels": "search_id bigint, article_id bigint, relevant boolean",
}


def path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path(data_dir, table))


def read_with_origin(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return with_origin(read(spark, data_dir, table), delivery=0)


def read_current_catalogs(spark: SparkSession, data_dir: str) -> Catalogs:
    """Read the catalog referenced by each repository's `latest_generation` pointer."""
    return Catalogs.from_json(
        read(spark, data_dir, "repositories"), read(spark, data_dir, "catalog_files")
    )


def create_catalog_store(spark: SparkSession, data_dir: str) -> CatalogStore:
    """Create a writable store seeded with the current catalogs."""
    store = CatalogStore(spark, new_work_path(spark, "catalogs"))
    store.put(read_current_catalogs(spark, data_dir))
    return store
