"""Index build jobs covering arrays, structs, types parsed from strings and inferred mappings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from shardwright.index.build import build_index, save_documents
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import (
    exact,
    create_repository,
    numeric_id_column,
    shard,
    text,
)
from shardwright.names import ID, SHARD
from shardwright.operators.documents import body_from_entries
from shardwright.operators.inversion import VALUE_COLUMNS
from shardwright.operators.lookup import Lookup
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import BuildRequest, IndexSpec
from shardwright.runtime import new_work_path
from shardwright.sizing import inference
from shardwright.sources.literals import create_local_df


def build_nested_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all array elements and struct fields and return each product's terms by dotted field path."""
    mapping = indices.mapping(
        {"notes": text(), "offers": {"properties": {"stock": exact("integer")}}}
    )
    request = BuildRequest(
        index=IndexSpec("products", "product", "products", 4, mapping),
        paths=[tables.path(data_dir, "products")],
        schema=tables.schema("products"),
        field_map={name: name for name in ("seq", "tags", "notes", "maker", "offers")},
        id_field="seq",
        partition_field="seller",
        version_field="seq",
        hashed_columns=["seq"],
        unique_ids=True,
        merge_files=True,
    )
    snapshot = build_index(request, create_repository(spark))
    term_col = coalesce("v_string", col("v_long").cast("string")).alias("term")
    value_terms_df = (
        snapshot.table("values")
        .groupBy(ID, SHARD, "field", term_col)
        .agg(count("*").alias("tf"))
    )
    terms_df = snapshot.table("postings").unionByName(
        value_terms_df, allowMissingColumns=True
    )
    return terms_df.select(
        numeric_id_column("seq"), "field", "term", shard(), "tf", "positions"
    )


def index_booleans_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index two product string columns as a boolean and a date, and return the values and validation status."""
    fields = {
        "active": exact("boolean", store=True),
        "released": exact("date", store=True),
    }
    options = {
        "index_name": "releases",
        "document_type": "product",
        "snapshot_name": "releases",
        "shard_count": 4,
        "table_schema": "seq=bigint,active_text=string,released_text=string",
        "field_map": "seq=seq,active=active_text,released=released_text",
        "mapping_json": json.dumps(
            {"_source": {"enabled": False}, "properties": fields}
        ),
        "settings_json": "{}",
        "id_field": "seq",
        "unique_ids": True,
    }
    request = BuildRequest.from_options(options, [tables.path(data_dir, "products")])
    snapshot = build_index(request, create_repository(spark))
    accepted_df = snapshot.documents().selectExpr(
        ID, "true AS accepted", "active", "released AS released_ms"
    )
    rejected_df = snapshot.table("rejects").selectExpr(ID, "false AS accepted")
    results_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return results_df.select(
        numeric_id_column("seq"), "accepted", "active", "released_ms"
    )


def build_inferred_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer, save and reload a mapping, use it to index the prepared documents, and return the indexed values."""
    prepared_df = tables.read(spark, data_dir, "prepared_docs")
    mapping_path = f"{new_work_path(spark, 'proposal')}/mapping.json"
    inference.write_inferred_mapping(
        inference.infer_field_types(prepared_df, "entries"), mapping_path
    )
    mapping = Mapping.parse(inference.read_inferred_mapping(spark, mapping_path), {})
    snapshot = save_documents(
        body_from_entries(prepared_df, "entries"),
        create_repository(spark),
        indices.make_tickets_spec(prepared_df, mapping),
        id_field="doc_seq",
        shard_column="partition_no",
        sequence_column="doc_seq",
    )
    field_types = [
        (name, field.type) for name, field in snapshot.index.mapping.fields.items()
    ]
    type_lookup = Lookup(
        create_local_df(spark, field_types, "field string, mapped_type string")
    )
    values_df = type_lookup.join(snapshot.table("values"), ["field"], salt_by=ID)
    return values_df.select(
        numeric_id_column("doc_seq"), "field", shard(), "mapped_type", *VALUE_COLUMNS
    )
