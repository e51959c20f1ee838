"""Jobs that run each row-to-document transformation in isolation so its output can be inspected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit

from shardwright.index.build import apply_index_mapping
from shardwright.index.screening import write_validation_output
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import (
    doc_id,
    exact,
    numeric_id_column,
    sequence,
    shard,
    unindexed_field,
)
from shardwright.names import INDEX, ORIGIN, ROWS, SOURCE, VERSION
from shardwright.operators import documents, inversion, sharding, validation
from shardwright.runtime import run_in_parallel, new_work_path
from shardwright.sources import parquet
from shardwright.sources.json_lines import write_records


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both report deliveries into one DataFrame, reconciling their different Parquet schemas."""
    paths = [tables.path(data_dir, table) for table in ("file_records", "late_records")]
    reports_df = parquet.scan_parquet(spark, paths, tables.schema("file_records"))
    return reports_df.select(f"{ORIGIN}.delivery", "*").drop(ORIGIN)


def field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars as documents: some columns renamed, one used twice, and the others dropped."""
    field_map = {"label": "name", "label_exact": "name", "power": "hp", "mpg": "mpg"}
    return documents.field_mapping(tables.read(spark, data_dir, "cars"), field_map)


def fill_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's ID, falling back to a hash of its text columns when the ID is missing."""
    return _read_reports_with_ids(spark, data_dir).selectExpr(
        "seq", "record_id AS doc_id"
    )


def extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article headers with the ID extracted from the document body as a string."""
    headers_df = tables.read(spark, data_dir, "articles").select(
        "article_id", "site", "title"
    )
    return documents.extract_id(headers_df, "article_id").select(
        doc_id(), "site", "title"
    )


def auto_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique ID for each car. The source has no IDs and contains many duplicate rows."""
    cars_df = documents.extract_id(
        tables.read_with_origin(spark, data_dir, "cars"), None
    )
    return documents.assign_auto_id(cars_df).select(doc_id(), "name", "hp")


def shard_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to one of 8 shards, using the tenant as the shard key."""
    reports_df = tables.read(spark, data_dir, "file_records")
    return sharding.shard_by_key(reports_df, "tenant", 8).select(
        "seq", "tenant", shard()
    )


def shard_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute reports round-robin across 4 shards of near-equal size."""
    reports_df = tables.read_with_origin(spark, data_dir, "file_records")
    return sharding.shard_round_robin(reports_df, 4).select("seq", shard())


def upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and version count of each report within its tenant's shard."""
    request = indices.make_records_request(
        data_dir, {"kind": exact("string")}, 8, "tenant"
    )
    latest_df = documents.upsert_by_id(indices.read_all_versions(spark, request))
    return latest_df.select(
        shard(), doc_id(), sequence(), "kind", col(ROWS).alias("versions")
    )


def parse_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's local time and return the timestamp with the resolution rule applied."""
    reports_df = tables.read(spark, data_dir, "file_records")
    return validation.parse_local_time(reports_df, "seen_local", "seen_at").select(
        "seq", "seen_at", "outcome"
    )


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each report's size and score to numeric types and flag whether it passes validation."""
    field_map = {
        "seq": "seq",
        "size_kb": "size_text",
        "score": "score_text",
        "kind": "kind",
    }
    reports_df = documents.field_mapping(
        tables.read(spark, data_dir, "file_records"), field_map
    )
    mapping = indices.mapping({"size_kb": exact("integer"), "score": exact("float")})
    validated_df = validation.apply_mapping(reports_df, mapping)
    return validated_df.select(
        *field_map, validation.is_accepted(validated_df).alias("accepted")
    )


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid reports separately and return the rejection reasons."""
    fields = {
        "path": indices.text(),
        "seen_at": exact("date"),
        "size_kb": exact("integer"),
        "score": exact("float"),
    }
    validated_df = indices.read_all_versions(
        spark, indices.make_records_request(data_dir, fields, 8, "tenant")
    )
    validation_output = write_validation_output(
        validated_df, new_work_path(spark, "screened")
    )
    return validation_output.rejects.select(
        sequence(), "field", doc_id(), "raw_value", "reason"
    )


def document_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reports as JSON Lines for bulk loading, then read back and return the records."""
    field_map = {
        "record_id": "record_id",
        "tenant": "tenant",
        "kind": "kind",
        "path": "file_path",
        "path_exact": "file_path",
        "message": "message",
    }
    reports_df = documents.field_mapping(
        _read_reports_with_ids(spark, data_dir).withColumnRenamed("seq", VERSION),
        field_map,
    )
    records_df = documents.serialize_documents(
        documents.extract_id(reports_df, "record_id"), "records", "report"
    )
    exported_df = write_records(records_df, new_work_path(spark, "records"))
    return exported_df.withColumn(
        "fields", from_json(SOURCE, "map<string, string>")
    ).select(
        col(VERSION).alias("seq"),
        col(INDEX).alias("index_name"),
        col("_type").alias("document_type"),
        doc_id(),
        col(SOURCE).alias("body"),
        expr("fields['path'] AS path"),
        expr("fields['message'] AS message"),
        expr("size(fields) - size(array_compact(map_values(fields))) AS null_fields"),
    )


def stored_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's retrievable fields, once with `_source` disabled and once with it enabled."""
    fields = {
        "title": unindexed_field("string"),
        "view_count": unindexed_field("long"),
        "topic": unindexed_field("string", store=False),
        "body": unindexed_field("string", store=False),
    }
    input_df = tables.read(spark, data_dir, "articles").select("article_id", *fields)
    articles_df = documents.extract_id(input_df, "article_id")

    def write_and_read_back(source_enabled: bool) -> DataFrame:
        mapping = indices.mapping(fields, source=source_enabled)
        stored_df = inversion.stored_fields(
            apply_index_mapping(articles_df, mapping), mapping
        )
        written_df = parquet.write_table(stored_df, new_work_path(spark, "documents"))
        return inversion.retrievable_fields(written_df).withColumn(
            "source_enabled", lit(source_enabled)
        )

    without_source_df, with_source_df = run_in_parallel(
        spark, [partial(write_and_read_back, False), partial(write_and_read_back, True)]
    )
    combined_df = without_source_df.unionByName(
        with_source_df, allowMissingColumns=True
    )
    return combined_df.select(
        "source_enabled", numeric_id_column("article_id"), *fields
    )


def _read_reports_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    reports_df = tables.read(spark, data_dir, "file_records")
    return documents.fill_missing_id(
        reports_df, "record_id", tables.RECORD_TEXT_COLUMNS
    )
