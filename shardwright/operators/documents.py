"""Convert source rows to documents: field mapping, id assignment, serialization and upserts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    max_by,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from shardwright.functions.arrays import deduplicate_by_key
from shardwright.functions.coercion import as_text
from shardwright.functions.hashing import content_hash_id
from shardwright.names import (
    BODY,
    PASSTHROUGH_COLUMNS,
    ERRORS,
    GENERATED_ID,
    ID,
    INDEX,
    ORIGIN,
    ROWS,
    SHARD,
    SOURCE,
    VERSION,
    body_fields,
    column,
    column_names,
    document_key,
    field_name,
    existing_columns,
)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def column_as_text(df: DataFrame, name: str) -> Column:
    """Convert the column `name` to a string, regardless of its data type."""
    return as_text(column(name), df.schema[name].dataType)


def field_mapping(df: DataFrame, field_map: dict[str, str]) -> DataFrame:
    """Select and rename columns. `field_map` maps target to source, so one column can feed several fields."""
    fields = [column(source).alias(target) for target, source in field_map.items()]
    return df.select(*existing_columns(df, *PASSTHROUGH_COLUMNS), *fields)


def fill_missing_id(
    df: DataFrame, id_field: str, hash_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace null ids with a hash of `hash_columns` (by default, all non-passthrough columns).

    Duplicate rows get the same id and are therefore indexed once. An empty string counts as an id.
    """
    hash_columns = hash_columns or [
        name for name in df.columns if name not in PASSTHROUGH_COLUMNS
    ]
    fallback_id = content_hash_id(column_as_text(df, name) for name in hash_columns)
    return df.withColumn(id_field, coalesce(column_as_text(df, id_field), fallback_id))


def extract_id(documents: DataFrame, id_field: str | None) -> DataFrame:
    """Move `id_field` from the body into `_id`, which is null if the field is missing."""
    if id_field not in (None, *documents.columns) and BODY in documents.columns:
        remaining_fields = map_filter(BODY, lambda name, _: name != id_field)
        return documents.withColumns(
            {ID: try_element_at(BODY, lit(id_field)), BODY: remaining_fields}
        )
    if id_field not in documents.columns:
        return documents.withColumn(ID, lit(None).cast("string"))
    remaining_fields = [column(name) for name in documents.columns if name != id_field]
    return documents.select(
        column_as_text(documents, id_field).alias(ID), *remaining_fields
    )


def assign_auto_id(documents: DataFrame) -> DataFrame:
    """Generate a unique id for each document without one, so identical rows are not deduplicated.

    The id combines a file hash and row index derived from `_origin`, which is then dropped. Unlike
    a random id, it is deterministic across task retries. It also compresses well, which matters
    because every posting and value repeats it.
    """
    file_hash = f"hex(xxhash64({ORIGIN}.delivery, {ORIGIN}.file_path))"
    auto_id = expr(f"concat({file_hash}, '-', {ORIGIN}.row_index)")
    id_columns = {ID: coalesce(ID, auto_id), GENERATED_ID: isnull(ID)}
    return documents.withColumns(id_columns).drop(ORIGIN)


def body_from_entries(df: DataFrame, entries_column: str) -> DataFrame:
    """Convert an array of (name, content) structs into the `_body` map.

    Null entries and null names are ignored, and the last entry is kept for duplicate names. A map
    keeps names case-sensitive and does not require knowing all field names up front.
    """
    key_field = df.schema[entries_column].dataType.elementType.names[0]
    entries = coalesce(column(entries_column), array())
    filtered = df.withColumn(
        BODY, F.filter(entries, lambda entry: entry[key_field].isNotNull())
    )
    return filtered.drop(entries_column).withColumn(
        BODY, map_from_entries(deduplicate_by_key(col(BODY), key_field))
    )


def promote_body_fields(
    documents: DataFrame, field_names: Collection[str]
) -> DataFrame:
    """Copy fields from the `_body` map into top-level columns so they can be analyzed or stored."""
    promoted = [
        try_element_at(BODY, lit(name)).alias(target)
        for name, target in column_names(field_names).items()
    ]
    return documents.select("*", *promoted)


def whole_body(
    documents: DataFrame, rename_field: Callable[[str], str] = str
) -> Column:
    """Return all document fields as one column: a struct, or a map for schemaless documents."""
    if BODY in documents.columns:
        return col(BODY)
    fields = [column(name).alias(rename_field(name)) for name in body_fields(documents)]
    return struct(*fields) if fields else create_map().cast("map<string,string>")


def serialize_documents(
    documents: DataFrame, index_name: str, document_type: str
) -> DataFrame:
    """Return one index record per document: index name, type, id and JSON body, including null fields.

    Shard and version columns are kept if present, because they distinguish documents with the same id.
    """
    return documents.select(
        lit(index_name).alias(INDEX),
        lit(document_type).alias("_type"),
        *existing_columns(documents, ID, SHARD, VERSION),
        to_json(whole_body(documents, field_name), JSON_OPTIONS).alias(SOURCE),
    )


def upsert_by_id(documents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the full row with the highest `_version` per id and shard, and count the versions.

    Rejected documents pass through, so an invalid version never replaces a valid one. Partial
    aggregation runs before the shuffle, so even a heavily skewed id shuffles only one row per task.
    The result can be combined with more documents and upserted again.

    `within` lists columns that are functionally dependent on the id and shard. If the documents are
    already partitioned by them, no shuffle is needed. These columns are dropped from the result.
    """
    key_columns = document_key(documents)
    value_columns = [
        column(name)
        for name in documents.columns
        if name not in (*key_columns, *within, ROWS)
    ]
    group_keys = [*key_columns, *within]
    if ERRORS in documents.columns:
        group_keys.append(when(size(ERRORS) > 0, struct(VERSION, ERRORS)))
    row_count = F.sum(ROWS) if ROWS in documents.columns else count("*")
    return (
        documents.groupBy(*group_keys)
        .agg(
            max_by(struct(*value_columns), VERSION).alias("newest"),
            row_count.alias(ROWS),
        )
        .select(*key_columns, "newest.*", ROWS)
    )
