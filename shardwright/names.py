"""Names and helpers for the metadata columns carried alongside document fields."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

INDEX = (
    "_index"  # Index name. Present only when several indices are processed in one pass.
)
SHARD = "_shard"  # Zero-based shard number.
ORIGIN = "_origin"  # Row lineage. Unique per input row and stable across retries.
VERSION = "_version"  # Sort key for the versions of an id; the highest is the latest.
ID = "_id"  # Document id, as a string.
GENERATED_ID = "_generated_id"  # True if the input document had no id.
ROWS = "_rows"  # Number of input rows this row represents, including replaced versions.
ERRORS = "_errors"  # Reasons the document cannot be indexed; empty if it is valid.
BODY = "_body"  # Map of fields for schemaless documents.
SOURCE = "_source"  # Original body, before the mapping's type coercion.
LENGTHS = "_lengths"  # Token count of each analyzed field.
VALUE_COUNT = "_value_count"  # Number of exact values in a document.
TERM_BUCKET = (
    "_bucket"  # Term hash, used to sort and look up a term's rows within a file.
)
CATCH_ALL = "_all"  # All field values concatenated into one string.

# Attached to source rows before they are converted to documents.
PASSTHROUGH_COLUMNS = (INDEX, SHARD, ORIGIN, VERSION)
# Added alongside document fields for the duration of a single step.
TEMPORARY_COLUMNS = (
    "_first",
    "_hot_key",
    "_outcome",
    "_parts",
    "_salt",
    "_size",
    "_target",
    "_task",
    "_wall",
)
RESERVED_COLUMNS = frozenset(
    PASSTHROUGH_COLUMNS
    + TEMPORARY_COLUMNS
    + (ID, GENERATED_ID, ROWS, ERRORS, BODY, SOURCE, LENGTHS, VALUE_COUNT, CATCH_ALL)
)

_POSITION_SUFFIX = re.compile(r"~[0-9]+\Z")


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def column_names(
    field_names: Iterable[str], reserved: Iterable[str] = RESERVED_COLUMNS
) -> dict[str, str]:
    """Map field names to collision-free column names. `field_name` reverses the mapping.

    Spark resolves columns case-insensitively, so a name that is reserved or differs only in case
    from an earlier one is suffixed with its position, as in 'make~1'. Names that already end in such
    a suffix also get one. Other names are unchanged.
    """
    used_names, columns = set(reserved), {}
    for position, name in enumerate(field_names):
        columns[name] = (
            f"{name}~{position}"
            if name.lower() in used_names or _POSITION_SUFFIX.search(name)
            else name
        )
        used_names.add(name.lower())
    return columns


def field_name(column_name: str) -> str:
    """Return a column's original field name by stripping any position suffix."""
    return _POSITION_SUFFIX.sub("", column_name)


def existing_columns(df: DataFrame, *names: str) -> list[str]:
    """Return the `names` that exist as columns in `df`."""
    columns = df.columns
    return [name for name in names if name in columns]


def body_fields(documents: DataFrame) -> list[str]:
    """Return the document field columns, excluding reserved columns."""
    return [name for name in documents.columns if name not in RESERVED_COLUMNS]


def shard_key_columns(df: DataFrame) -> list[str]:
    """Return the columns of `df` that identify a row's index and shard."""
    return existing_columns(df, INDEX, SHARD)


def in_shards(shards: Iterable[int]) -> Column:
    """Build a predicate that matches rows in any of `shards`."""
    return is_in_values(SHARD, shards)


def is_in_values(name: str, values: Iterable[int]) -> Column:
    """Build an IN predicate on an integer column that can be pushed down to a Parquet scan."""
    values_sql = ", ".join(map(str, sorted(values)))
    return expr(f"{name} IN ({values_sql})" if values_sql else "false")


def document_key(df: DataFrame) -> list[str]:
    """Return the columns that identify a document. An id is unique only within its shard."""
    return [ID, *shard_key_columns(df)]
