"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def deduplicate_by_key(entries: Column, key_field: str) -> Column:
    """Deduplicate an array of structs by `key_field`, keeping the last occurrence of each key.

    `entries` is evaluated several times, so pass a plain column reference. The sort by key and
    position only runs for arrays that contain duplicate keys.
    """
    keys = entries[key_field]
    sorted_keys = sort_array(
        transform(keys, lambda key, pos: struct(key.alias("key"), pos.alias("place")))
    )

    def keep_last(sorted_items: Column) -> Column:
        def is_last(item: Column, i: Column) -> Column:
            return (i == size(sorted_items) - 1) | ~item["key"].eqNullSafe(
                get(sorted_items, i + 1)["key"]
            )

        return transform(
            sort_array(F.filter(sorted_items, is_last)["place"]),
            lambda pos: entries[pos],
        )

    has_duplicates = size(array_distinct(keys)) < size(keys)
    # Wrap the sorted keys in a single-element array so they are computed once, not once per entry.
    return when(has_duplicates, transform(array(sorted_keys), keep_last)[0]).otherwise(
        entries
    )
