"""Export of index records as JSON Lines for bulk loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    lit,
    split,
    struct,
    substr,
    to_json,
)

from shardwright.names import ID, INDEX, SOURCE, column

# JSON allows trailing whitespace. Only source lines end in a space, so each action/source pair reads as one record.
BULK_RECORD_SEPARATOR = " \n"


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write the output of `serialize_documents` as JSON Lines and read it back.

    `_source` is a nested object in the files and a JSON string in the returned DataFrame.
    """
    metadata = struct(*[column(name) for name in records.columns if name != SOURCE])
    metadata_suffix = substr(to_json(metadata, {"ignoreNullFields": "false"}), lit(2))
    line = concat(lit(f'{{"{SOURCE}":'), SOURCE, lit(","), metadata_suffix)
    records.select(line).write.text(path)
    reader = records.sparkSession.read.schema(records.schema)
    return reader.json(path, mode="FAILFAST", lineSep="\n")


def write_bulk_requests(records: DataFrame, path: str) -> DataFrame:
    """Write the output of `serialize_documents` as bulk request bodies and read it back.

    Each record is an action line with its index, type and id, followed by a source line.
    """
    metadata_cols = [INDEX, "_type", ID]
    action = to_json(struct(struct(*metadata_cols).alias("index")))
    records.select(concat_ws("\n", action, SOURCE)).write.text(
        path, lineSep=BULK_RECORD_SEPARATOR
    )

    lines = split("value", "\n", 2)
    parsed_action = from_json(
        lines[0], f"index {records.select(metadata_cols).schema.simpleString()}"
    )["index"]
    raw_records = records.sparkSession.read.text(path, lineSep=BULK_RECORD_SEPARATOR)
    return raw_records.select(
        *[parsed_action[name].alias(name) for name in metadata_cols],
        lines[1].alias(SOURCE),
    )
