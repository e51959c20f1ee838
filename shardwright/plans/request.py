"""Build requests, validated on construction so that an invalid request fails before any write."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.errors import PySparkException
from pyspark.sql.types import DataType, StructField, StructType

from shardwright.errors import InvalidRequest
from shardwright.functions.times import DEFAULT_ZONE
from shardwright.names import column_names
from shardwright.plans.mapping import Mapping

REQUIRED_OPTIONS = (
    "index_name",
    "document_type",
    "snapshot_name",
    "shard_count",
    "table_schema",
    "field_map",
    "mapping_json",
    "settings_json",
)


@dataclass(frozen=True)
class IndexSpec:
    """Specification of the target index, independent of the data source."""

    name: str
    document_type: str
    snapshot_name: str
    shard_count: int
    mapping: Mapping

    def __post_init__(self) -> None:
        if self.shard_count < 1:
            raise InvalidRequest(
                f"an index needs at least one shard, not {self.shard_count}"
            )


@dataclass(frozen=True)
class BuildRequest:
    """Configuration for building an index from Parquet rows.

    Attributes:
        index: The target index.
        paths: Input paths. Rows from later paths are treated as newer than rows from earlier ones.
        schema: The schema of the columns to read.
        field_map: Maps each document field to its source column.
        id_field: A source column whose nulls are filled with a row hash. The field of the same name
            becomes the id and is removed from the body. If there is no such field, ids are generated.
        partition_field: The source column used as the shard key. If unset, rows are distributed
            evenly across shards.
        date_fields: Fields containing local timestamp strings, parsed in `time_zone`.
        strict_times: Whether a malformed timestamp fails the build instead of rejecting its row.
        version_field: A source column whose highest value identifies the latest version of an id
            within a path. If unset, file and row order determine the latest version.
        hashed_columns: The source columns hashed to fill a missing id. Defaults to all columns.
        unique_ids: Whether the caller guarantees that ids are unique, which skips deduplication.
        shards_per_step: If set, the number of shards to build between progress checkpoints.
        merge_files: Whether each shard's files are merged into one sorted run before the snapshot is staged.
    """

    index: IndexSpec
    paths: Sequence[str]
    schema: StructType
    field_map: dict[str, str]
    id_field: str | None = None
    partition_field: str | None = None
    date_fields: Sequence[str] = ()
    time_zone: str = DEFAULT_ZONE
    strict_times: bool = False
    version_field: str | None = None
    hashed_columns: Sequence[str] = ()
    unique_ids: bool = False
    shards_per_step: int | None = None
    merge_files: bool = False

    def __post_init__(self) -> None:
        if len(set(self.schema.names)) < len(self.schema):
            raise InvalidRequest("a column name is used twice in the declared schema")
        optional_columns = (self.id_field, self.partition_field, self.version_field)
        for name in (*self.field_map.values(), *self.hashed_columns, *optional_columns):
            if name is not None and name not in self.schema.names:
                raise InvalidRequest(f"column {name!r} is not in the declared schema")
        if self.shards_per_step is not None and self.shards_per_step < 1:
            raise InvalidRequest(
                f"a step needs at least one shard, not {self.shards_per_step}"
            )
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError) as error:
            raise InvalidRequest(f"unknown time zone {self.time_zone!r}") from error

    @classmethod
    def from_options(cls, options: dict, paths: Sequence[str]) -> BuildRequest:
        """Parse a request from command-line options or a row of a request table.

        `table_schema` is 'column=type,...', `field_map` is 'field=column,...', and `date_fields`
        and `hashed_columns` are comma-separated. Unknown keys are ignored.
        """
        missing = [name for name in REQUIRED_OPTIONS if options.get(name) is None]
        if missing:
            raise InvalidRequest(f"missing option: {', '.join(missing)}")
        index = IndexSpec(
            name=options["index_name"],
            document_type=options["document_type"],
            snapshot_name=options["snapshot_name"],
            shard_count=options["shard_count"],
            mapping=Mapping.parse(options["mapping_json"], options["settings_json"]),
        )
        return cls(
            index=index,
            paths=paths,
            schema=parse_schema(options["table_schema"]),
            field_map=dict(_parse_pairs(options["field_map"], "field_map")),
            id_field=options.get("id_field"),
            partition_field=options.get("partition_field"),
            date_fields=_parse_list(options.get("date_fields")),
            time_zone=options.get("time_zone") or DEFAULT_ZONE,
            strict_times=bool(options.get("strict_times")),
            version_field=options.get("version_field"),
            hashed_columns=_parse_list(options.get("hashed_columns")),
            unique_ids=bool(options.get("unique_ids")),
            shards_per_step=options.get("shards_per_step"),
            merge_files=bool(options.get("merge_files")),
        )

    @property
    def source_columns(self) -> dict[str, str]:
        """Mapping from each declared column to its DataFrame column name after reading."""
        return column_names(self.schema.names)

    @property
    def field_columns(self) -> dict[str, str]:
        """Mapping from each document field to its DataFrame column name."""
        return column_names(self.field_map)

    @property
    def has_versions(self) -> bool:
        """Whether two rows can have the same id."""
        return self.id_field in self.field_map and not self.unique_ids

    def warnings(self) -> list[str]:
        """Return warnings for options that are valid but may not behave as intended."""
        messages = [
            f"date field {name!r} is not extracted and is ignored"
            for name in self.date_fields
            if name not in self.field_map
        ]
        messages += self.index.mapping.warnings()
        if self.id_field is not None and self.id_field not in self.field_map:
            messages.append(
                f"id field {self.id_field!r} is not extracted, so ids are generated"
            )
        if self.has_versions and self.partition_field is None:
            messages.append(
                "ids are unique per shard only; shard by the id to make them unique"
            )
        return messages


def parse_schema(text: str) -> StructType:
    """Parse 'column=type,...' into an all-nullable schema. Types use Spark SQL DDL syntax."""
    fields = []
    for name, type_ddl in _parse_pairs(text, "table_schema"):
        try:
            fields.append(StructField(name, DataType.fromDDL(type_ddl)))
        except PySparkException as error:
            raise InvalidRequest(
                f"column {name!r} has the unknown type {type_ddl!r}"
            ) from error
    return StructType(fields)


def _parse_pairs(text: str, option: str) -> list[tuple[str, str]]:
    """Parse key=value pairs, splitting only on commas followed by 'name=' to keep 'decimal(9,2)' intact."""
    pairs = [tuple(item.split("=")) for item in re.split(r",(?=[^,=]*=)", text)]
    if not all(len(pair) == 2 and all(pair) for pair in pairs):
        raise InvalidRequest(f"{option} must look like 'a=b,c=d', not {text!r}")
    return pairs


def _parse_list(text: str | None) -> tuple[str, ...]:
    return tuple(text.split(",")) if text else ()
