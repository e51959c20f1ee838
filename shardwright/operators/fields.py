"""Flatten nested document fields into single- or multi-valued leaf fields with dotted names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    flatten,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType

from shardwright.functions.coercion import as_text
from shardwright.names import body_fields, column, field_name


@dataclass(frozen=True)
class LeafField:
    """A field whose values have an atomic type.

    Attributes:
        column: Name of the top-level column containing the field.
        path: Path of struct fields within that column, each prefixed with a dot.
        value: The field's value or, if `is_list` is true, an array of its non-null values in order.
        kind: Data type of a single value.
    """

    column: str
    path: str
    value: Column
    kind: DataType
    is_list: bool

    @property
    def name(self) -> str:
        return field_name(self.column) + self.path

    @property
    def values(self) -> Column:
        """The non-null values as an array, even for a single-valued field."""
        return self.value if self.is_list else array_compact(array(self.value))

    @property
    def text(self) -> Column:
        """The values as a space-separated string."""
        if not self.is_list:
            return as_text(self.value, self.kind)
        return array_join(
            transform(self.value, lambda value: as_text(value, self.kind)), " "
        )


def get_leaf_fields(documents: DataFrame) -> list[LeafField]:
    """Return all leaf fields in schema order, recursing into arrays and structs. Maps are skipped."""
    schema = documents.schema
    root_fields = [
        LeafField(name, "", column(name), schema[name].dataType, False)
        for name in body_fields(documents)
    ]
    return [leaf for root_field in root_fields for leaf in _iter_leaves(root_field)]


def map_leaves(
    value: Column,
    data_type: DataType,
    path: str,
    func: Callable[[Column, DataType, str], Column],
) -> Column:
    """Apply `func(value, data type, dotted path)` to each atomic value in `value`, preserving its structure."""
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: map_leaves(element, data_type.elementType, path, func),
        )
    if isinstance(data_type, StructType):
        fields = [
            map_leaves(value[f.name], f.dataType, f"{path}.{f.name}", func).alias(
                f.name
            )
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return func(value, data_type, path) if isinstance(data_type, AtomicType) else value


def _iter_leaves(node: LeafField) -> Iterator[LeafField]:
    if isinstance(node.kind, ArrayType):
        elements = (
            flatten(node.value) if node.is_list else coalesce(node.value, array())
        )
        yield from _iter_leaves(
            replace(
                node,
                value=array_compact(elements),
                kind=node.kind.elementType,
                is_list=True,
            )
        )
    elif isinstance(node.kind, StructType):
        for field in node.kind:
            value = (
                array_compact(node.value[field.name])
                if node.is_list
                else node.value[field.name]
            )
            yield from _iter_leaves(
                replace(
                    node,
                    path=f"{node.path}.{field.name}",
                    value=value,
                    kind=field.dataType,
                )
            )
    elif isinstance(node.kind, AtomicType):
        yield node
