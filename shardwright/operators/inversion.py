"""Build index contents: postings, term dictionaries, exact values and stored fields."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    inline,
    lit,
    map_entries,
    map_filter,
    map_values,
    octet_length,
    posexplode,
    transform,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shardwright.functions.coercion import coerce
from shardwright.functions.text import Analyzer
from shardwright.functions.times import MILLIS_PER_DAY
from shardwright.names import (
    BODY,
    CATCH_ALL,
    GENERATED_ID,
    ID,
    LENGTHS,
    SOURCE,
    VALUE_COUNT,
    VERSION,
    body_fields,
    column,
    column_names,
    document_key,
    field_name,
    shard_key_columns,
    existing_columns,
)
from shardwright.operators.documents import whole_body
from shardwright.operators.fields import LeafField, get_leaf_fields
from shardwright.plans.mapping import Mapping

VALUE_COLUMNS = {"v_long": "bigint", "v_double": "double", "v_string": "string"}
_VALUE_ENTRY = (
    "struct<field: string, "
    + ", ".join(f"{name}: {dtype}" for name, dtype in VALUE_COLUMNS.items())
    + ">"
)

# Position gap between array elements, so a phrase cannot match across them.
POSITION_GAP = 100

# Size estimates: sort memory per posting or value (excluding its id), and input text per posting.
SORTED_ROW_BYTES = 160
TEXT_BYTES_PER_POSTING = 8


def catch_all_field(documents: DataFrame) -> Column:
    """Concatenate a document's non-null values with spaces, in field order, excluding the id."""
    if BODY in documents.columns:
        return array_join(map_values(BODY), " ")
    return concat_ws(" ", *[leaf.text for leaf in get_leaf_fields(documents)])


def analyzed_fields(
    documents: DataFrame, mapping: Mapping
) -> list[tuple[LeafField, Analyzer]]:
    """Return each full-text field paired with its analyzer."""
    fields = [
        (leaf, analyzer)
        for leaf in get_leaf_fields(documents)
        if (analyzer := mapping.field(leaf.name).analyzer)
    ]
    if mapping.catch_all:
        fields.append(
            (
                LeafField(
                    CATCH_ALL, "", catch_all_field(documents), StringType(), False
                ),
                mapping.catch_all,
            )
        )
    return fields


def field_tokens(
    documents: DataFrame, mapping: Mapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document and analyzed field, with a `tokens` array.

    For array fields, `gaps` holds the cumulative position gap before each token. Otherwise it is null.
    """

    def tokenize_field(leaf: LeafField, analyzer: Analyzer) -> Column:
        if not leaf.is_list:
            return F.struct(lit(leaf.name), analyzer.tokens(leaf.text), lit(None))
        gaps = transform(
            leaf.value,
            lambda text, i: array_repeat(POSITION_GAP * i, analyzer.token_count(text)),
        )
        return F.struct(lit(leaf.name), analyzer.tokens(leaf.text), flatten(gaps))

    fields = [tokenize_field(*field) for field in analyzed_fields(documents, mapping)]
    tokens = inline(
        _typed_array(
            fields, "struct<field: string, tokens: array<string>, gaps: array<int>>"
        )
    )
    return documents.select(*document_key(documents), *keep, tokens)


def analyze_text(documents: DataFrame, mapping: Mapping) -> DataFrame:
    """Return one row per token, with its `field`, zero-based `position` and `term`."""
    tokens_df = field_tokens(documents, mapping).select(
        "*", posexplode("tokens").alias("place", "term")
    )
    position = expr("place + coalesce(gaps[place], 0) AS position")
    return tokens_df.select(*document_key(documents), "field", position, "term")


def text_postings(
    documents: DataFrame, mapping: Mapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document, field and term, with `tf`, ascending `positions` and the field's `length`.

    A field's tokens are already in one row, so they are sorted within the array and split into runs
    of equal terms. This avoids a shuffle and any skew from frequent terms or hot shard keys.
    Including the length lets a search score a posting without looking up its document.
    The document columns listed in `keep` are copied to each posting.
    """
    keys = [*document_key(documents), *map(column, keep), "field"]
    position_expr = "coalesce(transform(gaps, (gap, place) -> gap + place), sequence(0, size(tokens) - 1))"
    sorted_pairs_expr = "sort_array(arrays_zip(tokens, position))"
    is_term_boundary = "place -> get(pairs, place).tokens IS DISTINCT FROM get(pairs, place - 1).tokens"
    posting_exprs = (
        "pairs[edges[run]].tokens AS term",
        "bigint(stop - edges[run]) AS tf",
        "slice(pairs, edges[run] + 1, stop - edges[run]).position AS positions",
    )
    return (
        field_tokens(documents, mapping, keep)
        .selectExpr("*", "size(tokens) AS length", f"{position_expr} AS position")
        .selectExpr("*", f"if(length > 0, {sorted_pairs_expr}, NULL) AS pairs")
        .selectExpr("*", f"filter(sequence(0, length), {is_term_boundary}) AS edges")
        .selectExpr("*", "posexplode(slice(edges, 2, size(edges))) AS (run, stop)")
        .select(*keys, *map(expr, posting_exprs), "length")
    )


def estimate_postings_bytes(documents: DataFrame, mapping: Mapping) -> Column:
    """Estimate the memory needed to sort a document's `text_postings`, without analyzing its text."""
    sizes = [_text_bytes(leaf.text) for leaf, _ in analyzed_fields(documents, mapping)]
    return (
        sum((ceil(size / TEXT_BYTES_PER_POSTING) for size in sizes), lit(0))
        * _estimate_row_bytes()
    )


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Compute document frequency and total term frequency per shard, field and term."""
    return postings.groupBy(*shard_key_columns(postings), "field", "term").agg(
        count("*").alias("doc_freq"), F.sum("tf").alias("total_tf")
    )


def exact_fields(documents: DataFrame, mapping: Mapping) -> list[LeafField]:
    """Return the column-backed fields indexed by exact value, including unmapped fields."""
    return [
        leaf for leaf in get_leaf_fields(documents) if mapping.field(leaf.name).exact
    ]


def exact_value_index(documents: DataFrame, mapping: Mapping) -> DataFrame:
    """Return one row per document and non-null exact field value, with one of the three value columns set.

    Integers, booleans (0 or 1) and dates (epoch milliseconds) go to `v_long`, other numbers
    to `v_double`, and strings to `v_string`. Each array element is indexed separately.
    """
    fields = exact_fields(documents, mapping)
    scalar_entries = [
        _value_entry(lit(leaf.name), leaf.kind, leaf.value)
        for leaf in fields
        if not leaf.is_list
    ]
    array_fields = [leaf for leaf in fields if leaf.is_list]
    arrays = [
        transform(leaf.value, partial(_value_entry, lit(leaf.name), leaf.kind))
        for leaf in array_fields
    ]
    if BODY in documents.columns:
        arrays.append(_body_values(mapping))
    entries = _typed_array(scalar_entries, _VALUE_ENTRY)
    values_df = documents.select(
        *document_key(documents),
        inline(concat(entries, *arrays) if arrays else entries),
    )
    return values_df.dropna(how="all", subset=list(VALUE_COLUMNS))


def estimate_values_bytes(documents: DataFrame, mapping: Mapping) -> Column:
    """Estimate the memory needed to sort a document's `exact_value_index` rows."""
    text_cols = [
        leaf.text
        for leaf in exact_fields(documents, mapping)
        if isinstance(leaf.kind, StringType)
    ]
    if BODY in documents.columns:
        text_cols.append(catch_all_field(documents))
    return sum(
        map(_text_bytes, text_cols),
        _value_count(documents, mapping) * _estimate_row_bytes(),
    )


def keep_source(documents: DataFrame, mapping: Mapping) -> DataFrame:
    """Save the body in `_source` if the mapping enables it. Call this before `apply_mapping`."""
    return (
        documents.withColumn(SOURCE, whole_body(documents))
        if mapping.keeps_source
        else documents
    )


def stored_fields(documents: DataFrame, mapping: Mapping) -> DataFrame:
    """Select the data stored for each document: stored fields, source (if any), and token and value counts."""
    columns = [
        *document_key(documents),
        *existing_columns(documents, VERSION, GENERATED_ID, SOURCE),
    ]
    stored = [
        leaf for leaf in get_leaf_fields(documents) if mapping.field(leaf.name).stored
    ]
    columns += [leaf.value.alias(leaf.column + leaf.path) for leaf in stored]
    analyzed = analyzed_fields(documents, mapping)
    aliases = column_names([leaf.name for leaf, _ in analyzed], reserved=())
    lengths = [
        analyzer.token_count(leaf.text).alias(aliases[leaf.name])
        for leaf, analyzer in analyzed
    ]
    if lengths:
        columns.append(F.struct(*lengths).alias(LENGTHS))
    return documents.select(
        *columns, _value_count(documents, mapping).alias(VALUE_COUNT)
    )


def retrievable_fields(stored: DataFrame) -> DataFrame:
    """Select the fields returned to readers from the output of `stored_fields`.

    Fields that were not stored are read from the source with their original values. For schemaless
    documents, the source is returned as a single map column.
    """
    names = body_fields(stored)
    fields = [column(name) for name in names]
    if SOURCE in stored.columns:
        source_type = stored.schema[SOURCE].dataType
        if isinstance(source_type, StructType):
            fields += [
                col(SOURCE)[name].alias(name)
                for name in source_type.names
                if name not in names
            ]
        else:
            fields.append(SOURCE)
    return stored.select(
        *document_key(stored), *existing_columns(stored, VERSION), *fields
    )


def recorded_tokens(stored: DataFrame) -> Column:
    """Return a stored document's total token count across all analyzed fields."""
    names = stored.schema[LENGTHS].dataType.names if LENGTHS in stored.columns else []
    return sum((col(LENGTHS)[name] for name in names), lit(0).cast("bigint"))


def field_length(stored: DataFrame, field: str) -> Column:
    """Return a stored document's token count for one analyzed field."""
    aliases = {
        field_name(alias): alias for alias in stored.schema[LENGTHS].dataType.names
    }
    return col(LENGTHS)[aliases[field]]


def _typed_array(structs: list[Column], entry: str) -> Column:
    """Build an array with element type `entry`, even if `structs` is empty."""
    return array(*[struct.cast(entry) for struct in structs]).cast(f"array<{entry}>")


def _text_bytes(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def _estimate_row_bytes() -> Column:
    return SORTED_ROW_BYTES + _text_bytes(col(ID))


def _value_count(documents: DataFrame, mapping: Mapping) -> Column:
    fields = exact_fields(documents, mapping)
    counts = [
        F.size(leaf.value) if leaf.is_list else leaf.value.isNotNull().cast("int")
        for leaf in fields
    ]
    if BODY in documents.columns:
        counts.append(F.size(F.filter(_body_values(mapping), _has_value)))
    return sum(counts, lit(0))


def _has_value(entry: Column) -> Column:
    return (
        entry["v_long"].isNotNull()
        | entry["v_double"].isNotNull()
        | entry["v_string"].isNotNull()
    )


def _body_values(mapping: Mapping) -> Column:
    """Build value entries for the exact fields in the `_body` map, with one branch per type rather than per field."""
    excluded_fields = [
        name
        for name, field in mapping.fields.items()
        if field.needs_column or not field.exact
    ]
    fields_by_type = mapping.names_by_type(lambda field: field.type != "string")

    def to_value_entry(entry: Column) -> Column:
        name, text = entry["key"], entry["value"]
        result = _value_entry(name, StringType(), text)
        for mapped_type, names in fields_by_type.items():
            spark_type = (
                DoubleType() if mapped_type in ("float", "double") else LongType()
            )
            numeric_entry = _value_entry(
                name, spark_type, coerce(text, StringType(), mapped_type)
            )
            result = when(name.isin(names), numeric_entry).otherwise(result)
        return result

    entries = map_entries(map_filter(BODY, lambda name, _: ~name.isin(excluded_fields)))
    return coalesce(transform(entries, to_value_entry), array())


def _value_entry(field: Column, spark_type: DataType, value: Column) -> Column:
    if isinstance(spark_type, DateType):
        target_col, value = "v_long", unix_date(value).cast("bigint") * MILLIS_PER_DAY
    elif isinstance(spark_type, (TimestampType, TimestampNTZType)):
        target_col, value = "v_long", unix_millis(coerce(value, spark_type, "date"))
    elif isinstance(spark_type, (IntegralType, BooleanType)):
        target_col = "v_long"
    else:
        target_col = "v_double" if isinstance(spark_type, NumericType) else "v_string"
    return F.struct(
        field, *[value if name == target_col else lit(None) for name in VALUE_COLUMNS]
    ).cast(_VALUE_ENTRY)
