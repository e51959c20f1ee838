"""Snapshot inspection: integrity checks, diffs, field statistics and text recovery from postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from shardwright.errors import InvalidRequest
from shardwright.index.snapshot import Snapshot
from shardwright.names import ID, SHARD, column
from shardwright.operators.inversion import recorded_tokens


def find_corrupt_documents(snapshot: Snapshot) -> DataFrame:
    """Cross-check documents and postings, returning one row per document and `problem`.

    The problems are 'missing_document' (postings without a document row), 'duplicate_document'
    (multiple document rows) and 'token_mismatch' (recorded token count differs from the postings).
    """
    docs = snapshot.table("docs")
    recorded_counts = docs.select(ID, SHARD, recorded_tokens(docs).alias("recorded"))
    term_frequencies = snapshot.table("postings").select(ID, SHARD, "tf")
    problems_sql = """array_compact(array(
        if(document_rows = 0, 'missing_document', NULL),
        if(document_rows > 1, 'duplicate_document', NULL),
        if(fewest != indexed_tokens OR most != indexed_tokens, 'token_mismatch', NULL)))"""
    return (
        recorded_counts.unionByName(term_frequencies, allowMissingColumns=True)
        .groupBy(ID, SHARD)
        .agg(
            count("recorded").cast("int").alias("document_rows"),
            coalesce(F.sum("tf"), lit(0)).alias("indexed_tokens"),
            F.min("recorded").alias("fewest"),
            F.max("recorded").alias("most"),
        )
        .selectExpr(
            ID,
            SHARD,
            f"explode({problems_sql}) AS problem",
            "document_rows",
            "indexed_tokens",
        )
    )


def diff_snapshots(old: Snapshot, new: Snapshot, fields: Sequence[str]) -> DataFrame:
    """Return the documents 'added', 'removed' or 'changed' between two identically sharded snapshots.

    `changed_fields` lists which of `fields` differ, using null-safe equality.
    """
    if old.index.shard_count != new.index.shard_count:
        raise InvalidRequest("the snapshots to compare must have the same shard count")

    def select_fields(snapshot: Snapshot, alias: str) -> DataFrame:
        return snapshot.documents().select(
            ID, SHARD, struct(*map(column, fields)).alias(alias)
        )

    before, after = col("before"), col("after")
    changed_fields = [
        when(~before[name].eqNullSafe(after[name]), name) for name in fields
    ]
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        select_fields(old, "before")
        .join(select_fields(new, "after"), [ID, SHARD], "full")
        .filter(~before.eqNullSafe(after))
        .select(
            ID,
            SHARD,
            change_type.alias("change"),
            when(change_type == "changed", array_compact(array(*changed_fields))).alias(
                "changed_fields"
            ),
        )
    )


def recover_text(snapshot: Snapshot, field: str) -> DataFrame:
    """Reconstruct a field from its postings, returning `token_count` and `recovered_text` per document.

    Terms are joined by single spaces in position order. Analyzing this text yields the same postings,
    so an index without stored sources can still be rebuilt. Each aggregation group holds one document.
    """
    recovered = (
        snapshot.table("postings")
        .filter(col("field") == field)
        .select(
            ID,
            SHARD,
            expr("transform(positions, position -> (position, term)) AS tokens"),
        )
        .groupBy(ID, SHARD)
        .agg(sort_array(flatten(collect_list("tokens"))).alias("tokens"))
        .selectExpr(
            ID,
            SHARD,
            "bigint(size(tokens)) AS token_count",
            "array_join(tokens.term, ' ') AS recovered_text",
        )
    )
    document_keys = snapshot.table("docs").select(ID, SHARD)
    return document_keys.join(recovered, [ID, SHARD], "left").fillna(
        {"token_count": 0, "recovered_text": ""}
    )


def compute_field_statistics(
    docs: DataFrame, postings: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute coverage, vocabulary and length statistics per analyzed field and non-empty shard.

    `tf / length` sums to 1 over a document's postings in a field, so summing it across documents
    gives `doc_count` in the same pass as the other statistics.
    """
    term_stats = postings.groupBy(SHARD, "field", "term").agg(
        count("*").alias("doc_freq"),
        F.sum("tf").alias("total_tf"),
        expr("sum(tf / length) AS shares"),
    )
    field_stats = term_stats.groupBy(SHARD, "field").agg(
        expr("bigint(round(sum(shares))) AS doc_count"),
        count("*").alias("terms"),
        F.sum("doc_freq").alias("sum_doc_freq"),
        F.sum("total_tf").alias("sum_total_tf"),
        expr("try_divide(sum(total_tf), round(sum(shares))) AS avg_length"),
        expr("min_by(term, (-total_tf, term)) AS top_term"),
    )
    shard_doc_counts = docs.groupBy(SHARD).agg(count("*").alias("documents"))
    return (
        shard_doc_counts.withColumn("field", explode(lit(list(fields))))
        .join(field_stats, [SHARD, "field"], "left")
        .fillna(0, ["doc_count", "terms", "sum_doc_freq", "sum_total_tf"])
    )
