"""The shard table, which reconciles a snapshot's input and output row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shardwright.errors import IncompleteSnapshot
from shardwright.index.snapshot import Snapshot, union_snapshot_tables
from shardwright.names import ROWS, VALUE_COUNT, shard_key_columns
from shardwright.operators.inversion import recorded_tokens
from shardwright.operators.validation import is_accepted

COUNTED_TABLES = ("docs", "postings", "terms", "values")
WRITTEN_COUNT_COLUMNS = ("n_postings", "n_tokens", "n_terms", "n_values")
MAX_SHARDS_IN_ERROR = 5


def intake(documents: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Return each document's contribution to its shard's input, rejected and accepted counts, plus `extra_metrics`."""
    n_rows = col(ROWS) if ROWS in documents.columns else lit(1)
    accepted = is_accepted(documents)
    n_rejected = when(~accepted, n_rows)
    return _select_shard_metrics(
        documents,
        n_rows=n_rows,
        n_docs=when(accepted, 1),
        n_rejected=n_rejected,
        **extra_metrics,
    )


def prior_dropped_counts(shards: DataFrame) -> DataFrame:
    """Return the input counts for the rows that a shard table records as rejected, replaced or deleted."""
    dropped_counts = {"n_rejected": col("n_rejected"), "n_deleted": col("n_deleted")}
    return _select_shard_metrics(
        shards, n_rows=expr("n_rows - n_docs"), **dropped_counts
    )


def counts_after_removal(
    shards: DataFrame, retained_df: DataFrame, deleted: bool
) -> DataFrame:
    """Return the input counts for a snapshot that keeps only the documents in `retained_df`.

    Removed documents count as deleted if `deleted` is true, and as replaced otherwise.
    """
    delete_flag = int(deleted)
    prior_counts = {"n_rows": col("n_rows"), "n_rejected": col("n_rejected")}
    return union_tables(
        _select_shard_metrics(
            shards,
            **prior_counts,
            n_deleted=col("n_deleted") + delete_flag * col("n_docs"),
        ),
        _select_shard_metrics(retained_df, n_docs=lit(1), n_deleted=lit(-delete_flag)),
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, allowing missing columns."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def build_shard_manifest(
    shards: DataFrame, expected_counts: DataFrame, written_tables: dict[str, DataFrame]
) -> DataFrame:
    """Reconcile a build's `intake` counts with the tables read back from its output.

    `shards` lists every expected shard, so that empty shards get zero counts. A shard is
    `complete` if it is in that list, contains all its documents, and its token and value
    counts match those recorded on the documents.
    """
    docs, one = written_tables["docs"], lit(1)
    metric_dfs = [
        _select_shard_metrics(
            shards,
            listed=one,
            **dict.fromkeys(("n_deleted", *WRITTEN_COUNT_COLUMNS), lit(0)),
        ),
        expected_counts,
        _select_shard_metrics(
            docs,
            docs_found=one,
            tokens_recorded=recorded_tokens(docs),
            values_recorded=col(VALUE_COUNT),
        ),
    ]
    if "terms" in written_tables:
        frequencies = {"n_postings": col("doc_freq"), "n_tokens": col("total_tf")}
        metric_dfs.append(
            _select_shard_metrics(written_tables["terms"], n_terms=one, **frequencies)
        )
    if "values" in written_tables:
        metric_dfs.append(_select_shard_metrics(written_tables["values"], n_values=one))
    return _sum_shard_metrics(metric_dfs).selectExpr(
        *shard_key_columns(shards),
        "n_rows",
        "n_docs",
        "n_rejected",
        "n_rows - n_docs - n_rejected - n_deleted AS n_replaced",
        "n_deleted",
        *WRITTEN_COUNT_COLUMNS,
        "listed = 1 AND docs_found = n_docs AND tokens_recorded = n_tokens AND values_recorded = n_values AS complete",
    )


def require_complete(shards: DataFrame) -> None:
    """Raise `IncompleteSnapshot` unless every row of `shards` is `complete`."""
    incomplete_shards = (
        shards.filter("NOT complete")
        .select(shard_key_columns(shards))
        .take(MAX_SHARDS_IN_ERROR)
    )
    if incomplete_shards:
        shard_names = ", ".join(
            sorted("/".join(map(str, shard)) for shard in incomplete_shards)
        )
        raise IncompleteSnapshot(
            f"shards are missing, unexpected or miscounted, such as {shard_names}"
        )


def verify_row_counts(snapshots: Sequence[Snapshot]) -> None:
    """Verify that each table's per-shard row counts still match the shard table.

    Counting rows reads only Parquet footers, so this is cheap enough to run on every restore.
    """
    tables = [
        table
        for table in COUNTED_TABLES
        if any(snapshot.has(table) for snapshot in snapshots)
    ]
    expected_counts = {f"{table}_missing": col(f"n_{table}") for table in tables}
    metric_dfs = [
        _select_shard_metrics(
            union_snapshot_tables(snapshots, "shards"), **expected_counts
        )
    ]
    for table in tables:
        actual_df = union_snapshot_tables(snapshots, table, columns=())
        metric_dfs.append(
            _select_shard_metrics(actual_df, **{f"{table}_missing": lit(-1)})
        )
    counts_match = " AND ".join(f"{name} = 0" for name in expected_counts)
    require_complete(
        _sum_shard_metrics(metric_dfs).withColumn("complete", expr(counts_match))
    )


def _select_shard_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    return df.select(
        *shard_key_columns(df), *[value.alias(name) for name, value in metrics.items()]
    )


def _sum_shard_metrics(metric_dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum all metrics per shard in a single aggregation, defaulting missing metrics to 0."""
    df = union_tables(*metric_dfs)
    keys = shard_key_columns(df)
    metric_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(keys).agg(
        *[expr(f"coalesce(sum({n}), 0) AS {n}") for n in metric_columns]
    )
