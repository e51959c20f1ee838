"""Retention and capacity planning: expire old indices from catalogs and forecast storage growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    regexp_extract,
    regr_slope,
    unix_date,
)

from shardwright.catalog.listings import index_folders
from shardwright.catalog.model import Catalogs
from shardwright.catalog.store import SNAPSHOT_KEY, CatalogStore
from shardwright.functions.times import utc_day
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import top_k
from shardwright.runtime import materialize

# Matches dated index names of the form <series>-yyyy.MM.dd.
DATED_INDEX_PATTERN = r"(?s)^(.*)-[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"


def find_expired_indices(indices: DataFrame, keep: int) -> DataFrame:
    """Return all dated indices except the latest `keep` per repository and series."""
    dated_indices = indices.filter(col("index_name").rlike(DATED_INDEX_PATTERN)).select(
        "repo_id",
        "index_name",
        regexp_extract("index_name", DATED_INDEX_PATTERN, 1).alias("series"),
        "index_id",
        (col("generation") + 1).alias("new_generation"),
    )
    retained_indices = top_k(
        dated_indices, ["repo_id", "series"], [desc("index_name")], keep, "age"
    )
    return dated_indices.join(retained_indices, ["repo_id", "index_name"], "left_anti")


def expire_indices(store: CatalogStore, keep: int) -> DataFrame:
    """Remove expired indices by publishing a new generation for each affected repository.

    The new snapshot list contains only snapshots referenced by a retained index. Older generations
    stay readable and no data is deleted, so expiration is reversible. Returns the expired indices.
    """
    current = store.current()
    expired_indices = materialize(find_expired_indices(current.indices, keep))
    affected_repos = Lookup(
        expired_indices.select("repo_id", "new_generation").distinct()
    )
    if not affected_repos.row_count:
        return expired_indices

    def assign_next_generation(entries: DataFrame, salt_by: str) -> DataFrame:
        joined = affected_repos.join(entries.drop("generation"), ["repo_id"], salt_by)
        return joined.withColumnRenamed("new_generation", "generation")

    retained_indices = current.indices.join(
        expired_indices, ["repo_id", "index_name"], "left_anti"
    )
    referenced_snapshots = retained_indices.select(
        "repo_id", explode("snapshots.uuid").alias("snapshot_uuid")
    ).distinct()
    listed_snapshots = assign_next_generation(current.snapshots, "snapshot_uuid")
    snapshots, dropped_snapshots = (
        listed_snapshots.join(referenced_snapshots, SNAPSHOT_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    pointers = affected_repos.table.selectExpr(
        "repo_id", "new_generation AS generation", "true AS readable"
    )
    store.put(
        Catalogs(
            pointers, assign_next_generation(retained_indices, "index_name"), snapshots
        ),
        dropped_snapshots,
    )
    return expired_indices


def with_index_sizes(indices: DataFrame, files: DataFrame) -> DataFrame:
    """Add `total_bytes`, the size of each index's folder according to the file listing."""
    folder_sizes = index_folders(files).select("repo_id", "index_id", "total_bytes")
    joined = indices.join(folder_sizes, ["repo_id", "index_id"], "left").fillna(
        {"total_bytes": 0}
    )
    return joined.select(*indices.columns, "total_bytes")


def forecast_growth(files: DataFrame, days_ahead: int) -> DataFrame:
    """Forecast each repository's size using linear regression over the UTC days on which it grew.

    File sizes are aggregated by day first, so each window partition has one row per calendar day.
    """
    daily_growth = files.groupBy(
        "repo_id", utc_day(col("modified_at")).alias("day")
    ).agg(F.sum("size_bytes").alias("added"))
    cumulative_sizes = daily_growth.select(
        "*",
        unix_date("day").alias("x"),
        F.sum("added").over(Window.partitionBy("repo_id").orderBy("day")).alias("y"),
    )
    slope = regr_slope("y", "x")
    return cumulative_sizes.groupBy("repo_id").agg(
        count("*").cast("int").alias("days"),
        F.max("day").alias("last_day"),
        F.sum("added").alias("total_bytes"),
        slope.alias("bytes_per_day"),
        (avg("y") + slope * (F.max("x") + days_ahead - avg("x"))).alias(
            "forecast_bytes"
        ),
    )
