"""Read-only audit of a repository written by this library, given only its root path."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from shardwright.index.ledger import COUNTED_TABLES, union_tables
from shardwright.index.repository import Repository
from shardwright.names import INDEX, SHARD
from shardwright.runtime import materialize
from shardwright.sources.files import Folder
from shardwright.sources.literals import create_local_df

logger = logging.getLogger(__name__)

# Captures the build folder (group 1) and table name (group 2) from a file URI.
BUILD_PATH_PATTERN = r".*/(builds/[^/]+)/([^/]+)"
MANIFEST_SCHEMA = """indices map<string, struct<id: string>>,
              build struct<parts: array<struct<folder: string, shards: array<int>>>>"""
BUILDS_SCHEMA = """folder string, state string, index_id string, index_name string, last_generation bigint,
            documents bigint, restorable boolean, file_count bigint, total_bytes bigint"""


@dataclass(frozen=True)
class Audit:
    """The result of `audit_repository`.

    Attributes:
        builds: One row per build folder. `state` is 'current' if the latest generation references it,
            'superseded' if only an earlier one does, 'pending' if it has an unpublished manifest, and
            otherwise 'orphan' (unreachable by readers). A build is `restorable` if it has a manifest
            and all its shards still match their recorded row counts. A folder shared by several
            snapshots is reported under the latest one.
        changes: The indices 'added', 'removed' or 'replaced' in each generation.
    """

    builds: DataFrame
    changes: DataFrame


def audit_repository(spark: SparkSession, root: str) -> Audit:
    """Reconcile a repository's files with its manifests and all catalog generations."""
    root_folder = Folder(spark, root)
    catalog = Repository(spark, root).catalog()
    ((latest_generation,),) = catalog.current().pointers.select("generation").collect()
    catalog_entries = catalog.history("indices").select(
        "generation", "index_name", "index_id"
    )
    changes = _diff_generations(catalog_entries, latest_generation)
    if not root_folder.exists("builds"):
        return Audit(create_local_df(spark, [], BUILDS_SCHEMA), changes)

    published_indices = catalog_entries.groupBy("index_id").agg(
        F.max("generation").alias("last_generation")
    )
    index_identity = struct("last_generation", "index_id", "index_name")
    expected_shards = (
        _read_manifest_shards(spark, root_folder)
        .join(published_indices, "index_id", "left")
        .groupBy("folder", "index_name", SHARD)
        .agg(F.max(index_identity).alias("identity"))
    )
    written_shards = _scan_written_shards(spark, root_folder.path("builds"))
    # A build's tables include the index name only if several indices were built together.
    join_condition = expr(
        f"folder = build AND {SHARD} = shard AND index_name = coalesce({INDEX}, index_name)"
    )
    build_checks = (
        expected_shards.join(written_shards, join_condition, "left")
        .groupBy("folder")
        .agg(
            F.max("identity").alias("identity"),
            expr("coalesce(sum(documents), 0) AS documents"),
            expr("bool_and(coalesce(complete, false)) AS restorable"),
        )
    )
    generation = col("identity.last_generation")
    state = (
        when(isnull("identity"), "orphan")
        .when(generation.isNull(), "pending")
        .when(generation == lit(latest_generation), "current")
        .otherwise("superseded")
    )
    build_sizes = _compute_build_sizes(spark, root_folder.path("builds"))
    report = build_sizes.join(build_checks, "folder", "full").select(
        "*", "identity.*", state.alias("state")
    )
    report = report.fillna({"restorable": False, "file_count": 0, "total_bytes": 0})
    builds = materialize(report.select(StructType.fromDDL(BUILDS_SCHEMA).names))
    if orphan_count := builds.filter("state = 'orphan'").count():
        logger.warning("%d build folders in %s are unused", orphan_count, root)
    return Audit(builds, changes)


def _diff_generations(
    catalog_entries: DataFrame, latest_generation: int | None
) -> DataFrame:
    previous = catalog_entries.selectExpr(
        "generation + 1 AS generation", "index_name", "index_id AS old_index_id"
    )
    return (
        catalog_entries.withColumnRenamed("index_id", "new_index_id")
        .join(
            previous.filter(col("generation") <= lit(latest_generation)),
            ["generation", "index_name"],
            "full",
        )
        .filter("old_index_id IS DISTINCT FROM new_index_id")
        .selectExpr(
            "generation",
            "index_name",
            "nullif(generation - 1, -1) AS previous_generation",
            """CASE WHEN old_index_id IS NULL THEN 'added' WHEN new_index_id IS NULL THEN 'removed'
                    ELSE 'replaced' END AS change""",
            "old_index_id",
            "new_index_id",
        )
    )


def _compute_build_sizes(spark: SparkSession, builds_path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(builds_path, recursiveFileLookup=True)
    by_folder = files.groupBy(
        regexp_extract("path", BUILD_PATH_PATTERN, 1).alias("folder")
    )
    return by_folder.agg(
        count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    ).filter("folder != ''")


def _read_manifest_shards(spark: SparkSession, root_folder: Folder) -> DataFrame:
    """Return one row per manifest and shard, with the build folder that stores the shard."""
    has_manifests = root_folder.exists("indices")
    manifests = (
        spark.read.schema(MANIFEST_SCHEMA).json(root_folder.path("indices"))
        if has_manifests
        else create_local_df(spark, [], MANIFEST_SCHEMA)
    )
    return (
        manifests.select(explode("indices"), "build")
        .selectExpr("key AS index_name", "value.id AS index_id", "inline(build.parts)")
        .withColumn(SHARD, explode("shards"))
    )


def _scan_written_shards(spark: SparkSession, builds_path: str) -> DataFrame:
    """Count documents per build and shard, and check each table against its recorded row count.

    All builds are counted in one scan of Parquet footers. Unreadable files are treated as missing.
    """

    def read_builds(schema: str) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .option("ignoreCorruptFiles", True)
            .parquet(builds_path, recursiveFileLookup=True)
        )
        return df.withColumn("path", col("_metadata.file_path"))

    def extract_from_path(pattern: str, group: int = 1) -> Column:
        return nullif(regexp_extract("path", pattern, group), lit(""))

    table_name = extract_from_path(BUILD_PATH_PATTERN, 2)
    count_columns = [f"n_{name}" for name in COUNTED_TABLES]
    recorded_counts = read_builds(
        f"{INDEX} string, {SHARD} int, complete boolean, {' bigint, '.join(count_columns)} bigint"
    )
    # Decode twice: the index name is escaped once in the partition folder name and again in the URI.
    index_name = extract_from_path(rf"/{INDEX}=([^/]*)/[^/]*/[^/]*\z")
    for _ in range(2):
        index_name = url_decode(replace(index_name, lit("+"), lit("%2B")))
    actual_counts = (
        read_builds(f"{SHARD} int")
        .groupBy("path")
        .count()
        .select(
            "path",
            index_name.alias(INDEX),
            extract_from_path(rf"/{SHARD}=([0-9]+)/[^/]*\z").cast("int").alias(SHARD),
            when(table_name == "docs", col("count")).alias("documents"),
            *[
                when(table_name == name, -col("count")).alias(f"n_{name}")
                for name in COUNTED_TABLES
            ],
        )
    )
    counts_match = " AND ".join(f"sum({name}) = 0" for name in count_columns)
    return (
        union_tables(recorded_counts.filter(table_name == "shards"), actual_counts)
        .groupBy(
            extract_from_path(BUILD_PATH_PATTERN).alias("build"),
            INDEX,
            col(SHARD).alias("shard"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            expr(f"bool_and(complete) AND {counts_match} AS complete"),
        )
    )
