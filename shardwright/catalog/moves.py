"""Plan moves of staged data files into their repositories from a file listing (see `listings`).

The unit of a move is an entry: a folder directly under `indices/`, or a top-level `.dat` file. An
entry with a name conflict is not moved, so clearing its staging folder would lose that data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, regexp_replace

from shardwright.catalog.listings import STAGING_PREFIX
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import with_group_totals
from shardwright.runtime import run_in_parallel, materialize
from shardwright.sources.parquet import write_table

logger = logging.getLogger(__name__)

STAGING_FOLDER_PATTERN = f"^{STAGING_PREFIX}([^/]+)/"
ENTRY_PATTERN = r"^(?:indices/[^/]*|[^/]*\.dat\z)"
ENTRY_KEY = ["repo_id", "folder", "entry"]


@dataclass(frozen=True)
class MovePlan:
    """The result of `plan_moves`.

    Attributes:
        entries: One row per staged entry, with its size and `state`: 'exists' if it is already in the
            repository, 'taken' if it is in an earlier staging folder, and 'move' otherwise.
        moves: The `source_path` and `target_path` of every file to move.
        unsafe_folders: Staging folders that must not be cleared, with conflict counts and bytes at risk.
    """

    entries: DataFrame
    moves: DataFrame
    unsafe_folders: DataFrame


def plan_moves(files: DataFrame, output_path: str) -> MovePlan:
    """Write the planned moves and unsafe folders under `output_path` without modifying any listed file."""
    # Published files get the folder '', which sorts before every staging folder.
    entry_files = (
        files.withColumn(
            "folder", regexp_extract("file_path", STAGING_FOLDER_PATTERN, 1)
        )
        .withColumn(
            "target_path", regexp_replace("file_path", STAGING_FOLDER_PATTERN, "")
        )
        .withColumn("entry", regexp_extract("target_path", ENTRY_PATTERN, 0))
        .filter("entry != ''")
    )
    aggregations = count("*").alias("file_count"), F.sum("size_bytes").alias(
        "total_bytes"
    )
    entry_sizes = materialize(entry_files.groupBy(ENTRY_KEY).agg(*aggregations))
    state_expr = "CASE owner WHEN '' THEN 'exists' WHEN folder THEN 'move' ELSE 'taken' END AS state"
    entries = Lookup(
        with_group_totals(
            entry_sizes, ["repo_id", "entry"], "folder", F.min, owner="folder"
        )
        .filter("folder != ''")
        .selectExpr(*ENTRY_KEY, state_expr, "file_count", "total_bytes")
    )
    moves = entries.join(
        entry_files.filter(col("file_path").startswith(STAGING_PREFIX)),
        ENTRY_KEY,
        salt_by="file_path",
    )
    moves = moves.filter("state = 'move'").selectExpr(
        "repo_id", "file_path AS source_path", "target_path"
    )
    unsafe_folders = (
        entries.table.filter("state != 'move'")
        .groupBy("repo_id", "folder")
        .agg(count("*").alias("clashes"), F.sum("total_bytes").alias("bytes_at_risk"))
    )
    moves, unsafe_folders = run_in_parallel(
        files.sparkSession,
        [
            lambda: write_table(moves, f"{output_path}/moves"),
            lambda: write_table(unsafe_folders, f"{output_path}/unsafe_folders"),
        ],
    )
    if unsafe_count := unsafe_folders.count():
        logger.warning(
            "%d staging folders are unsafe to clear; see %s/unsafe_folders",
            unsafe_count,
            output_path,
        )
    return MovePlan(entries.table, moves, unsafe_folders)
