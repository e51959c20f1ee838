"""Batch index builds: one index per row of a request table, or one per month of a feed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit

from shardwright.errors import InvalidRequest
from shardwright.functions.times import is_malformed, utc_month
from shardwright.index.build import (
    build_index,
    extract_sharded_fields,
    build_request_contents,
)
from shardwright.index.repository import Repository
from shardwright.index.snapshot import Snapshot
from shardwright.index.writer import stage_contents
from shardwright.names import ID, INDEX, column
from shardwright.operators.documents import column_as_text
from shardwright.plans.request import BuildRequest, IndexSpec
from shardwright.runtime import run_in_parallel, new_work_path
from shardwright.sources.files import Folder
from shardwright.sources.literals import create_local_df
from shardwright.sources.parquet import scan_parquet

logger = logging.getLogger(__name__)

REQUEST_BATCH_SIZE = 100
OUTCOMES_SCHEMA = (
    "job_id bigint, status string, reason string, "
    "rows_read bigint, rows_rejected bigint, distinct_ids bigint"
)
MONTHLY_STATS_SCHEMA = "index_name string, rows_read bigint, malformed_rows bigint"


def run_requests(
    requests: DataFrame, sources: dict[str, Sequence[str]], repository: Repository
) -> DataFrame:
    """Build every valid request and return each request's status: 'built', or 'invalid' with a reason.

    `requests` is a config table with one row per build: a `job_id`, the options for
    `BuildRequest.from_options`, and a `source_table` that `sources` maps to paths. Each row launches
    its own Spark jobs, so rows are fetched and outcomes are written in small batches.
    """
    spark = repository.spark
    outcomes_path = new_work_path(spark, "outcomes")
    Folder(spark, outcomes_path).make()
    for batch in batched(requests.toLocalIterator(), REQUEST_BATCH_SIZE):
        builds = [
            partial(_run_request, row.asDict(), sources, repository) for row in batch
        ]
        create_local_df(
            spark, run_in_parallel(spark, builds), OUTCOMES_SCHEMA
        ).write.parquet(outcomes_path, mode="append")
    return spark.read.schema(OUTCOMES_SCHEMA).parquet(outcomes_path)


def _run_request(
    options: dict, sources: dict[str, Sequence[str]], repository: Repository
) -> tuple:
    job_id = options["job_id"]
    table = options["source_table"]
    try:
        if table not in sources:
            raise InvalidRequest(f"unknown source table {table!r}")
        snapshot = build_index(
            BuildRequest.from_options(options, sources[table]), repository
        )
    except (InvalidRequest, AnalysisException) as error:
        logger.warning("request %s is invalid: %s", job_id, error)
        return job_id, "invalid", str(error), None, None, None
    rows_read, rows_rejected = (
        snapshot.table("shards").agg(F.sum("n_rows"), F.sum("n_rejected")).collect()[0]
    )
    return (
        job_id,
        "built",
        None,
        rows_read,
        rows_rejected,
        snapshot.table("docs").select(ID).distinct().count(),
    )


@dataclass(frozen=True)
class MonthlyBuild:
    """The result of `build_monthly`.

    Attributes:
        months: One row per non-empty month: `index_name`, `rows_read` and `malformed_rows`.
        snapshots: The staged snapshots of the successful months, in chronological order.
    """

    months: DataFrame
    snapshots: list[Snapshot]


def build_monthly(
    request: BuildRequest, month_field: str, repository: Repository
) -> MonthlyBuild:
    """Build one index per UTC month of a timestamp column, named '<index name>-yyyy-MM'.

    Rows with a null timestamp go to '<index name>-undated'. All months are built in one pass to
    avoid rescanning the source for each. With `strict_times`, a malformed time fails only its own
    month: a pre-scan of just the time columns detects it, and nothing is written for that month.
    A versioned build with no date fields skips the pre-scan, as it computes shard statistics anyway.
    """
    df = scan_parquet(repository.spark, request.paths, request.schema)
    month = coalesce(
        utc_month(column(request.source_columns[month_field])), lit("undated")
    )
    df = df.withColumn(INDEX, concat(lit(f"{request.index.name}-"), month))
    if request.has_versions and not request.date_fields:
        return _build_all_months(df, request, repository)
    has_malformed_time = lit(False)
    for field, source in request.field_map.items():
        if field in request.date_fields:
            has_malformed_time |= is_malformed(
                column_as_text(df, request.source_columns[source])
            )
    stats_df = df.groupBy(col(INDEX).alias("index_name")).agg(
        F.count("*").alias("rows_read"),
        count_if(has_malformed_time).alias("malformed_rows"),
    )
    monthly_stats = sorted(stats_df.collect())

    indices = []
    for name, _, malformed_rows in monthly_stats:
        if request.strict_times and malformed_rows:
            logger.warning(
                "%s fails: %d rows have a malformed time", name, malformed_rows
            )
        else:
            indices.append(_monthly_index_spec(request.index, name))
    snapshots = []
    if indices:
        valid_df = df.filter(col(INDEX).isin([index.name for index in indices]))
        with build_request_contents(
            extract_sharded_fields(valid_df, request), request, len(indices)
        ) as contents:
            snapshots = stage_contents(contents, repository, indices, request.schema)
    return MonthlyBuild(
        create_local_df(repository.spark, monthly_stats, stats_df.schema), snapshots
    )


def _build_all_months(
    df: DataFrame, request: BuildRequest, repository: Repository
) -> MonthlyBuild:
    """Build all months when none can fail validation, deriving the month list from the build's input counts."""
    with build_request_contents(
        extract_sharded_fields(df, request), request, indices=None
    ) as contents:
        monthly_stats = sorted(
            (name, count, 0)
            for name, count in contents.intake.groupBy(INDEX).sum("n_rows").collect()
        )
        indices = [
            _monthly_index_spec(request.index, name) for name, *_ in monthly_stats
        ]
        snapshots = (
            stage_contents(contents, repository, indices, request.schema)
            if indices
            else []
        )
    return MonthlyBuild(
        create_local_df(repository.spark, monthly_stats, MONTHLY_STATS_SCHEMA),
        snapshots,
    )


def _monthly_index_spec(index: IndexSpec, name: str) -> IndexSpec:
    return replace(
        index,
        name=name,
        snapshot_name=index.snapshot_name + name.removeprefix(index.name),
    )
