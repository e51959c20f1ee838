"""Build and publish search-index snapshots, verify, optimize or export published ones, and audit a repository."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shardwright.errors import IncompleteSnapshot, InvalidRequest, ShardwrightError
from shardwright.functions.times import DEFAULT_ZONE
from shardwright.index.build import build_index
from shardwright.index.repository import Repository
from shardwright.index.snapshot import Snapshot
from shardwright.maintenance.audit import audit_repository
from shardwright.maintenance.inspection import find_corrupt_documents
from shardwright.maintenance.rewrites import optimize
from shardwright.plans.request import BuildRequest
from shardwright.runtime import session_builder

EXIT_FAILED = 1
EXIT_INVALID = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result as a line of JSON, and return the exit status."""
    options = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = session_builder(f"shardwright {options.command}").getOrCreate()
    try:
        result = options.run(
            options, Repository(spark, options.repository, options.staging)
        )
    except ShardwrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_INVALID if isinstance(error, InvalidRequest) else EXIT_FAILED
    print(json.dumps(result))
    return 0


def _build(options: argparse.Namespace, repository: Repository) -> dict:
    return _describe_snapshot(
        build_index(BuildRequest.from_options(vars(options), options.paths), repository)
    )


def _publish(_: argparse.Namespace, repository: Repository) -> dict:
    return {"published_generation": repository.publish()}


def _verify(options: argparse.Namespace, repository: Repository) -> dict:
    snapshot = repository.restore(options.index_name, options.generation)
    problem_counts = dict(
        find_corrupt_documents(snapshot).groupBy("problem").count().collect()
    )
    if problem_counts:
        raise IncompleteSnapshot(
            f"index {options.index_name!r} is damaged: {problem_counts}"
        )
    return _describe_snapshot(snapshot)


def _optimize(options: argparse.Namespace, repository: Repository) -> dict:
    return _describe_snapshot(
        optimize(repository.restore(options.index_name, options.generation), repository)
    )


def _export(options: argparse.Namespace, repository: Repository) -> dict:
    snapshot = repository.restore(options.index_name, options.generation)
    snapshot.export(options.output)
    return _describe_snapshot(snapshot)


def _audit(options: argparse.Namespace, repository: Repository) -> dict:
    audit = audit_repository(repository.spark, repository.root)
    if options.output:
        audit.builds.write.parquet(f"{options.output}/builds")
        audit.changes.write.parquet(f"{options.output}/changes")
    totals = audit.builds.groupBy("state").agg(
        expr(
            "struct(count(*) AS folders, count_if(restorable) AS restorable, sum(total_bytes) AS total_bytes)"
        )
    )
    return {state: metrics.asDict() for state, metrics in sorted(totals.collect())}


def _describe_snapshot(snapshot: Snapshot) -> dict:
    metric_cols = {"rows_read": "n_rows", "documents": "n_docs"}
    metric_cols |= {name: f"n_{name}" for name in ("rejected", "replaced", "deleted")}
    totals = snapshot.table("shards").agg(
        *[F.sum(column).alias(name) for name, column in metric_cols.items()]
    )
    return {
        "index_name": snapshot.index.name,
        "index_id": snapshot.manifest.index_id,
        "snapshot_uuid": snapshot.manifest.snapshot_uuid,
        **totals.collect()[0].asDict(),
    }


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except (OSError, UnicodeDecodeError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _create_parser() -> argparse.ArgumentParser:
    location_parser = argparse.ArgumentParser(add_help=False)
    location_parser.add_argument(
        "--repository", required=True, help="root folder of the snapshot repository"
    )
    location_parser.add_argument(
        "--staging", help="folder of staged manifests (default: REPOSITORY/staging)"
    )
    index_parser = argparse.ArgumentParser(add_help=False, parents=[location_parser])
    index_parser.add_argument("--index-name", required=True)
    index_parser.add_argument(
        "--generation", type=int, help="catalog generation (default: the latest)"
    )

    parser = argparse.ArgumentParser(prog="shardwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, parent: argparse.ArgumentParser, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    _add_build_options(
        add_command("build", _build, location_parser, "build an index and stage it")
    )
    add_command("publish", _publish, location_parser, "publish all staged builds")
    add_command("verify", _verify, index_parser, "check a published index")
    add_command(
        "optimize",
        _optimize,
        index_parser,
        "stage a copy of an index with its files merged",
    )
    export_parser = add_command(
        "export", _export, index_parser, "write an index's documents as bulk requests"
    )
    export_parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    audit_parser = add_command(
        "audit",
        _audit,
        location_parser,
        "report which builds are current, superseded, pending or unused",
    )
    audit_parser.add_argument(
        "--output",
        help="a new folder for the tables of builds and of changes per generation",
    )
    return parser


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument("paths", nargs="+", help="Parquet files or folders, the oldest first")
    add_argument("--index-name", required=True)
    add_argument("--document-type", required=True)
    add_argument("--snapshot-name", required=True)
    add_argument("--shard-count", required=True, type=int)
    add_argument(
        "--table-schema",
        required=True,
        metavar="COLUMN=TYPE,...",
        help="columns to read",
    )
    add_argument(
        "--field-map",
        required=True,
        metavar="FIELD=COLUMN,...",
        help="fields to extract",
    )
    add_argument(
        "--mapping",
        required=True,
        dest="mapping_json",
        type=_read_text_file,
        metavar="FILE",
    )
    add_argument(
        "--settings",
        required=True,
        dest="settings_json",
        type=_read_text_file,
        metavar="FILE",
    )
    add_argument(
        "--id-field",
        help="column and field that hold the id; nulls become a hash of the row",
    )
    add_argument(
        "--hashed-columns",
        metavar="COLUMN,...",
        help="what that hash covers (default: all)",
    )
    add_argument(
        "--version-field",
        help="column whose greatest value marks an id's newest version",
    )
    add_argument("--unique-ids", action="store_true", help="promise that no id repeats")
    add_argument(
        "--partition-field",
        help="column whose equal values share a shard (default: even)",
    )
    add_argument(
        "--date-fields",
        metavar="FIELD,...",
        help="fields that hold yyyy-M-d H:m:s local times",
    )
    add_argument("--time-zone", help=f"zone of those times (default: {DEFAULT_ZONE})")
    add_argument(
        "--strict-times", action="store_true", help="fail the build on a malformed time"
    )
    add_argument(
        "--shards-per-step",
        type=int,
        metavar="N",
        help="save progress every N shards, for a restart to reuse",
    )
    add_argument(
        "--merge-files",
        action="store_true",
        help="merge each shard's files into one sorted run",
    )
