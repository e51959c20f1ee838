"""Run a built-in job on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from shardwright.jobs import (
    analysis,
    builds,
    catalogs,
    documents,
    fields,
    maintenance,
    search,
    sizing,
    streams,
)
from shardwright.runtime import session_builder

JOB_MODULES = (
    documents,
    analysis,
    builds,
    fields,
    maintenance,
    catalogs,
    search,
    sizing,
    streams,
)


def list_jobs() -> list[Callable]:
    """Return the public functions defined in the job modules."""
    return [
        function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shardwright.jobs", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in list_jobs():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument("data_dir", help="folder of the Parquet tables")
        job_parser.add_argument(
            "--output",
            help="new folder for the whole result (default: show its first rows)",
        )
        job_parser.set_defaults(job=job)

    args = parser.parse_args(argv)
    result_df = args.job(
        session_builder(args.job.__name__).getOrCreate(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
