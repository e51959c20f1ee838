"""Tests for audits of catalogs and file listings."""

from datetime import UTC, date, datetime

import pytest

from shardwright.catalog import audits, moves, retention
from shardwright.catalog.model import Catalogs
from tests.catalogs import (
    MALFORMED_BODY,
    CATALOG_FILES_SCHEMA,
    FILES_SCHEMA,
    REPOSITORIES_SCHEMA,
    body,
)
from tests.comparison import rows


@pytest.fixture
def catalogs(table):
    """Provide a factory that loads each JSON body as a repository's current catalog, with IDs starting at 1."""

    def make_catalogs(*bodies):
        files = [
            (repo_id, 0, catalog_json) for repo_id, catalog_json in enumerate(bodies, 1)
        ]
        return Catalogs.from_json(
            table(files, REPOSITORIES_SCHEMA), table(files, CATALOG_FILES_SCHEMA)
        )

    return make_catalogs


@pytest.fixture
def listing(table):
    """Provide a factory that builds a listing of 10-byte files in repository 1."""
    return lambda paths: table(
        [(1, path, 10, datetime(2024, 1, 1, tzinfo=UTC)) for path in paths.split()],
        FILES_SCHEMA,
    )


def test_index_changes_skip_malformed_and_uncommitted_generations(table):
    bodies = [
        body("a 1 u", "b 2", "same 3"),
        MALFORMED_BODY,
        body("same 3 v", "a 4", "c 5"),
        body(),
    ]
    files_df = table(
        [(repo, *version) for repo in (1, 2) for version in enumerate(bodies)],
        CATALOG_FILES_SCHEMA,
    )
    assert rows(
        audits.get_index_changes(
            table([(1, 2), (2, None)], REPOSITORIES_SCHEMA), files_df
        )
    ) == [
        (1, 0, "a", None, "added", None, "1"),
        (1, 0, "b", None, "added", None, "2"),
        (1, 0, "same", None, "added", None, "3"),
        (1, 2, "a", 0, "replaced", "1", "4"),
        (1, 2, "b", 0, "removed", "2", None),
        (1, 2, "c", 0, "added", None, "5"),
    ]


def test_finds_dangling_snapshots(catalogs):
    current = catalogs(
        body("a 1 fine twice twice", listed="fine twice loose twice"), body("a 1 loose")
    )
    actual = rows(
        audits.find_dangling_snapshots(current),
        "repo_id",
        "snapshot_uuid",
        "times_listed",
        "index_count",
    )
    assert actual == [(1, "loose", 1, 0), (1, "twice", 2, 1)]


def test_index_grouping_is_transitive_within_each_repository(catalogs):
    current = catalogs(
        body("d 1 u", "c 2 u v v", "Z 3 v w", "b 4 w", "bare 5"), body("a 1 u")
    )
    assert rows(audits.group_indices_by_shared_snapshots(current)) == [
        (1, "Z", "Z", 4, 3),
        (1, "b", "Z", 4, 3),
        (1, "bare", "bare", 1, 0),
        (1, "c", "Z", 4, 3),
        (1, "d", "Z", 4, 3),
        (2, "a", "a", 1, 1),
    ]


def test_growth_forecast_extrapolates_linearly(table):
    sizes = [(1, 1, 60), (1, 1, 40), (1, 3, 20), (1, 4, 10), (2, 9, 5)]
    files_df = table(
        [
            (repo, "", size, datetime(2024, 1, day, tzinfo=UTC))
            for repo, day, size in sizes
        ],
        FILES_SCHEMA,
    )
    assert rows(retention.forecast_growth(files_df, days_ahead=30)) == [
        (1, 3, date(2024, 1, 4), 130, pytest.approx(10), pytest.approx(430)),
        (2, 1, date(2024, 1, 9), 5, None, None),
    ]


def test_move_plan_includes_all_files_of_staged_entry_unless_name_conflicts(
    table, tmp_path
):
    published = ["indices/old/0/__0", "snap-1.dat"]
    staged = [
        "B/indices/new/0/__0",
        "B/indices/new/1/__0",
        "B/index-0",
        "a/indices/new/2/__0",
        "a/indices/old/1/__0",
    ]
    staged += ["a/snap-1.dat", "a/snap-2.dat"]
    paths = [
        (1, path) for path in published + [f"to_resolve/{path}" for path in staged]
    ] + [(2, "snap-2.dat")]
    plan = moves.plan_moves(
        table([(*file, 10, None) for file in paths], FILES_SCHEMA), str(tmp_path)
    )
    assert rows(plan.entries, "folder", "entry", "state", "file_count") == [
        ("B", "indices/new", "move", 2),
        ("a", "indices/new", "taken", 1),
        ("a", "indices/old", "exists", 1),
        ("a", "snap-1.dat", "exists", 1),
        ("a", "snap-2.dat", "move", 1),
    ]
    assert rows(plan.moves) == [
        (1, f"to_resolve/{path}", path[2:]) for path in (*staged[:2], staged[-1])
    ]
    assert rows(plan.unsafe_folders) == [(1, "a", 3, 30)]
