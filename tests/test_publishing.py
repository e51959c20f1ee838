"""Tests for manifest parsing, catalog publishing and retention."""

import pytest

from shardwright import CommitConflict
from shardwright.catalog import publishing, retention
from shardwright.catalog.model import Catalogs, scan_manifests
from shardwright.catalog.store import CatalogStore
from tests.catalogs import (
    MALFORMED_BODY,
    CATALOG_FILES_SCHEMA,
    MANIFESTS_SCHEMA,
    REPOSITORIES_SCHEMA,
    body,
)
from tests.comparison import rows


@pytest.fixture
def store_of(spark, table, tmp_path):
    def make_store(repositories, catalog_files):
        store = CatalogStore(spark, str(tmp_path))
        store.put(
            Catalogs.from_json(
                table(repositories, REPOSITORIES_SCHEMA),
                table(catalog_files, CATALOG_FILES_SCHEMA),
            )
        )
        return store

    return make_store


def test_scan_manifests_accepts_only_valid_json_objects_matching_schema(table):
    # These manifest bodies are intentionally invalid.
    invalid_bodies = [
        None,
        "",
        "null",
        MALFORMED_BODY,
        body() + " trailing",
        f"{body()}, {body()}",
        f"[{body()}]",
        body().replace('"', "'"),
        '{"snapshots": []}',
        '{"snapshots": {}, "indices": {}}',
        '{"snapshots": [], "indices": []}',
        '{"snapshots": "", "indices": {}}',
        '{"Snapshots": [], "Indices": {}}',
    ]
    valid_bodies = [
        '\n{"indices": {}, "extra": [1],\n "snapshots": [null]}\n',
        '{"snapshots": [], "indices": {"a": null, "b": {"id": "old"}, "b": {"id": "new", "snapshots": []}}}',
        body("é ID first second"),
    ]
    manifests = table(
        [
            (manifest_id, 1, "", text)
            for manifest_id, text in enumerate(valid_bodies + invalid_bodies)
        ],
        MANIFESTS_SCHEMA,
    )
    scanned = rows(
        scan_manifests(manifests),
        "manifest_id",
        "status",
        "index_name",
        "index_id",
        "snapshot_uuid",
    )
    assert scanned == [
        (0, "empty", None, None, None),
        (1, "ok", "a", None, None),
        (1, "ok", "b", "new", None),
        (2, "ok", "é", "ID", "first"),
        *[
            (manifest_id, "unusable", None, None, None)
            for manifest_id, _ in enumerate(invalid_bodies, len(valid_bodies))
        ],
    ]


@pytest.mark.usefixtures("either_join")
def test_staged_entries_precede_and_override_existing_entries(table, store_of):
    store = store_of(
        [(1, 4)],
        [(1, 4, body("a old u0", "kept k u1")), (1, 5, body("unfinished x u9"))],
    )
    manifests = [
        (1, 1, "B", body("a first u2")),
        (2, 1, "B", body("a second u3 u0")),
        (3, 1, "a", body("a third u4")),
    ]
    publishing.publish(store, table(manifests, MANIFESTS_SCHEMA))

    current = store.current()
    indices = current.indices.select(
        "generation", "index_name", "index_id", publishing.entry_origin()
    )
    assert rows(indices) == [(5, "a", "second", "staged"), (5, "kept", "k", "existing")]
    ordered_snapshots = rows(
        publishing.with_snapshot_ordinal(current.snapshots), "ordinal", "snapshot_uuid"
    )
    assert ordered_snapshots == list(enumerate(["u3", "u0", "u2", "u4", "u0", "u1"]))
    assert rows(store.history("indices").filter("generation = 4"), "index_id") == [
        ("k",),
        ("old",),
    ]


def test_publish_failures_are_isolated_per_repository(table, store_of, caplog):
    pointers = [(1, None), (2, 0), (3, 0), (4, 0), (5, 0), (6, None)]
    store = store_of(
        pointers,
        [(3, 0, MALFORMED_BODY), (4, 0, body("a old u")), (5, 0, body("a old u"))],
    )
    new_body = body("a new v")
    staged = [
        (1, new_body),
        (2, new_body),
        (3, new_body),
        (4, new_body),
        (4, MALFORMED_BODY),
        (5, body("a no-snapshot")),
        (99, new_body),
    ]
    manifests = table(
        [
            (manifest_id, repo_id, "a", text)
            for manifest_id, (repo_id, text) in enumerate(staged)
        ],
        MANIFESTS_SCHEMA,
    )

    outcomes = publishing.publish(store, manifests, skip_published=False)
    assert rows(outcomes, "repo_id", "status", "latest_generation") == [
        (1, "published", 0),
        (2, "failed", 0),
        (3, "failed", 0),
        (4, "failed", 0),
        (5, "unchanged", 0),
        (6, "unchanged", None),
    ]
    assert rows(store.current().indices, "repo_id", "index_id") == [
        (1, "new"),
        (4, "old"),
        (5, "old"),
    ]
    assert (
        "2 repositories cannot publish: the current catalog is missing or unusable"
        in caplog.text
    )


def test_interrupted_publish_is_not_visible_and_restart_commits_exactly_once(
    table, store_of, tmp_path
):
    interrupted_store = store_of([(1, 0)], [(1, 0, body("a old u"))])
    manifests = table([(1, 1, "a", body("a new v"))], MANIFESTS_SCHEMA)
    pending_commit = publishing.prepare(
        interrupted_store,
        publishing.read_staged_manifests(interrupted_store, manifests),
    )

    restarted_store = interrupted_store.reopened()
    assert rows(restarted_store.current().indices, "generation", "index_id") == [
        (0, "old")
    ]
    assert rows(publishing.publish(restarted_store, manifests), "status") == [
        ("published",)
    ]
    files = set(tmp_path.rglob("*"))
    assert rows(publishing.publish(restarted_store, manifests), "status") == [
        ("unchanged",)
    ]
    with pytest.raises(CommitConflict):
        interrupted_store.commit(pending_commit.id)
    assert set(tmp_path.rglob("*")) == files
    assert rows(restarted_store.current().snapshots, "generation", "snapshot_uuid") == [
        (1, "u"),
        (1, "v"),
    ]


def test_retention_permanently_removes_expired_indices(table, store_of):
    series_entries = [
        "log-a-2024.01.01 i1 alone shared",
        "log-a-2024.01.02 i2 shared",
        "log-a-2024.01.10 i3 u3",
    ]
    other_entries = ["Log-a-2020.01.01 i4 u4", "log-a-2020.1.1 i5 u5"]
    store = store_of([(1, None), (2, 7)], [(2, 7, body(series_entries[0]))])
    manifests = table(
        [(1, 1, "", body(*series_entries, *other_entries))], MANIFESTS_SCHEMA
    )
    publishing.publish(store, manifests)

    assert rows(retention.expire_indices(store, keep=2)) == [
        (1, "log-a-2024.01.01", "log-a", "i1", 1)
    ]
    assert rows(retention.expire_indices(store, keep=2)) == []
    publishing.publish(store, manifests)

    current = store.current()
    assert rows(current.pointers, "repo_id", "generation") == [(1, 1), (2, 7)]
    assert [
        index_id
        for (index_id,) in rows(current.indices.filter("repo_id = 1"), "index_id")
    ] == ["i2", "i3", "i4", "i5"]
    assert rows(current.snapshots.filter("snapshot_uuid = 'alone'"), "repo_id") == [
        (2,)
    ]
