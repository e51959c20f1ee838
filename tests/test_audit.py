"""Tests for auditing a repository using only its files."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.types import StructType

from shardwright import Repository, build_index
from shardwright.index.batches import build_monthly
from shardwright.maintenance.audit import audit_repository
from shardwright.maintenance.rewrites import delete_documents
from shardwright.search.values import find_by_value
from tests import notes
from tests.comparison import rows


def test_audit_classifies_builds_without_modifying_files(
    spark, parquet_file, repository, monkeypatch
):
    request = notes.make_build_request(parquet_file(notes.NOTES, notes.SCHEMA))
    root = Path(repository.root)
    first_snapshot = build_index(request, repository)
    repository.publish()
    second_snapshot = build_index(request, repository)
    post_delete_snapshot = delete_documents(
        second_snapshot, find_by_value(second_snapshot, "size", 12), repository
    )
    repository.publish()
    build_index(
        replace(request, index=replace(request.index, name="waiting")), repository
    )
    monkeypatch.setattr(Repository, "stage", lambda *_: None)
    build_index(request, repository)
    for file in notes.folder(first_snapshot, "docs").glob("_shard=1/*.parquet"):
        # Deliberately corrupt the file so that the build is not restorable.
        file.write_text("spoilt")

    mtimes_before = {file: file.stat().st_mtime_ns for file in root.rglob("*")}
    audit = audit_repository(spark, repository.root)
    assert rows(
        audit.builds,
        "state",
        "index_name",
        "last_generation",
        "documents",
        "restorable",
    ) == [
        ("current", "notes", 1, 1, True),
        ("current", "notes", 1, 5, True),
        ("orphan", None, None, None, False),
        ("pending", "waiting", None, 5, True),
        ("superseded", "notes", 0, 4, False),
    ]
    file_sizes = [file.stat().st_size for file in root.glob("builds/**/*.parquet")]
    assert rows(audit.builds, "sum(file_count)", "sum(total_bytes)") == [
        (len(file_sizes), sum(file_sizes))
    ]
    old_id = first_snapshot.manifest.index_id
    new_id = post_delete_snapshot.manifest.index_id
    assert rows(audit.changes) == [
        (0, "notes", None, "added", None, old_id),
        (1, "notes", 0, "replaced", old_id, new_id),
    ]
    assert {file: file.stat().st_mtime_ns for file in root.rglob("*")} == mtimes_before


def test_indices_sharing_a_directory_are_audited_independently(
    spark, parquet_file, repository
):
    schema = f"{notes.SCHEMA}, received timestamp"
    timestamped_notes = [
        (*note, datetime(2024, 1 + note[0] % 2, 1, tzinfo=UTC)) for note in notes.NOTES
    ]
    request = notes.make_build_request(
        parquet_file(timestamped_notes, schema),
        schema=StructType.fromDDL(schema),
        merge_files=True,
    )
    build_monthly(
        replace(request, index=replace(request.index, name="a+b c/%41")),
        "received",
        repository,
    )
    builds = audit_repository(spark, repository.root).builds
    assert rows(builds, "state", "documents", "restorable") == [("pending", 6, True)]


def test_empty_repository_returns_empty_audit(spark, repository):
    audit = audit_repository(spark, repository.root)
    assert (
        rows(audit.builds) == rows(audit.changes) == []
        and not Path(repository.root).exists()
    )
