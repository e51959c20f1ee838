"""Tests for snapshot maintenance: a derived snapshot must match one built directly from the source."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime
from itertools import batched, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from shardwright import (
    IndexSpec,
    InvalidRequest,
    Repository,
    build_index,
    save_documents,
)
from shardwright.index.batches import build_monthly
from shardwright.jobs.indices import exact, mapping, text
from shardwright.maintenance import compaction, inspection, rewrites
from shardwright.search.matching import find_by_term
from shardwright.search.values import find_by_value
from shardwright.sources.parquet import write_table
from tests import notes
from tests.comparison import rows

# A late-arriving batch. Sequence numbers restart at 1, and the last row is rejected.
LATE_NOTES = [
    (1, "n1", "a", "20", None),
    (2, "n3", "a", "21", "Late words"),
    (3, "N1", "c", "?", "Lost"),
]


@pytest.fixture(scope="module")
def build(spark, parquet_file, tmp_path_factory):
    """Return a function that builds an index from batches of notes."""
    repository = Repository(spark, str(tmp_path_factory.mktemp("built")))

    def build_notes_index(*batches, name="notes", **options):
        request = notes.make_build_request(
            *[parquet_file(batch, notes.SCHEMA) for batch in batches], **options
        )
        return build_index(
            replace(request, index=replace(request.index, name=name)), repository
        )

    return build_notes_index


@pytest.fixture(scope="module")
def base(build):
    return build(notes.NOTES, source=True)


@pytest.fixture(scope="module")
def rebuilt(build):
    return build(notes.NOTES, LATE_NOTES)


def test_apply_delivery_matches_full_rebuild_and_is_idempotent(
    base, rebuilt, parquet_file, repository
):
    request = notes.make_build_request(
        parquet_file(LATE_NOTES, notes.SCHEMA), source=True
    )
    applied_once = rewrites.apply_delivery(base, request, repository)
    applied_twice = rewrites.apply_delivery(applied_once, request, repository)
    assert (
        notes.collect_snapshot_tables(applied_once)
        == notes.collect_snapshot_tables(applied_twice)
        == notes.collect_snapshot_tables(rebuilt)
    )
    assert rows(applied_once.table("rejects"), "raw_value") == [("?",), ("many",)]
    with pytest.raises(InvalidRequest, match="must keep"):
        rewrites.apply_delivery(
            base,
            notes.make_build_request(*request.paths, source=True, shard_count=2),
            repository,
        )


@pytest.mark.usefixtures("either_join")
def test_delete_removes_documents_from_every_table(base, repository):
    to_delete = find_by_term(base, "note", "new").union(find_by_value(base, "size", 11))
    remaining = rewrites.delete_documents(base, to_delete, repository)
    other_shards = {
        name: [row for row in table_rows if row[0] != 1]
        for name, table_rows in notes.collect_searchable_data(base).items()
    }
    assert notes.collect_searchable_data(
        remaining
    ) == other_shards and notes.get_row_counts(remaining) == (7, 4, 1, 1, 1)
    assert notes.collect_snapshot_tables(
        rewrites.optimize(remaining, repository)
    ) == notes.collect_snapshot_tables(remaining)


def test_unchanged_shards_are_reused_within_repository(
    spark, base, build, parquet_file
):
    repository = Repository(spark, base.root)
    late_notes = LATE_NOTES[:2]
    updated = rewrites.apply_delivery(
        base,
        notes.make_build_request(parquet_file(late_notes, notes.SCHEMA), source=True),
        repository,
    )
    assert notes.collect_snapshot_tables(updated) == notes.collect_snapshot_tables(
        build(notes.NOTES, late_notes)
    )

    deleted_once = rewrites.delete_documents(
        updated, find_by_value(updated, "owner", "b"), repository
    )
    deleted_twice = rewrites.delete_documents(
        deleted_once, find_by_value(deleted_once, "owner", "b"), repository
    )
    assert [part.shards for part in deleted_once.manifest.parts] == [{0}, {1}, {2}]
    assert deleted_once.manifest.parts[0].folder == base.manifest.parts[0].folder
    assert deleted_twice.manifest.parts == deleted_once.manifest.parts

    repository.publish()
    restored = repository.restore("notes")
    assert rows(restored.documents(), "_shard", "_id") == [
        (0, ""),
        (0, "N1"),
        (1, "n1"),
        (1, "n3"),
    ]
    assert rows(restored.table("rejects"), "raw_value") == [
        ("many",)
    ] and notes.get_row_counts(restored) == (9, 4, 1, 2, 2)


def test_reshard_matches_direct_build_with_new_shard_key(base, build, repository):
    resharded, moves = rewrites.reshard(base, "_id", 11, repository)
    expected = build(notes.NOTES, shard_count=11, partition_field="id")
    assert notes.collect_searchable_data(resharded) == notes.collect_searchable_data(
        expected
    ) and notes.get_row_counts(resharded) == notes.get_row_counts(expected)
    assert rows(resharded.table("rejects"), "raw_value") == [("many",)]
    assert rows(
        moves.filter("copies_dropped > 0"), "_id", "old_shard", "copies_dropped"
    ) == [("n1", 2, 1)]
    with pytest.raises(InvalidRequest, match="same shard count"):
        inspection.diff_snapshots(base, resharded, ["size"])


def test_consolidate_keeps_latest_version_per_id(base, build, repository):
    odd = build(notes.NOTES[::2], name="odd")
    even = build(notes.NOTES[1::2], name="even")
    (merged,) = rewrites.consolidate({"all": [odd, even]}, repository)
    assert merged.index.name == "all" and notes.collect_snapshot_tables(
        merged
    ) == notes.collect_snapshot_tables(base)
    with pytest.raises(InvalidRequest, match="same shard count and mapping"):
        rewrites.consolidate({"all": [odd, base]}, repository)


def test_consolidated_monthly_indices_match_single_build_with_nulls_and_duplicates(
    parquet_file, repository, configure
):
    configure("spark.shardwright.sortBytes", "500")
    schema = f"{notes.SCHEMA}, received timestamp"
    dated_notes = [
        (*note, datetime(2024, 1 + note[0] % 2, 1, tzinfo=UTC)) for note in notes.NOTES
    ]
    source_rows = [*dated_notes, *dated_notes, (8, None, None, None, None, None)]
    request = notes.make_build_request(
        parquet_file(source_rows, schema), schema=StructType.fromDDL(schema)
    )
    monthly = build_monthly(request, "received", repository)
    assert rows(monthly.months) == [
        ("notes-2024-01", 6, 0),
        ("notes-2024-02", 8, 0),
        ("notes-undated", 1, 0),
    ]
    (merged,) = rewrites.consolidate({"all": monthly.snapshots}, repository)
    assert notes.collect_snapshot_tables(merged) == notes.collect_snapshot_tables(
        build_index(request, repository)
    )

    empty_result = build_monthly(
        replace(request, paths=[parquet_file([], schema)]), "received", repository
    )
    assert (rows(empty_result.months), empty_result.snapshots) == ([], [])


def test_consolidate_returns_empty_snapshot_for_empty_input(build, repository):
    (merged,) = rewrites.consolidate({"all": [build([])]}, repository)
    assert not any(notes.collect_searchable_data(merged).values())


def test_consolidate_keeps_table_present_only_in_later_snapshot(build, repository):
    text_only = build(
        notes.NOTES[:1], name="words", field_map={"id": "id", "note": "note"}
    )
    all_fields = build(notes.NOTES[-1:], name="whole")
    (merged,) = rewrites.consolidate({"all": [text_only, all_fields]}, repository)
    assert rows(merged.table("values"), "_id", "field") == [
        ("N1", "owner"),
        ("N1", "size"),
    ]


def test_reindex_uses_original_source_values(base, repository):
    new_mapping = mapping(
        {"size": exact("double", store=True), "owner": text(), "note": exact("string")}
    )
    reindexed = rewrites.reindex(base, new_mapping, repository)
    assert rows(reindexed.documents(), "size") == [
        (None,),
        (-3.0,),
        (7.0,),
        (11.9,),
        (12.0,),
    ]
    assert rows(find_by_term(reindexed, "owner", "b"), "_id") == [("n1",), ("n2",)]
    assert rows(reindexed.table("rejects"), "raw_value") == [("many",)]
    assert notes.get_row_counts(reindexed) == notes.get_row_counts(base)


def test_operations_requiring_unstored_data_are_rejected(rebuilt, repository, tmp_path):
    with pytest.raises(InvalidRequest, match="source disabled"):
        rewrites.reindex(rebuilt, mapping({}), repository)
    with pytest.raises(InvalidRequest, match="source disabled"):
        rebuilt.export(str(tmp_path / "export"))
    with pytest.raises(InvalidRequest, match="neither stored nor kept"):
        rewrites.reshard(rebuilt, "note", 2, repository)


def replay_bulk_requests(export_dir) -> list[tuple]:
    """Parse the exported files into the documents that a bulk loader would index."""
    lines = [
        json.loads(line)
        for file in export_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    return sorted(
        ((*action["index"].values(), source) for action, source in batched(lines, 2)),
        key=str,
    )


def test_export_contains_latest_source_per_id(base, tmp_path):
    exported = rows(base.export(str(tmp_path / "export")))
    latest_notes = [notes.NOTES[i][1:] for i in (5, 6, 3, 4)]
    expected = [
        ("notes", "note", doc_id, dict(zip(notes.FIELDS, fields)))
        for doc_id, *fields in latest_notes
    ]
    assert replay_bulk_requests(tmp_path / "export") == expected
    assert [
        (*metadata, json.loads(source)) for *metadata, source in exported
    ] == expected


def test_export_writes_utc_dates_and_preserves_nulls_and_special_character_ids(
    table, repository, tmp_path
):
    doc_id = 'a "b" \n\\ 😀'
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 250_000, tzinfo=UTC)
    documents = table(
        [(doc_id, timestamp, timestamp.date(), None)],
        "name string, at timestamp, day date, unset double",
    )
    index = IndexSpec("days", "day", "first", 3, mapping({}, source=True))
    save_documents(documents, repository, index, id_field="name").export(
        str(tmp_path / "export")
    )
    source = {"at": "1969-12-31T23:59:59.250Z", "day": "1969-12-31", "unset": None}
    assert replay_bulk_requests(tmp_path / "export") == [
        ("days", "day", doc_id, source)
    ]


def test_optimize_range_partitions_postings_files_by_term(build, repository, configure):
    unoptimized = build(
        [(n, str(n), "a", "1", f"common w{n % 90} w{n % 7}") for n in range(400)],
        unique_ids=True,
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    optimized = rewrites.optimize(unoptimized, repository)
    assert notes.collect_snapshot_tables(optimized) == notes.collect_snapshot_tables(
        unoptimized
    )
    files = notes.folder(optimized, "postings").rglob("*.parquet")
    terms_per_file = sorted(map(notes.term_order, files))
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(terms_per_file))
    assert (
        sum("common" in dict(file_terms).values() for file_terms in terms_per_file) > 1
    )


def test_diff_snapshots_reports_added_changed_and_removed_documents(base, rebuilt):
    changes = rows(inspection.diff_snapshots(base, rebuilt, ["owner", "size"]))
    assert changes == [("n1", 1, "changed", ["size"]), ("n3", 1, "added", None)]
    assert rows(inspection.diff_snapshots(rebuilt, base, ["owner"])) == [
        ("n3", 1, "removed", None)
    ]


def test_text_is_recovered_from_postings(base):
    assert rows(
        inspection.recover_text(base, "note"), "_id", "token_count", "recovered_text"
    ) == [
        ("", 0, ""),
        ("N1", 2, "words i"),
        ("n1", 1, "moved"),
        ("n1", 3, "new words new"),
        ("n2", 0, ""),
    ]


def test_each_corruption_type_is_detected(base, repository):
    assert rows(inspection.find_corrupt_documents(base)) == []
    docs = base.table("docs")
    corrupted = replace(base, root=repository.root)
    write_table(
        docs.filter("_id != 'N1'").union(docs.filter("_id = 'n2'")),
        str(notes.folder(corrupted, "docs")),
    )
    write_table(
        base.table("postings").filter("term != 'new'"),
        str(notes.folder(corrupted, "postings")),
    )
    assert rows(inspection.find_corrupt_documents(corrupted)) == [
        ("N1", 0, "missing_document", 0, 2),
        ("n1", 1, "token_mismatch", 1, 1),
        ("n2", 2, "duplicate_document", 2, 0),
    ]


def test_compaction_splits_hot_shard_and_preserves_rows(spark, tmp_path):
    skewed_df = spark.range(1000, numPartitions=20).selectExpr(
        "id", "int(if(id % 10 = 0, id % 3, 7)) AS _shard"
    )
    compacted_df = compaction.compact_shards(
        skewed_df, str(tmp_path / "out"), "id", max_rows_per_file=100
    )
    assert rows(compacted_df, "id", "_shard") == rows(skewed_df)

    files_by_shard = defaultdict(list)
    for file in tmp_path.glob("out/*/*.parquet"):
        files_by_shard[file.parent.name].append(
            pq.ParquetFile(file).read()["id"].to_pylist()
        )
    assert all(
        len(ids) <= 100 and ids == sorted(ids)
        for shard_files in files_by_shard.values()
        for ids in shard_files
    )
    assert 9 <= len(files_by_shard.pop("_shard=7")) <= 18
    assert [len(shard_files) for shard_files in files_by_shard.values()] == [1, 1, 1]
