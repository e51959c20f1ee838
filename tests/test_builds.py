"""Tests for building, publishing and restoring snapshots."""

import hashlib
import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from shardwright import (
    IncompleteSnapshot,
    IndexSpec,
    NotPublished,
    Repository,
    build_index,
    save_documents,
)
from shardwright.errors import InvalidRequest
from shardwright.index.batches import build_monthly, run_requests
from shardwright.index.build import stage_variant
from shardwright.index.screening import write_validation_output
from shardwright.index.snapshot import union_snapshot_tables
from shardwright.jobs.indices import (
    INDEX_SETTINGS,
    read_all_versions,
    exact,
    mapping,
    text,
)
from shardwright.operators import inversion
from shardwright.operators.documents import body_from_entries
from tests import by_hand, notes
from tests.comparison import rows


@pytest.fixture
def request_(parquet_file):
    return notes.make_build_request(parquet_file(notes.NOTES, notes.SCHEMA))


@pytest.fixture
def stopped_build(repository, monkeypatch):
    """Provide a helper that interrupts a build before its manifest is staged and returns the leftover directories."""

    def interrupt(*_):
        raise InterruptedError

    def run_interrupted_build(request):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Repository, "stage", interrupt)
            build_index(request, repository)
        return {
            f"builds/{build_dir.name}"
            for build_dir in Path(repository.root, "builds").iterdir()
        }

    return run_interrupted_build


def test_writes_one_sorted_file_per_non_empty_shard(parquet_file, repository):
    source = [
        (n, str(n), f"owner {n % 15}", "1", f"z{n} a m{n % 7}") for n in range(300)
    ]
    paths = [parquet_file(source[start::2], notes.SCHEMA) for start in (0, 1)]
    snapshot = build_index(
        notes.make_build_request(*paths, shard_count=512), repository
    )

    shard_sizes = dict(rows(snapshot.table("shards"), "_shard", "n_docs"))
    expected_shards = {by_hand.shard(row[2], 512) for row in source}
    assert (
        len(shard_sizes) == 512
        and {shard for shard, size in shard_sizes.items() if size} == expected_shards
    )
    for shard in expected_shards:
        (file,) = notes.folder(snapshot, "postings").glob(f"_shard={shard}/*.parquet")
        terms = notes.term_order(file)
        assert terms == sorted(terms)


@pytest.mark.parametrize("shard_count", [8, 9])
def test_file_count_does_not_grow_with_input_partitions(spark, repository, shard_count):
    documents = spark.range(3200, numPartitions=32).selectExpr(
        "id", f"id % {shard_count} AS part", "hex(id) AS note"
    )
    index = IndexSpec(
        "numbers", "number", "first", shard_count, mapping({"note": text()})
    )
    snapshot = save_documents(
        documents, repository, index, shard_column="part", sequence_column="id"
    )
    for table in ("docs", "postings", "terms"):
        assert (
            len(list(notes.folder(snapshot, table).rglob("*.parquet"))) == shard_count
        )


def test_sort_size_per_task_is_bounded_for_highly_compressible_documents(
    spark, repository, configure
):
    words_sql = "transform(sequence(1, 40), n -> concat('word', 100 + n))"
    documents = spark.range(3000).selectExpr(
        "id",
        "if(id % 10 = 0, 1, 0) AS part",
        f"array_join({words_sql}, ' ') AS note",
        f"{words_sql} AS tags",
    )
    index = IndexSpec("words", "word", "first", 3, mapping({"note": text()}))
    options = {"id_field": "id", "shard_column": "part", "sequence_column": "id"}
    baseline = save_documents(documents, repository, index, **options)
    configure("spark.shardwright.sortBytes", "1000000")
    split = save_documents(documents, repository, index, **options)

    for table in ("postings", "values"):
        row_counts = rows(
            split.table(table)
            .select(input_file_name().alias("file"))
            .groupBy("file")
            .count(),
            "count",
        )
        assert (
            max(row_counts) < (9000,)
            and len(row_counts) < 30 + spark.sparkContext.defaultParallelism
        )
    for file in notes.folder(split, "postings").rglob("*.parquet"):
        assert notes.term_order(file) == sorted(notes.term_order(file))
    for table in ("docs", "postings", "terms", "values", "shards"):
        assert rows(split.table(table)) == rows(baseline.table(table))


@pytest.mark.parametrize(
    "source", [[], [*notes.NOTES, *notes.NOTES, (None,) * 5]], ids=["empty", "twice"]
)
def test_upfront_and_per_table_clustering_produce_same_index(
    parquet_file, repository, configure, source
):
    configure("spark.shardwright.sortBytes", "2000")
    request = notes.make_build_request(
        parquet_file(source, notes.SCHEMA), unique_ids=True
    )
    permissive_mapping = mapping(notes.FIELDS | {"size": exact("string", store=True)})
    request = replace(request, index=replace(request.index, mapping=permissive_mapping))
    per_table = build_index(request, repository)
    upfront = build_index(replace(request, shards_per_step=3), repository)
    assert notes.collect_snapshot_tables(per_table) == notes.collect_snapshot_tables(
        upfront
    )
    assert notes.get_row_counts(per_table) == (len(source), len(source), 0, 0, 0)


def test_deduplicates_by_path_and_row_order_without_version_field(
    parquet_file, repository
):
    first_path = parquet_file(
        [(9, "x", "a", "1", ""), (8, "y", "a", "2", ""), (7, "y", "a", "3", "")],
        notes.SCHEMA,
    )
    second_path = parquet_file([(1, "x", "a", "4", "")], notes.SCHEMA)
    snapshot = build_index(
        notes.make_build_request(first_path, second_path, version_field=None),
        repository,
    )
    assert rows(snapshot.documents(), "_id", "size") == [("x", 4), ("y", 3)]


def test_rows_without_id_are_deduplicated_and_sharded_by_content_hash(
    parquet_file, repository
):
    path = parquet_file(
        [(seq, None, "a", "1", "twice") for seq in (1, 2)], notes.SCHEMA
    )
    snapshot = build_index(
        notes.make_build_request(
            path, partition_field="id", hashed_columns=["owner", "note"]
        ),
        repository,
    )
    expected_id = hashlib.sha1(b"atwice").hexdigest()
    assert rows(snapshot.documents(), "_id", "_shard") == [
        (expected_id, by_hand.shard(expected_id, 3))
    ]


def test_warns_and_generates_ids_when_id_field_is_not_in_field_map(
    request_, repository, caplog
):
    snapshot = build_index(replace(request_, field_map={"note": "note"}), repository)
    assert "ids are generated" in caplog.text
    ids = rows(snapshot.table("docs"), "_id")
    assert len(set(ids)) == len(notes.NOTES)
    assert set(rows(snapshot.table("postings"), "_id")) < set(ids)


def test_field_names_do_not_collide_with_index_table_columns(request_, repository):
    fields = {
        "term": text(store=True),
        "a.b `c`": text(),
        "field": exact("string"),
        "count": exact("long"),
    }
    index = replace(
        request_.index, mapping=mapping(fields, source=True, catch_all=True)
    )
    field_map = {
        "id": "id",
        "term": "note",
        "a.b `c`": "note",
        "field": "owner",
        "count": "seq",
        "newest": "size",
    }
    snapshot = build_index(
        replace(request_, index=index, field_map=field_map), repository
    )
    assert rows(snapshot.table("postings").filter("term = 'moved'"), "field") == [
        ("_all",),
        ("a.b `c`",),
        ("term",),
    ]
    assert rows(
        snapshot.documents().filter("count = 4"), "`a.b ``c```", "field", "newest"
    ) == [("Moved", "b", "12")]


def test_empty_input_can_be_published_and_restored(parquet_file, repository):
    build_index(notes.make_build_request(parquet_file([], notes.SCHEMA)), repository)
    assert repository.publish() == 0
    assert not any(notes.collect_searchable_data(repository.restore("notes")).values())


@pytest.mark.parametrize(
    "source", [[], [*notes.NOTES, *notes.NOTES, (None,) * 5]], ids=["empty", "twice"]
)
def test_variant_is_separate_index_equivalent_to_rebuild(
    parquet_file, repository, caplog, source
):
    request = notes.make_build_request(parquet_file(source, notes.SCHEMA))
    settings = {"index.query.default_field": "absent", "refresh_interval": "1s"}
    index = replace(
        request.index, name="other", mapping=mapping(notes.FIELDS, settings=settings)
    )
    stage_variant(build_index(request, repository), index, repository)
    assert (
        "other: setting 'refresh_interval' is ignored" in caplog.text
        and "matches nothing" in caplog.text
    )

    repository.publish()
    base, variant = repository.restore_all(["notes", "other"])
    assert (base.index, variant.index) == (request.index, index)
    assert notes.collect_snapshot_tables(variant) == notes.collect_snapshot_tables(
        build_index(replace(request, index=index), repository)
    )
    assert rows(
        union_snapshot_tables([base, variant], "shards").groupBy("_index").count()
    ) == [("notes", 3), ("other", 3)]


def test_rejects_incompatible_variant(spark, request_, repository, tmp_path):
    snapshot = build_index(request_, repository)
    case_sensitive = mapping(
        notes.FIELDS,
        settings={"analysis": {"analyzer": {"words": {"tokenizer": "whitespace"}}}},
    )
    for index in (
        replace(snapshot.index, shard_count=2),
        replace(snapshot.index, mapping=case_sensitive),
    ):
        with pytest.raises(InvalidRequest, match="must keep"):
            stage_variant(snapshot, index, repository)
    with pytest.raises(InvalidRequest, match="in this repository"):
        stage_variant(
            snapshot, snapshot.index, Repository(spark, str(tmp_path / "elsewhere"))
        )


def test_republishing_keeps_earlier_generations(request_, parquet_file, repository):
    assert repository.publish() is None
    old_snapshot = build_index(request_, repository)
    assert repository.publish() == 0
    assert repository.publish() is None

    smaller_request = replace(
        request_, paths=[parquet_file(notes.NOTES[:1], notes.SCHEMA)]
    )
    build_index(smaller_request, repository)
    latest_snapshot = build_index(smaller_request, repository)
    assert repository.publish() == 1

    reader = Repository(repository.spark, repository.root)
    assert reader.restore("notes") == latest_snapshot
    assert reader.restore("notes", generation=0) == old_snapshot
    for name, generation in (("Notes", None), ("notes", 2)):
        with pytest.raises(NotPublished):
            reader.restore(name, generation)


def test_restore_detects_missing_shard(request_, repository):
    snapshot = build_index(request_, repository)
    repository.publish()
    for file in notes.folder(snapshot, "postings").glob("_shard=1/*.parquet"):
        file.unlink()
    with pytest.raises(IncompleteSnapshot, match="notes/1"):
        repository.restore("notes")


def test_interrupted_build_does_not_affect_next_build(
    request_, repository, stopped_build
):
    stopped_build(request_)
    assert list(Path(repository.root).glob("builds/*/postings/_shard=1"))
    assert repository.publish() is None

    build_index(request_, repository)
    assert repository.publish() == 0
    assert repository.restore("notes").table("postings").count() == 5


def test_resume_reuses_completed_steps_and_matches_uninterrupted_build(
    request_, repository, stopped_build
):
    multi_step_request = replace(request_, shards_per_step=2)
    leftover_dirs = stopped_build(multi_step_request)
    assert repository.publish() is None

    build_index(multi_step_request, repository)
    repository.publish()
    resumed = repository.restore("notes")
    baseline = build_index(request_, repository)
    assert [part.folder in leftover_dirs for part in resumed.manifest.parts] == [
        True,
        False,
    ]
    assert notes.collect_snapshot_tables(resumed) == notes.collect_snapshot_tables(
        baseline
    )


def test_resume_rebuilds_when_input_has_changed(
    request_, parquet_file, repository, stopped_build
):
    multi_step_request = replace(request_, shards_per_step=2)
    stopped_build(multi_step_request)
    parquet_file(notes.NOTES[:1], notes.SCHEMA, *request_.paths)
    assert rows(
        build_index(multi_step_request, repository).documents(), "_version.sequence"
    ) == [(1,)]


def test_resume_fails_when_completed_steps_have_missing_files(
    request_, repository, stopped_build
):
    multi_step_request = replace(request_, shards_per_step=2)
    stopped_build(multi_step_request)
    for file in Path(repository.root).glob("builds/*/values/_shard=0/*.parquet"):
        file.unlink()
    with pytest.raises(IncompleteSnapshot, match="remove .*/progress/"):
        build_index(multi_step_request, repository)
    assert repository.publish() is None


def test_build_with_missing_postings_is_not_staged(request_, repository, monkeypatch):
    original_fn = inversion.text_postings
    monkeypatch.setattr(
        inversion,
        "text_postings",
        lambda *args: original_fn(*args).filter("term != 'moved'"),
    )
    with pytest.raises(IncompleteSnapshot, match="such as 2"):
        build_index(request_, repository)
    assert repository.publish() is None


def test_build_with_missing_values_is_not_staged(request_, repository, monkeypatch):
    original_fn = inversion.exact_value_index
    monkeypatch.setattr(
        inversion,
        "exact_value_index",
        lambda *args: original_fn(*args).filter("_id != 'n2'"),
    )
    with pytest.raises(IncompleteSnapshot, match="such as 2"):
        build_index(request_, repository)


def test_publish_fails_on_corrupt_manifest(spark, request_, tmp_path):
    repository = Repository(
        spark, str(tmp_path / "repository"), staging=str(tmp_path / "elsewhere")
    )
    build_index(request_, repository)
    # The JSON is intentionally truncated.
    (tmp_path / "elsewhere" / "broken.json").write_text('{"snapshots": [')
    with pytest.raises(IncompleteSnapshot, match="a staged manifest is unusable"):
        repository.publish()


def test_save_documents_preserves_input_partitioning(spark, repository):
    documents = spark.range(0, 6, numPartitions=3).selectExpr(
        "'same' AS name", "id AS number"
    )
    index = IndexSpec("numbers", "number", "first", 3, mapping({}, source=True))
    snapshot = save_documents(documents, repository, index, id_field="name")
    assert rows(snapshot.documents(), "_shard", "_id", "number") == [
        (0, "same", 1),
        (1, "same", 3),
        (2, "same", 5),
    ]
    with pytest.raises(IncompleteSnapshot, match="such as 2"):
        save_documents(documents, repository, replace(index, shard_count=2))


def test_schemaless_documents_are_indexed_under_exact_field_names(table, repository):
    data = [
        (1, 0, [("uid", "u"), ("state", "low"), ("State", "UP"), ("tries", "2.5")]),
        (2, 0, [("uid", "u"), ("tries", "several")]),
        (3, 1, None),
    ]
    source_df = table(
        data,
        "seq bigint, part int, entries array<struct<field: string, content: string>>",
    )
    snapshot = save_documents(
        body_from_entries(source_df, "entries"),
        repository,
        IndexSpec(
            "tickets", "ticket", "first", 2, mapping({"tries": exact("integer")})
        ),
        id_field="uid",
        shard_column="part",
        sequence_column="seq",
    )
    assert rows(snapshot.table("docs"), "_version.sequence", "_generated_id") == [
        (1, False),
        (3, True),
    ]
    values = rows(snapshot.table("values"), "field", "v_long", "v_string")
    assert values == [("State", None, "UP"), ("state", None, "low"), ("tries", 2, None)]
    assert rows(snapshot.table("rejects"), "raw_value") == [("several",)]


def test_invalid_request_does_not_block_other_requests(table, request_, repository):
    columns = (
        "index_name",
        "document_type",
        "snapshot_name",
        "table_schema",
        "mapping_json",
        "settings_json",
    )
    shared_values = (
        "notes",
        "note",
        "first",
        "size=string",
        json.dumps({"properties": notes.FIELDS}),
        json.dumps(INDEX_SETTINGS),
    )
    jobs = [
        (1, "absent", 1, "size=size"),
        (2, "notes", 2, "size=size"),
        (3, "notes", 2, "size=weight"),
    ]
    schema = "job_id bigint, source_table string, shard_count int, field_map string"
    requests_df = table(
        [(*job, *shared_values) for job in jobs],
        schema + "".join(f", {name} string" for name in columns),
    )
    assert rows(run_requests(requests_df, {"notes": request_.paths}, repository)) == [
        (1, "invalid", "unknown source table 'absent'", None, None, None),
        (2, "built", None, 7, 1, 6),
        (
            3,
            "invalid",
            "column 'weight' is not in the declared schema",
            None,
            None,
            None,
        ),
    ]
    assert len(list(Path(repository.root).glob("builds/*"))) == 1


def test_malformed_time_in_strict_mode_fails_build_or_only_affected_month(
    parquet_file, repository
):
    schema = "seq bigint, id string, owner string, seen string, received timestamp"
    source = [
        (1, "x", "a", "2024-1-1 0:0:0", datetime(2024, 1, 31, 23, 59, tzinfo=UTC)),
        (2, "x", "a", "soon", datetime(2024, 2, 1, tzinfo=UTC)),
        (3, "y", "a", "2024-2-30 0:0:0", None),
    ]
    options = {
        "field_map": {"id": "id", "seen": "seen"},
        "date_fields": ["seen"],
        "strict_times": True,
    }
    request = notes.make_build_request(
        parquet_file(source, schema), schema=StructType.fromDDL(schema), **options
    )
    with pytest.raises(PySparkException, match="malformed time in seen: soon"):
        build_index(request, repository)

    build = build_monthly(request, "received", repository)
    assert rows(build.months) == [
        ("notes-2024-01", 1, 0),
        ("notes-2024-02", 1, 1),
        ("notes-undated", 1, 0),
    ]
    assert repository.publish() == 0
    assert rows(repository.catalog().current().indices, "index_name") == [
        ("notes-2024-01",),
        ("notes-undated",),
    ]
    assert rows(repository.restore("notes-undated").documents(), "_id") == [("y",)]


def test_validation_counts_sum_to_input_row_count(spark, request_, tmp_path):
    result = write_validation_output(read_all_versions(spark, request_), str(tmp_path))
    assert (result.accepted_count, result.rejected_count) == (6, 1)
    assert result.accepted.count() == 6
    assert rows(result.rejects, "_version.sequence", "field") == [(3, "size")]
