"""Tests for converting source rows into typed, sharded documents."""

import hashlib
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from shardwright.jobs.indices import exact, mapping
from shardwright.operators import documents, sharding, validation
from shardwright.sources.parquet import scan_parquet
from tests import by_hand
from tests.comparison import rows


@pytest.fixture
def identical_rows(spark, parquet_file):
    """Scan the same file of 50 identical rows twice."""
    path = parquet_file([("same",)] * 50, "name string")
    return scan_parquet(spark, [path, path], StructType.fromDDL("name string"))


def test_field_map_renames_duplicates_and_drops_columns(table):
    source_df = table([("x", 1)], "`dotted.name` string, unused int")
    mapped_df = documents.field_mapping(
        source_df, {"a.b": "dotted.name", "copy": "dotted.name"}
    )
    assert (mapped_df.columns, rows(mapped_df)) == (["a.b", "copy"], [("x", "x")])


def test_only_null_ids_are_filled_with_row_hash(table):
    source = [
        ("k", "a", 1),
        ("", "a", 1),
        (None, "é1", 2),
        (None, "é", 12),
        (None, None, None),
    ]
    filled_df = documents.fill_missing_id(
        table(source, "id string, a string, b int"), "id"
    )
    hashes = [hashlib.sha1(text.encode()).hexdigest() for text in ("é12", "é12", "")]
    assert rows(filled_df, "id") == sorted((doc_id,) for doc_id in ["k", "", *hashes])


def test_extract_id_removes_id_field_from_body(table):
    source_df = table([(7, "x")], "number int, name string")
    result_df = documents.extract_id(source_df, "number")
    assert (result_df.columns, rows(result_df)) == (["_id", "name"], [("7", "x")])
    assert rows(documents.extract_id(source_df, "Number")) == [(7, "x", None)]


def test_generated_ids_are_unique_and_deterministic(identical_rows):
    original_ids, repartitioned_ids = (
        rows(documents.assign_auto_id(documents.extract_id(source_df, None)), "_id")
        for source_df in (identical_rows, identical_rows.repartition(7))
    )
    assert original_ids == repartitioned_ids and len(set(original_ids)) == 100


def test_round_robin_shard_sizes_differ_by_at_most_one_row_per_file(identical_rows):
    shard_sizes = Counter(rows(sharding.shard_round_robin(identical_rows, 7), "_shard"))
    assert (
        len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    )


@pytest.mark.usefixtures("either_join")
def test_routing_distinguishes_null_from_empty_and_hashes_unknown_keys(table):
    source_df = table(enumerate([None, "", "known", "new"]), "n int, owner string")
    routes_df = table([(None, 4), ("", 3), ("known", 1)], "key string, shard int")
    routed_df = sharding.shard_by_routing(source_df, "owner", routes_df, 5, salt_by="n")
    assert rows(routed_df, "n", "_shard") == [
        (0, 4),
        (1, 3),
        (2, 1),
        (3, by_hand.shard("new", 5)),
    ]


def test_duplicate_entries_keep_last_value(table):
    entry_lists = [[("a", "1"), None, (None, "2"), ("A", "3"), ("a", None)], [], None]
    source_df = table(
        enumerate(entry_lists),
        "n int, entries array<struct<field: string, content: string>>",
    )
    bodies = rows(documents.body_from_entries(source_df, "entries"))
    assert [dict(body) for _, body in bodies] == [{"A": "3", "a": None}, {}, {}]


def test_promoted_fields_differing_only_in_case_get_distinct_columns(table):
    bodies_df = table([({"state": "low"},)], "_body map<string, string>")
    assert documents.promote_body_fields(bodies_df, ["state", "State"]).columns[
        -2:
    ] == ["state", "State~1"]


def test_upsert_keeps_entire_latest_valid_row_per_id_and_shard(table):
    versions = [
        ("a", 0, 1, "1"),
        ("a", 0, 2, None),
        ("a", 0, 3, "bad"),
        ("a", 1, 4, "4"),
        ("A", 0, 5, "5"),
    ]
    source_df = table(versions, "_id string, _shard int, _version int, size string")
    latest_df = documents.upsert_by_id(
        validation.apply_mapping(source_df, mapping({"size": exact("integer")}))
    )
    for result_df in (latest_df, documents.upsert_by_id(latest_df)):
        accepted_df, rejects_df = validation.reject_invalid(result_df)
        assert rows(accepted_df, "_version", "size", "_rows") == [
            (2, None, 2),
            (4, 4, 1),
            (5, 5, 1),
        ]
        assert rows(rejects_df, "_version", "raw_value") == [(3, "bad")]


def test_reports_reject_reason_for_each_invalid_field(table):
    source_df = table(
        [
            ("bad", "3e10", "", "noon", "x"),
            ("good", None, " 2.5", "2024-02-30 00:00:00", "x"),
        ],
        "_id string, size string, score string, seen string, optional string",
    )
    fields = {
        "size": exact("integer"),
        "score": exact("float"),
        "optional": exact("long") | {"ignore_malformed": True},
    }
    validated_df = validation.apply_mapping(
        validation.convert_local_times(source_df, ["seen"]), mapping(fields)
    )
    accepted_df, rejects_df = validation.reject_invalid(validated_df)
    assert rows(accepted_df) == [("good", None, 2.5, None, None)]
    assert rows(rejects_df) == [
        ("bad", "score", "", "not_a_number"),
        ("bad", "seen", "noon", "malformed_time"),
        ("bad", "size", "3e10", "out_of_range"),
    ]


def test_parse_local_time_classifies_edge_cases(table):
    expected = {
        "2016-1-5 1:2:3": (datetime(2016, 1, 5, 0, 2, 3, tzinfo=UTC), "ok"),
        "2024-03-31 02:30:00": (datetime(2024, 3, 31, 2, 30, tzinfo=UTC), "gap"),
        "2024-10-27 02:30:00": (datetime(2024, 10, 27, 0, 30, tzinfo=UTC), "overlap"),
        None: (None, "missing"),
    }
    for text in (
        "2023-02-29 00:00:00",
        "0000-00-00 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
    ):
        expected[text] = (None, "impossible")
    for text in (
        "",
        "2016-01-15 12:00:00.0",
        "2016-01-15T12:00:00",
        "2016-01-15 12:00:00\n",
        "16-01-15 12:00:00",
    ):
        expected[text] = (None, "malformed")
    parsed_df = validation.parse_local_time(
        table(zip(expected), "text string"), "text", "instant"
    )
    assert {
        text: (instant, outcome) for text, instant, outcome in rows(parsed_df)
    } == expected


@pytest.mark.parametrize(
    "zone", ["Europe/Bratislava", "Australia/Lord_Howe", "America/Santiago"]
)
def test_parse_local_time_matches_tz_database_for_full_year(table, zone):
    local_times = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * step) for step in range(366 * 48)
    ]
    parsed_df = validation.parse_local_time(
        table(zip(map(str, local_times)), "text string"), "text", "instant", zone
    )
    assert rows(parsed_df) == [
        (str(dt), *by_hand.resolve_local_time(dt, zone)) for dt in local_times
    ]


@pytest.mark.parametrize(
    ("text", "outcome"), [("yesterday", "malformed"), ("2024-03-31 02:30:00", "gap")]
)
def test_strict_parsing_fails_the_job(table, text, outcome):
    parsed_df = validation.parse_local_time(
        table([(text,)], "text string"), "text", "instant", fail_on=[outcome]
    )
    with pytest.raises(PySparkException, match=f"{outcome} time in text: {text}"):
        parsed_df.select("instant").collect()
