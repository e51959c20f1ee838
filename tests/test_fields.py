"""Tests for arrays, nested fields, column name collisions and the default search field."""

import json
from dataclasses import replace

import pytest

from shardwright import (
    BuildRequest,
    IndexSpec,
    Mapping,
    Repository,
    build_index,
    save_documents,
)
from shardwright.index.batches import run_requests
from shardwright.jobs.indices import (
    INDEX_SETTINGS,
    exact,
    mapping,
    text,
    unindexed_field,
)
from shardwright.maintenance.inspection import find_corrupt_documents
from shardwright.names import column_names, field_name
from shardwright.operators.documents import body_from_entries
from shardwright.search import matching
from shardwright.search.ranking import compute_bm25_scores
from shardwright.search.values import find_by_value
from tests import notes
from tests.comparison import rows

SEARCHES_SCHEMA = "search_id int, query_text string"
LISTINGS_SCHEMA = "name string, colours array<string>, offers array<struct<shop: string, stock: array<string>>>"
OPTIONS = {
    "index_name": "cars",
    "document_type": "car",
    "snapshot_name": "first",
    "table_schema": "name=string,NAME=string,hp=int,_metadata=string,_origin=string",
    "field_map": "Make=name,make=name,MAKE=hp,_shard=_metadata,upper=NAME",
    "mapping_json": json.dumps(
        {
            "properties": {
                "Make": text(),
                "make": text(store=True),
                "MAKE": exact("double"),
            }
        }
    ),
    "settings_json": json.dumps(INDEX_SETTINGS),
}


@pytest.fixture(scope="module")
def listings(spark, table, tmp_path_factory):
    data = [
        (
            "a",
            ["Dark red", None, " ", "blue"],
            [("north", ["1.5", None]), None, ("south", None), (None, ["1"])],
        ),
        ("b", ["red blue"], None),
        ("c", None, [("north", ["2", "few", "1e99"])]),
    ]
    fields = {
        "colours": text(),
        "offers": {"properties": {"stock": exact("integer", store=True)}},
    }
    index = IndexSpec(
        "listings", "listing", "first", 3, mapping(fields, catch_all=True)
    )
    repository = Repository(spark, str(tmp_path_factory.mktemp("listings")))
    return save_documents(
        table(data, LISTINGS_SCHEMA), repository, index, id_field="name"
    )


@pytest.fixture(scope="module")
def cars(parquet_file):
    return parquet_file(
        [("Fast Car", 90, "note")], "name string, hp int, _metadata string"
    )


def test_array_elements_are_searchable_by_dotted_field_path(listings):
    assert rows(matching.find_by_term(listings, "colours", "blue"), "_id") == [
        ("a",),
        ("b",),
    ]
    assert rows(matching.find_by_term(listings, "_all", "south"), "_id") == [("a",)]
    assert rows(find_by_value(listings, "offers.shop", "south"), "_id") == [("a",)]
    assert rows(listings.documents(), "_id", "`offers.stock`") == [
        ("a", [1, 1]),
        ("b", []),
    ]
    assert rows(find_corrupt_documents(listings)) == []


def test_phrase_does_not_match_across_array_elements(table, listings):
    hits = matching.match_phrase(
        listings,
        "colours",
        table([(1, "red blue"), (2, "dark red"), (3, "blue")], SEARCHES_SCHEMA),
    )
    assert rows(hits, "search_id", "_id", "first_position") == [
        (1, "b", 0),
        (2, "a", 0),
        (3, "a", 202),
        (3, "b", 1),
    ]


def test_reports_reject_reason_for_each_invalid_array_element(listings):
    assert rows(listings.table("rejects"), "_id", "field", "raw_value", "reason") == [
        ("c", "offers.stock", "1e99", "out_of_range"),
        ("c", "offers.stock", "few", "not_a_number"),
    ]


def test_field_names_map_to_unique_columns_and_round_trip():
    names = ["make", "Make", "make~1", "MAKE~1", "_id", "_ID", "~"]
    columns = column_names(names).values()
    assert (
        len({name.lower() for name in columns}) == len(names)
        and list(map(field_name, columns)) == names
    )


def test_supports_case_sensitive_and_reserved_field_and_column_names(
    table, cars, repository, tmp_path
):
    snapshot = build_index(
        BuildRequest.from_options(OPTIONS | {"shard_count": 2}, [cars]), repository
    )
    assert rows(snapshot.table("terms").filter("term = 'fast'"), "field") == [
        ("Make",),
        ("make",),
    ]
    values = rows(snapshot.table("values"), "field", "v_double", "v_string")
    assert values == [("MAKE", 90, None), ("_shard", None, "note")]
    assert (
        compute_bm25_scores(
            snapshot, "make", table([(1, "car")], SEARCHES_SCHEMA)
        ).count()
        == 1
    )
    ((source,),) = rows(snapshot.export(str(tmp_path / "export")), "_source")
    assert json.loads(source) == {
        "Make": "Fast Car",
        "make": "Fast Car",
        "MAKE": 90,
        "_shard": "note",
        "upper": None,
    }


def test_spark_analysis_error_does_not_block_other_requests(table, cars, repository):
    bad_options = OPTIONS | {
        "table_schema": "name=string,pairs=map<string,int>",
        "field_map": "name=name",
    }
    schema = "job_id bigint, source_table string, shard_count int, id_field string, version_field string"
    jobs = [
        (1, "cars", 1, "name", "pairs", *bad_options.values()),
        (2, "cars", 1, None, None, *OPTIONS.values()),
    ]
    requests_df = table(jobs, schema + "".join(f", {name} string" for name in OPTIONS))
    result_df = run_requests(requests_df, {"cars": [cars]}, repository)
    assert rows(result_df, "job_id", "status") == [(1, "invalid"), (2, "built")]


def test_coerces_thousands_of_body_fields_to_mapped_types(spark, repository):
    field_types = ["integer", "double", "boolean", "string"]
    fields = {f"f{i}": exact(field_types[i % 4]) for i in range(2000)} | {
        "f0": unindexed_field("long", store=False)
    }
    entries_df = spark.range(2000).selectExpr(
        "id", "0 AS part", "array((concat('f', id), string(id))) AS entries"
    )
    index = IndexSpec("wide", "row", "first", 1, mapping(fields))
    documents = body_from_entries(entries_df, "entries")
    snapshot = save_documents(
        documents, repository, index, shard_column="part", sequence_column="id"
    )
    counts = rows(
        snapshot.table("values"),
        "count(v_long)",
        "count_if(v_long = 1)",
        "count(v_double)",
    )
    assert counts == [(999, 500, 500)]


@pytest.mark.parametrize(
    ("settings", "hits"),
    [
        ({}, ["n1", "n2", "N1"]),
        ({"index": {"query": {"default_field": "note"}}}, ["N1"]),
        ({"query.default_field": "x"}, []),
    ],
)
def test_search_without_field_uses_default_field(
    table, parquet_file, repository, caplog, settings, hits
):
    request = notes.make_build_request(parquet_file(notes.NOTES, notes.SCHEMA))
    index_mapping = Mapping.parse(
        {"_all": {"enabled": True}, "properties": notes.FIELDS},
        INDEX_SETTINGS | settings,
    )
    snapshot = build_index(
        replace(request, index=replace(request.index, mapping=index_mapping)),
        repository,
    )
    assert rows(
        matching.match_default(snapshot, table([(1, "B i")], SEARCHES_SCHEMA)), "_id"
    ) == list(zip(sorted(hits)))
    assert ("lacks its default field" in caplog.text) == (not hits)
