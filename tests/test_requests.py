"""Tests that mappings, settings and build options are validated before a build starts."""

import json

import pytest

from shardwright import BuildRequest, InvalidRequest, Mapping
from shardwright.functions.text import Analyzer
from shardwright.plans.mapping import FieldMapping

pytestmark = pytest.mark.usefixtures("spark")


def settings(**analyzer_options):
    return json.dumps(
        {
            "analysis": {
                "analyzer": {"words": {"tokenizer": "whitespace", **analyzer_options}}
            }
        }
    )


def make_single_field_mapping(name="title", **options):
    return json.dumps({"properties": {name: options}})


OPTIONS = {
    "index_name": "books",
    "document_type": "book",
    "snapshot_name": "first",
    "shard_count": 2,
    "table_schema": "isbn=string,name=string,price=decimal(9,2),tags=map<string,int>",
    "field_map": "isbn=isbn,title=name,title_exact=name",
    "mapping_json": make_single_field_mapping(type="string", analyzer="words"),
    "settings_json": settings(filter=["lowercase"]),
}


def test_options_are_parsed():
    request = BuildRequest.from_options(OPTIONS, ["books"])
    assert (
        request.schema.simpleString()
        == "struct<isbn:string,name:string,price:decimal(9,2),tags:map<string,int>>"
    )
    assert all(field.nullable for field in request.schema)
    assert request.field_map == {"isbn": "isbn", "title": "name", "title_exact": "name"}
    assert request.warnings() == []


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"snapshot_name": None}, "missing option: snapshot_name"),
        ({"shard_count": 0}, "an index needs at least one shard"),
        ({"shards_per_step": 0}, "a step needs at least one shard"),
        ({"table_schema": "isbn=string,name"}, "unknown type"),
        ({"table_schema": "isbn=string,name=prose"}, "unknown type"),
        ({"table_schema": "isbn=string,name=string,name=int"}, "used twice"),
        ({"field_map": "title"}, "must look like"),
        ({"field_map": "title=Name"}, "not in the declared schema"),
        (
            {"mapping_json": make_single_field_mapping("_all", type="string")},
            "reserved",
        ),
        (
            {
                "mapping_json": make_single_field_mapping(
                    properties={"part": {"type": "counter"}}
                )
            },
            "'title.part' has the unknown type",
        ),
        ({"partition_field": "shelf"}, "not in the declared schema"),
        ({"time_zone": "Europe/Atlantis"}, "unknown time zone"),
        ({"mapping_json": '{"properties": {'}, "not valid JSON"),
        ({"mapping_json": "[]"}, "must be a JSON object"),
        ({"mapping_json": make_single_field_mapping(type="counter")}, "unknown type"),
        (
            {
                "mapping_json": make_single_field_mapping(
                    type="string", analyzer="other"
                )
            },
            "unknown analyzer",
        ),
        (
            {"mapping_json": make_single_field_mapping(type="string", store="yes")},
            "true or false",
        ),
        ({"settings_json": settings(tokenizer="syllable")}, "unknown tokenizer"),
        ({"settings_json": settings(filter=["lowercase", "stem"])}, "unknown filter"),
    ],
)
def test_invalid_options_raise_descriptive_error(change, complaint):
    with pytest.raises(InvalidRequest, match=complaint):
        BuildRequest.from_options(OPTIONS | change, ["books"])


@pytest.mark.parametrize(
    ("change", "warning"),
    [
        ({"id_field": "name", "partition_field": "name"}, "ids are generated"),
        ({"id_field": "isbn"}, "unique per shard only"),
        ({"date_fields": "printed"}, "'printed' is not extracted"),
        (
            {
                "mapping_json": make_single_field_mapping(
                    type="string", null_value="none"
                )
            },
            "'title.null_value' is unknown",
        ),
        ({"mapping_json": '{"book": {"properties": {}}}'}, "'book' is unknown"),
        (
            {"mapping_json": "{}", "settings_json": '{"index": {"codec": "best"}}'},
            "setting 'codec' is ignored",
        ),
        (
            {"mapping_json": "{}", "settings_json": '{"query.default_field": "x"}'},
            "'x' is no analyzed field",
        ),
    ],
)
def test_likely_misconfiguration_produces_warning(change, warning):
    (actual_warning,) = BuildRequest.from_options(
        OPTIONS | change, ["books"]
    ).warnings()
    assert warning in actual_warning


def test_mapping_parses_per_field_indexing_options():
    properties = {
        "title": {"type": "string", "analyzer": "words", "store": True},
        "isbn": {"type": "string", "index": "not_analyzed"},
        "pages": {"type": "integer"},
        "blurb": {"type": "string", "index": "no"},
    }
    mapping = Mapping.parse({"properties": properties}, settings())
    assert mapping.field("title") == FieldMapping(
        "string", Analyzer(lowercase=False), exact=False, stored=True
    )
    assert mapping.field("isbn") == FieldMapping("string")
    assert mapping.field("pages") == FieldMapping("integer")
    assert mapping.field("blurb") == FieldMapping("string", exact=False)
    assert mapping.field("unmapped") == FieldMapping()
    assert mapping.keeps_source and mapping.catch_all is None
    with pytest.raises(InvalidRequest, match="not analyzed"):
        mapping.analyzer_of("isbn")
