"""Mappings and settings: how each field is typed, indexed and stored.

mapping  = {"_all": {"enabled": false}, "_source": {"enabled": true},
            "properties": {"title": {"type": "string", "analyzer": "words", "store": true},
                           "views": {"type": "long", "index": "not_analyzed"},
                           "author": {"properties": {"born": {"type": "date"}}}}}
settings = {"index.query.default_field": "title",
            "analysis": {"analyzer": {"words": {"tokenizer": "whitespace",
                                                "filter": ["lowercase"]}}}}
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from shardwright.errors import InvalidRequest
from shardwright.functions.coercion import MAPPING_TYPES
from shardwright.functions.text import Analyzer
from shardwright.names import CATCH_ALL

SECTIONS = ("_all", "_source", "properties")
FIELD_OPTIONS = ("type", "analyzer", "index", "store", "ignore_malformed")
INDEX_MODES = ("analyzed", "not_analyzed", "no")
OBJECT_TYPES = (None, "object", "nested")
DEFAULT_FIELD_SETTING = "query.default_field"


@dataclass(frozen=True)
class FieldMapping:
    """Type, indexing and storage options for one field. The defaults apply to unmapped fields."""

    type: str | None = None
    analyzer: Analyzer | None = None
    exact: bool = True
    stored: bool = False
    ignore_malformed: bool = False

    @property
    def needs_column(self) -> bool:
        """Whether the field must be extracted from a map-typed body. Other fields are typed and indexed in the map."""
        return self.stored or self.analyzer is not None


@dataclass(frozen=True)
class Mapping:
    """A validated mapping with resolved analyzers, plus its original definition and settings.

    Nested properties appear in `fields` under their dotted names. `default_field` is searched when a
    query does not specify a field.
    """

    fields: dict[str, FieldMapping]
    keeps_source: bool
    catch_all: Analyzer | None
    default_field: str
    definition: dict
    settings: dict

    @classmethod
    def parse(cls, definition: str | dict, settings: str | dict) -> Mapping:
        """Parse a mapping and its settings from JSON strings or dicts. Raises `InvalidRequest` if invalid."""
        definition = _parse_document(definition, "mapping")
        settings = _parse_document(settings, "settings")
        analyzer_configs = _get_section(_get_section(settings, "analysis"), "analyzer")
        analyzers = {
            name: _parse_analyzer(name, _get_section(analyzer_configs, name))
            for name in analyzer_configs
        }
        catch_all = _get_section(definition, "_all")
        return cls(
            fields={
                name: _parse_field(name, options, analyzers)
                for name, options in _iter_properties(definition)
            },
            keeps_source=_parse_flag(
                _get_section(definition, "_source"), "enabled", True
            ),
            catch_all=(
                _resolve_analyzer(catch_all, analyzers)
                if _parse_flag(catch_all, "enabled", False)
                else None
            ),
            default_field=str(
                _flatten_settings(settings).get(DEFAULT_FIELD_SETTING) or CATCH_ALL
            ),
            definition=definition,
            settings=settings,
        )

    def field(self, name: str) -> FieldMapping:
        return self.fields.get(name, FieldMapping())

    def is_analyzed(self, name: str) -> bool:
        return (
            self.catch_all if name == CATCH_ALL else self.field(name).analyzer
        ) is not None

    def analyzer_of(self, name: str) -> Analyzer:
        """Return the analyzer for a text field or `_all`. Queries must use the same analyzer."""
        if not self.is_analyzed(name):
            raise InvalidRequest(f"field {name!r} is not analyzed")
        return self.field(name).analyzer or self.catch_all

    def names_by_type(
        self, predicate: Callable[[FieldMapping], bool]
    ) -> dict[str, list[str]]:
        """Return the names of the fields matching `predicate`, grouped by type."""
        names = defaultdict(list)
        for name, field in self.fields.items():
            if predicate(field):
                names[field.type].append(name)
        return names

    def warnings(self) -> list[str]:
        """Return warnings for mapping options and settings that have no effect."""
        unknown = [key for key in self.definition if key not in SECTIONS]
        for name, options in _iter_properties(self.definition):
            unknown += [f"{name}.{key}" for key in options if key not in FIELD_OPTIONS]
        analysis = {
            key: value
            for key, value in self.settings.get("analysis", {}).items()
            if key != "analyzer"
        }
        ignored = sorted(
            _flatten_settings(self.settings | {"analysis": analysis}).keys()
            - {DEFAULT_FIELD_SETTING}
        )
        messages = [
            f"mapping option {name!r} is unknown and is ignored" for name in unknown
        ]
        messages += [f"setting {name!r} is ignored" for name in ignored]
        if DEFAULT_FIELD_SETTING in _flatten_settings(
            self.settings
        ) and not self.is_analyzed(self.default_field):
            messages.append(
                f"the default field {self.default_field!r} is no analyzed field, so it matches nothing"
            )
        return messages


def _iter_properties(parent: dict, prefix: str = "") -> Iterator[tuple[str, dict]]:
    """Recursively yield the dotted name and options of every leaf field."""
    properties = _get_section(parent, "properties")
    for name in properties:
        options = _get_section(properties, name)
        if "properties" in options and options.get("type") in OBJECT_TYPES:
            yield from _iter_properties(options, f"{prefix}{name}.")
        else:
            yield prefix + name, options


def _flatten_settings(settings: dict, prefix: str = "") -> dict:
    """Flatten nested settings into dotted keys, stripping the optional 'index.' prefix."""
    flat = {}
    for key, value in settings.items():
        is_nested = isinstance(value, dict)
        flat |= (
            _flatten_settings(value, f"{prefix}{key}.")
            if is_nested
            else {(prefix + key).removeprefix("index."): value}
        )
    return flat


def _parse_document(raw: str | dict, label: str) -> dict:
    try:
        document = json.loads(raw) if isinstance(raw, str) else raw
    except json.JSONDecodeError as error:
        raise InvalidRequest(
            f"the {label} document is not valid JSON: {error}"
        ) from error
    if not isinstance(document, dict):
        raise InvalidRequest(f"the {label} document must be a JSON object")
    return document


def _get_section(parent: dict, key: str) -> dict:
    section = parent.get(key, {})
    if not isinstance(section, dict):
        raise InvalidRequest(f"{key!r} must be a JSON object")
    return section


def _parse_flag(options: dict, key: str, default: bool) -> bool:
    value = options.get(key, default)
    if not isinstance(value, bool):
        raise InvalidRequest(f"{key!r} must be true or false, not {value!r}")
    return value


def _parse_analyzer(name: str, options: dict) -> Analyzer:
    tokenizer = options.get("tokenizer")
    filters = options.get("filter", [])
    if tokenizer != "whitespace":
        raise InvalidRequest(
            f"analyzer {name!r} has the unknown tokenizer {tokenizer!r}"
        )
    for token_filter in filters if isinstance(filters, list) else [filters]:
        if token_filter != "lowercase":
            raise InvalidRequest(
                f"analyzer {name!r} has the unknown filter {token_filter!r}"
            )
    return Analyzer(lowercase=bool(filters))


def _resolve_analyzer(options: dict, analyzers: dict[str, Analyzer]) -> Analyzer:
    """Return the analyzer named in `options`. If unset, fall back to 'default', then to a lowercasing analyzer."""
    if "analyzer" not in options:
        return analyzers.get("default", Analyzer())
    name = options["analyzer"]
    if not isinstance(name, str) or name not in analyzers:
        raise InvalidRequest(f"unknown analyzer {name!r}")
    return analyzers[name]


def _parse_field(
    name: str, options: dict, analyzers: dict[str, Analyzer]
) -> FieldMapping:
    mapped_type = options.get("type")
    mode = options.get("index", "analyzed")
    if mapped_type not in MAPPING_TYPES:
        raise InvalidRequest(f"field {name!r} has the unknown type {mapped_type!r}")
    if isinstance(mode, bool):
        mode = "analyzed" if mode else "no"
    if mode not in INDEX_MODES:
        raise InvalidRequest(f"field {name!r} has the unknown index mode {mode!r}")
    analyzer = _resolve_analyzer(options, analyzers)
    is_analyzed = mapped_type == "string" and mode == "analyzed"
    if is_analyzed and name == CATCH_ALL:
        raise InvalidRequest(f"the name {name!r} is reserved for the catch-all text")
    return FieldMapping(
        type=mapped_type,
        analyzer=analyzer if is_analyzed else None,
        exact=not is_analyzed and mode != "no",
        stored=_parse_flag(options, "store", False),
        ignore_malformed=_parse_flag(options, "ignore_malformed", False),
    )
