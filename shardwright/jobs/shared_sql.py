"""DuckDB SQL fragments for logic shared across jobs.

They implement the logic differently from the Spark code, so the two can be cross-checked.
"""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LOCAL_TIME_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
RECORD_TEXT_COLUMNS = (
    "record_id, tenant, kind, file_path, seen_local, size_text, score_text, message"
)
DOC_ID = f"coalesce(record_id, sha1(concat({RECORD_TEXT_COLUMNS})))"


def hash_sql(key: str) -> str:
    """Return SQL that computes Java's `String.hashCode` of `key`, or 0 for null."""
    code_units = f"""flatten(list_transform(regexp_extract_all(coalesce({key}, ''), '(?s).'), lambda c:
        CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
             ELSE [55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024] END))::BIGINT[]"""
    unsigned_hash = f"list_reduce(list_prepend(0, {code_units}), lambda h, u: (h * 31 + u) % 4294967296)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"


def pmod_sql(dividend: str, modulus: int | str) -> str:
    return f"(({dividend} % {modulus} + {modulus}) % {modulus})::INT"


def shard_sql(key: str, shard_count: int) -> str:
    return pmod_sql(hash_sql(key), shard_count)


def tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[^{WHITESPACE_CHARS}]{{1,255}}')"


def terms_sql(text: str) -> str:
    return f"list_distinct({tokens_sql(text)})"


def is_number_sql(text: str) -> str:
    return f"regexp_full_match({text}, ' *{DECIMAL_PATTERN} *')"


def parse_integer_sql(text: str, sql_type: str) -> str:
    truncated = f"TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS {sql_type})"
    return f"CASE WHEN {is_number_sql(text)} THEN {truncated} END"


# File reports with their document id, tenant hash and parsed values.
REPORT_CTES = f"""
clock_parts AS (
    SELECT *, CASE WHEN regexp_full_match(seen_local, '{LOCAL_TIME_PATTERN}')
                   THEN regexp_extract_all(seen_local, '[0-9]+')::INT[] END AS p
    FROM file_records),
walls AS (
    SELECT *,
           CASE WHEN p[4] < 24 AND p[5] < 60 AND p[6] < 60
                THEN try(make_timestamp(p[1], p[2], p[3], p[4], p[5], p[6])) END AS wall,
           timezone('UTC', wall - INTERVAL 2 HOUR) AS summer,
           timezone('UTC', wall - INTERVAL 1 HOUR) AS winter,
           timezone('Europe/Bratislava', summer) = wall AS in_summer,
           timezone('Europe/Bratislava', winter) = wall AS in_winter
    FROM clock_parts),
reports AS (
    SELECT seq, received_at, {RECORD_TEXT_COLUMNS}, {DOC_ID} AS doc_id,
           {hash_sql("tenant")} AS tenant_hash,
           {pmod_sql("tenant_hash", 8)} AS shard,
           timezone('UTC', received_at) AS received_utc,
           CASE WHEN in_summer THEN summer WHEN in_winter THEN winter
                ELSE timezone('UTC', wall) END AS seen_at,
           CASE WHEN seen_local IS NULL THEN 'missing' WHEN p IS NULL THEN 'malformed'
                WHEN wall IS NULL THEN 'impossible' WHEN in_summer AND in_winter THEN 'overlap'
                WHEN in_summer OR in_winter THEN 'ok' ELSE 'gap' END AS outcome,
           {parse_integer_sql("size_text", "INT")} AS size_kb,
           CASE WHEN {is_number_sql("score_text")} AND isfinite(TRY_CAST(score_text AS FLOAT))
                THEN TRY_CAST(score_text AS FLOAT) END AS score,
           size_text IS NULL OR size_kb IS NOT NULL AS size_ok,
           score_text IS NULL OR score IS NOT NULL AS score_ok
    FROM walls)"""

# Both deliveries, and the latest row per id after the first (generation 0) and after both (generation 1).
DELIVERY_CTES = f"""
deliveries AS (
    SELECT delivery, seq, received_at, {RECORD_TEXT_COLUMNS} FROM (
        SELECT 0 AS delivery, * FROM file_records
        UNION ALL BY NAME SELECT 1 AS delivery, * FROM late_records)),
winners AS (
    SELECT *, {DOC_ID} AS doc_id
    FROM (SELECT *, unnest(range(delivery, 2)) AS generation FROM deliveries)
    QUALIFY row_number() OVER (PARTITION BY generation, doc_id ORDER BY delivery DESC, seq DESC) = 1)"""

_SNAPSHOT_LIST_SCHEMA = '[{"name": "VARCHAR", "uuid": "VARCHAR"}]'
_INDEX_MAP_SCHEMA = (
    '"MAP(VARCHAR, STRUCT(id VARCHAR, snapshots STRUCT(name VARCHAR, uuid VARCHAR)[]))"'
)


def _parse_bodies_sql(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (body, doc),
           coalesce(json_type(doc, '$.snapshots') = 'ARRAY'
                    AND json_type(doc, '$.indices') = 'OBJECT', false) AS usable,
           CASE WHEN usable THEN from_json(json_extract(doc, '$.snapshots'), '{_SNAPSHOT_LIST_SCHEMA}') END
               AS snapshots,
           CASE WHEN usable THEN map_entries(from_json(json_extract(doc, '$.indices'), '{_INDEX_MAP_SCHEMA}'))
           END AS indices
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table})"""


def index_rows_sql(parsed_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (entry, snapshots, indices), entry.key AS index_name, entry.value.id AS index_id,
           entry.value.snapshots[1].name AS snapshot_name,
           entry.value.snapshots[1].uuid AS snapshot_uuid,
           list_distinct(list_transform(entry.value.snapshots, lambda s: s.uuid)) AS uuids
    FROM (SELECT *, unnest(indices) AS entry FROM {parsed_table})"""


def _snapshot_rows_sql(parsed_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (entry, snapshots, indices), entry.name AS snapshot_name, entry.uuid AS snapshot_uuid
    FROM (SELECT *, unnest(snapshots) AS entry, generate_subscripts(snapshots, 1) AS place
          FROM {parsed_table})"""


# Parsed catalogs and manifests, and their exploded entries. `sound` selects the repositories
# that have either a valid current catalog or no generation yet.
CATALOG_CTES = f"""
catalogs AS ({_parse_bodies_sql("catalog_files")}),
manifests AS ({_parse_bodies_sql("staged_manifests")}),
current_catalogs AS (
    SELECT c.* FROM catalogs c JOIN repositories r USING (repo_id)
    WHERE c.usable AND c.generation = r.latest_generation),
sound AS (
    SELECT * FROM repositories
    WHERE latest_generation IS NULL OR repo_id IN (SELECT repo_id FROM current_catalogs)),
current_indices AS ({index_rows_sql("current_catalogs")}),
staged_indices AS ({index_rows_sql("manifests")}),
current_snapshots AS ({_snapshot_rows_sql("current_catalogs")}),
staged_snapshots AS ({_snapshot_rows_sql("manifests")})"""
