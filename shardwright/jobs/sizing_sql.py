"""DuckDB reference queries that compute exact results for the sizing jobs."""

from shardwright.jobs.shared_sql import (
    DECIMAL_PATTERN,
    RECORD_TEXT_COLUMNS,
    REPORT_CTES,
    hash_sql,
    pmod_sql,
    shard_sql,
    tokens_sql,
)

SHARD_SKEW = f"""
WITH keyed AS (
    SELECT unnest(['tenant', 'kind', 'record_id']) AS shard_key, unnest([tenant, kind, record_id]) AS k
    FROM file_records),
hashed AS MATERIALIZED (SELECT shard_key, {hash_sql("k")} AS h FROM keyed),
candidates AS (SELECT *, unnest([2, 5, 8, 16, 31, 64]) AS shard_count FROM hashed),
filled AS (
    SELECT shard_key, shard_count, {pmod_sql("h", "shard_count")} AS shard, count(*) AS n
    FROM candidates GROUP BY ALL),
every_shard AS (SELECT DISTINCT shard_key, shard_count, unnest(range(shard_count)) AS shard FROM filled),
sizes AS (
    SELECT shard_key, shard_count, shard, coalesce(n, 0) AS size
    FROM every_shard LEFT JOIN filled USING (shard_key, shard_count, shard))
SELECT shard_key, shard_count, first(shard ORDER BY size DESC, shard)::INT AS largest_shard,
       max(size) AS largest_rows, min(size) AS smallest_rows,
       (count(*) FILTER (size = 0))::INT AS empty_shards, max(size) / avg(size) AS skew
FROM sizes GROUP BY shard_key, shard_count
"""

SPLIT_SHARDS = f"""
WITH RECURSIVE keyed AS MATERIALIZED (
    SELECT {hash_sql("tenant")} AS h, n
    FROM (SELECT tenant, count(*) AS n FROM file_records GROUP BY tenant)),
levels AS (SELECT *, (4 << unnest(range(15)))::INT AS modulus FROM keyed),
shards AS MATERIALIZED (
    SELECT *, row_count * 20 > (SELECT count(*) FROM file_records) AS oversized FROM (
        SELECT modulus, {pmod_sql("h", "modulus")} AS remainder, sum(n)::BIGINT AS row_count,
               count(*) AS tenants, count(DISTINCT h) AS hashes
        FROM levels GROUP BY ALL)),
reached AS (
    SELECT * FROM shards WHERE modulus = 4
    UNION ALL
    SELECT child.* FROM reached parent JOIN shards child
      ON child.modulus = 2 * parent.modulus AND child.remainder % parent.modulus = parent.remainder
    WHERE parent.oversized AND parent.hashes > 1)
SELECT * EXCLUDE (hashes) FROM reached WHERE NOT (oversized AND hashes > 1 AND modulus < 65536)
"""

CROSS_SHARD_IDS = f"""
WITH {REPORT_CTES}
SELECT record_id, list_sort(list(DISTINCT shard)) AS shards, count(*) AS row_count,
       max(seq) AS newest_seq, arg_max(shard, seq) AS newest_shard
FROM reports WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(DISTINCT shard) > 1
"""

COLLIDING_IDS = f"""
WITH variants AS (
    SELECT sha1(concat({RECORD_TEXT_COLUMNS})) AS doc_id, count(*) AS n, min(seq) AS low, max(seq) AS high
    FROM file_records WHERE record_id IS NULL GROUP BY {RECORD_TEXT_COLUMNS})
SELECT doc_id, count(*) AS variants, sum(n)::BIGINT AS row_count, min(low) AS first_seq,
       max(high) AS last_seq
FROM variants GROUP BY doc_id HAVING count(*) > 1
"""

EXACT_INDEX_SIZES = f"""
SELECT shard, count(*) AS documents, sum(len(words)) AS tokens,
       len(list_distinct(flatten(list(words)))) AS terms, sum(len(list_distinct(words))) AS postings
FROM (SELECT unnest([-1, {shard_sql("tenant", 8)}]) AS shard, {tokens_sql("message")} AS words
      FROM file_records)
GROUP BY shard
"""

NARROWEST_TYPES = f"""
WITH cells AS (
    SELECT doc_seq, e.field, e.content, regexp_full_match(e.content, '[+-]?[0-9]+') AS is_whole
    FROM (SELECT doc_seq, unnest(entries) AS e FROM prepared_docs) WHERE e.field IS NOT NULL),
narrowest AS (
    SELECT field, CASE
        WHEN bool_and(content IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(is_whole AND TRY_CAST(content AS INT) IS NOT NULL) THEN 'integer'
        WHEN bool_and(is_whole AND TRY_CAST(content AS BIGINT) IS NOT NULL) THEN 'long'
        WHEN bool_and(regexp_full_match(content, '{DECIMAL_PATTERN}')
                      AND coalesce(isfinite(TRY_CAST(content AS DOUBLE)), false)) THEN 'double'
        WHEN bool_and(regexp_full_match(content, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      AND TRY_CAST(content AS DATE) IS NOT NULL) THEN 'date'
        ELSE 'string' END AS mapped_type
    FROM cells WHERE content IS NOT NULL GROUP BY field)
SELECT field, mapped_type, count(DISTINCT doc_seq) AS documents,
       count(*) - count(content) AS null_values, count(DISTINCT content) AS distinct_values
FROM cells LEFT JOIN narrowest USING (field) GROUP BY field, mapped_type
"""
