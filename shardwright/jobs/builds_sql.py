"""DuckDB reference queries for the build jobs."""

from shardwright.jobs.shared_sql import (
    DELIVERY_CTES,
    DOC_ID,
    REPORT_CTES,
    pmod_sql,
    shard_sql,
    terms_sql,
    tokens_sql,
    parse_integer_sql,
)

# Expected documents, excluding the generated id and shard columns.
VALID_CARS = "SELECT name AS carmake, mpg, cyl, disp, carb, qsec FROM cars WHERE coalesce(isfinite(qsec), true)"

# The latest row for each id and its version count, an upper bound on its copies in the index.
LATEST_VERSIONS_BY_ID = f"""
SELECT {DOC_ID} AS doc_id, max(seq) AS seq, arg_max_null(file_path, seq) AS path, count(*) AS versions
FROM file_records GROUP BY doc_id
"""

LATEST_VALID_REPORTS = f"""
WITH {REPORT_CTES}
SELECT shard, doc_id, seq, file_path AS path, seen_at, size_kb, score, message FROM reports
WHERE size_ok AND score_ok AND outcome != 'malformed'
QUALIFY seq = max(seq) OVER (PARTITION BY shard, doc_id)
"""

LATEST_ACROSS_DELIVERIES = f"""
WITH {DELIVERY_CTES}
SELECT doc_id, {shard_sql("doc_id", 5)} AS shard, seq, tenant, file_path AS path, score_text
FROM winners WHERE generation = 1
"""

DOCUMENT_TERMS = f"""
WITH sharded AS MATERIALIZED (SELECT *, {shard_sql("source", 4)} AS shard FROM documents)
SELECT shard, term, count(DISTINCT doc_id) AS doc_freq, count(*) AS total_tf
FROM (SELECT doc_id, shard, unnest({tokens_sql("text")}) AS term FROM sharded) GROUP BY ALL
"""

ORDER_LINE_RANGES = """
WITH accepted AS (
    SELECT * FROM lineitem
    WHERE coalesce(trunc(l_quantity) BETWEEN -2147483648 AND 2147483647, true)
      AND coalesce(isfinite(l_extendedprice), true)),
numbers AS (
    SELECT l_orderkey::DOUBLE AS orderkey, l_partkey::DOUBLE AS partkey,
           trunc(l_quantity) AS quantity, l_extendedprice AS extendedprice,
           epoch_ms(l_shipdate)::DOUBLE AS shipdate
    FROM accepted)
SELECT field, count(*) AS entries, min(number) AS lowest, max(number) AS highest
FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME field VALUE number) GROUP BY field
UNION ALL SELECT 'returnflag', count(l_returnflag) AS n, NULL, NULL FROM accepted HAVING n > 0
"""

HEADER_SHARD_SIZES = f"""
WITH headers AS (
    SELECT *, {shard_sql("topic", 6)} AS shard, {terms_sql("title")} AS terms FROM articles)
SELECT s.shard::INT AS shard, count(article_id) AS n_docs,
       coalesce(sum(len(terms)), 0)::BIGINT AS n_postings,
       len(list_distinct(flatten(list(terms)))) AS n_terms,
       count(topic) + count(view_count) AS n_values
FROM range(6) s(shard) LEFT JOIN headers ON headers.shard = s.shard GROUP BY s.shard
"""

DEDUPLICATED_PREPARED_DOCUMENTS = f"""
WITH picked AS (
    SELECT doc_seq, partition_no AS shard,
           list_filter(entries, lambda e: e.field = 'uid')[-1].content AS given_id,
           list_filter(entries, lambda e: e.field = 'retries')[-1].content AS raw,
           list_distinct(list_transform(entries, lambda e: nullif(e.field, 'uid'))) AS fields
    FROM prepared_docs)
SELECT doc_seq, shard, given_id, {parse_integer_sql("raw", "INT")} AS retries,
       coalesce(len(fields), 0)::INT AS field_count
FROM picked WHERE raw IS NULL OR retries IS NOT NULL
QUALIFY given_id IS NULL OR doc_seq = max(doc_seq) OVER (PARTITION BY shard, given_id)
"""

# SQL cannot run build requests, so the four valid sample requests are hardcoded here.
SAMPLE_REQUEST_OUTCOMES = f"""
WITH {REPORT_CTES},
checked AS (
    SELECT 1 AS job_id, coalesce(isfinite(qsec), true) AS accepted, NULL AS doc_id FROM cars
    UNION ALL
    SELECT 2, outcome != 'malformed'
              AND (size_text IS NULL OR {parse_integer_sql("size_text", "BIGINT")} IS NOT NULL), doc_id
    FROM reports
    UNION ALL
    SELECT 3, coalesce(isfinite(rating), true)
              AND coalesce(view_count BETWEEN -2147483648 AND 2147483647, true), article_id::VARCHAR
    FROM articles
    UNION ALL
    SELECT 4, size_text IS NULL OR {parse_integer_sql("size_text", "INT")} IS NOT NULL, NULL
    FROM late_records),
built AS (
    SELECT job_id, 'built' AS status, count(*) AS rows_read, count(*) FILTER (NOT accepted) AS rows_rejected,
           count(DISTINCT doc_id) FILTER (accepted) + count(*) FILTER (accepted AND doc_id IS NULL)
               AS distinct_ids
    FROM checked GROUP BY job_id)
SELECT job_id, coalesce(status, 'invalid') AS status, rows_read, rows_rejected, distinct_ids
FROM index_jobs LEFT JOIN built USING (job_id)
"""

MONTHLY_OUTCOMES = f"""
WITH {REPORT_CTES},
months AS (
    SELECT strftime(received_utc, 'records-%Y-%m') AS index_name, count(*) AS rows_read,
           count(*) FILTER (outcome = 'malformed') AS malformed_rows, count(DISTINCT doc_id) AS ids
    FROM reports GROUP BY ALL)
SELECT index_name, if(malformed_rows > 0, 'failed', 'published') AS status, rows_read,
       malformed_rows, if(malformed_rows > 0, NULL, ids) AS documents
FROM months
"""

RESTORED_GENERATIONS = f"""
WITH {DELIVERY_CTES} SELECT generation, doc_id, seq, file_path AS path FROM winners
"""

# Expected shard manifest, excluding the randomly generated index_id and snapshot_uuid.
SHARD_ROW_COUNTS = f"""
WITH {REPORT_CTES}
SELECT s.shard::INT AS shard, count(seq) AS n_rows, count(DISTINCT doc_id) FILTER (size_ok) AS n_docs,
       count(*) FILTER (NOT size_ok) AS n_rejected, n_rows - n_docs - n_rejected AS n_replaced
FROM range(64) s(shard) LEFT JOIN reports ON {pmod_sql("tenant_hash", 64)} = s.shard
GROUP BY s.shard
"""
