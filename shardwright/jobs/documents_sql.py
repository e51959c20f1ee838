"""DuckDB SQL queries that compute the expected results of the document jobs."""

from shardwright.jobs.shared_sql import (
    DELIVERY_CTES,
    DOC_ID,
    REPORT_CTES,
    is_number_sql,
    shard_sql,
)

COMBINED_DELIVERIES = f"WITH {DELIVERY_CTES} SELECT * FROM deliveries"

RENAMED_CARS = "SELECT name AS label, name AS label_exact, hp AS power, mpg FROM cars"

FILLED_IDS = f"SELECT seq, {DOC_ID} AS doc_id FROM file_records"

EXTRACTED_IDS = "SELECT article_id::VARCHAR AS doc_id, site, title FROM articles"

TENANT_SHARDS = (
    f"SELECT seq, tenant, {shard_sql('tenant', 8)} AS shard FROM file_records"
)

LATEST_VERSIONS = f"""
WITH {REPORT_CTES}
SELECT shard, doc_id, seq, kind, count(*) OVER (PARTITION BY shard, doc_id) AS versions FROM reports
QUALIFY seq = max(seq) OVER (PARTITION BY shard, doc_id)
"""

LOCAL_TIMES = f"WITH {REPORT_CTES} SELECT seq, seen_at, outcome FROM reports"

TYPED_REPORTS = f"""
WITH {REPORT_CTES} SELECT seq, size_kb, score, kind, size_ok AND score_ok AS accepted FROM reports
"""

REJECTED_FIELDS = f"""
WITH {REPORT_CTES}
SELECT seq, 'size_kb' AS field, doc_id, size_text AS raw_value,
       if({is_number_sql("size_text")}, 'out_of_range', 'not_a_number') AS reason
FROM reports WHERE NOT size_ok
UNION ALL
SELECT seq, 'score', doc_id, score_text,
       if({is_number_sql("score_text")}, 'out_of_range', 'not_a_number')
FROM reports WHERE NOT score_ok
UNION ALL
SELECT seq, 'seen_at', doc_id, seen_local, 'malformed_time' FROM reports WHERE outcome = 'malformed'
"""

# Excludes the raw JSON body because its key order and escaping are unspecified.
EXPORTED_RECORDS = f"""
SELECT seq, 'records' AS index_name, 'report' AS document_type, {DOC_ID} AS doc_id,
       file_path AS path, message,
       (5 - list_count([tenant, kind, file_path, file_path, message]))::INT AS null_fields
FROM file_records
"""

RETRIEVABLE_ARTICLES = """
SELECT true AS source_enabled, article_id, title, view_count, topic, body FROM articles
UNION ALL SELECT false, article_id, title, view_count, NULL, NULL FROM articles
"""
