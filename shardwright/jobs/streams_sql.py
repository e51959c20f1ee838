"""DuckDB reference queries that compute the final results of the streaming jobs in a single batch."""

from shardwright.jobs.shared_sql import CATALOG_CTES, REPORT_CTES, shard_sql, tokens_sql

FINAL_DOCUMENTS = f"""
WITH {REPORT_CTES}
SELECT shard, doc_id, seq, file_path AS path, size_kb, count(*) OVER w AS versions
FROM reports WHERE size_ok WINDOW w AS (PARTITION BY shard, doc_id) QUALIFY seq = max(seq) OVER w
"""

FINAL_DICTIONARY = f"""
WITH once AS (
    SELECT DISTINCT seq, received_at, {shard_sql("tenant", 4)} AS shard, message FROM late_records)
SELECT shard, term, count(DISTINCT seq) AS doc_freq, count(*) AS total_tf,
       min(received_at) AS first_received
FROM (SELECT *, unnest({tokens_sql("message")}) AS term FROM once) GROUP BY shard, term
"""

DAILY_COUNTS = f"""
WITH {REPORT_CTES}
SELECT received_utc::DATE AS received_day, count(*) AS row_count,
       count(*) FILTER (record_id IS NULL) AS missing_ids,
       count(*) FILTER (outcome = 'malformed') AS malformed_times,
       count(*) FILTER (outcome = 'impossible') AS impossible_times,
       count(*) FILTER (epoch_us(received_at) - epoch_us(seen_at) > 86400000000) AS late_rows
FROM reports GROUP BY received_day
"""

FINAL_CATALOGS = f"""
WITH {CATALOG_CTES}
SELECT repo_id, index_name, index_id, snapshot_uuid, manifest_id FROM (
    SELECT * FROM staged_indices SEMI JOIN staged_snapshots USING (manifest_id)
    UNION ALL BY NAME SELECT * FROM current_indices)
SEMI JOIN sound USING (repo_id)
QUALIFY row_number() OVER (PARTITION BY repo_id, index_name ORDER BY manifest_id DESC NULLS LAST) = 1
"""
