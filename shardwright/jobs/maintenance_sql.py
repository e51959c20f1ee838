"""DuckDB SQL queries that compute each maintenance job's expected result as a full rebuild from source."""

from shardwright.jobs.shared_sql import (
    DELIVERY_CTES,
    REPORT_CTES,
    shard_sql,
    terms_sql,
    tokens_sql,
    parse_integer_sql,
)

REBUILT_DICTIONARY = f"""
WITH {DELIVERY_CTES}
SELECT term, count(DISTINCT doc_id) AS doc_freq, count(*) AS total_tf
FROM (SELECT doc_id, unnest({tokens_sql("message")}) AS term FROM winners WHERE generation = 1)
GROUP BY term
"""

CHANGED_REPORTS = f"""
WITH {DELIVERY_CTES},
alive AS (SELECT * FROM winners WHERE kind IS DISTINCT FROM 'deleted'),
compared AS (
    SELECT doc_id,
           CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',', if(o.file_path IS DISTINCT FROM n.file_path, 'file_path', NULL),
                          if(o.kind IS DISTINCT FROM n.kind, 'kind', NULL),
                          if(o.message IS DISTINCT FROM n.message, 'message', NULL),
                          if(o.tenant IS DISTINCT FROM n.tenant, 'tenant', NULL)) AS fields
    FROM (FROM alive WHERE generation = 0) o FULL JOIN (FROM alive WHERE generation = 1) n
    USING (doc_id))
SELECT doc_id, change, if(change = 'changed', fields, NULL) AS changed_fields
FROM compared WHERE change != 'changed' OR fields != ''
"""

RESHARDED_REPORTS = f"""
WITH {REPORT_CTES},
ids AS (
    SELECT doc_id, max(seq) AS seq, (count(DISTINCT shard) - 1)::INT AS copies_dropped
    FROM reports GROUP BY doc_id)
SELECT doc_id, {shard_sql("doc_id", 5)} AS new_shard, shard AS old_shard, seq, file_path AS path,
       copies_dropped
FROM ids JOIN reports USING (doc_id, seq)
"""

RETYPED_REPORTS = f"""
SELECT seq, {parse_integer_sql("size_text", "BIGINT")} AS size_kb, kind,
       len({terms_sql("file_path")})::INT AS path_terms
FROM file_records WHERE size_text IS NULL OR size_kb IS NOT NULL
"""

QUARTERLY_SIZES = f"""
WITH {REPORT_CTES},
monthly AS (
    SELECT 'records-' || year(received_utc) || '-q' || quarter(received_utc) AS index_name,
           month(received_utc) AS month_no, doc_id, seq, {terms_sql("message")} AS words
    FROM reports QUALIFY seq = max(seq) OVER (PARTITION BY index_name, month_no, doc_id)),
marked AS (SELECT *, seq = max(seq) OVER (PARTITION BY index_name, doc_id) AS wins FROM monthly)
SELECT index_name, count(DISTINCT month_no)::INT AS months, count(*) AS documents_in,
       count(*) FILTER (wins) AS documents, (sum(len(words)) FILTER (wins))::BIGINT AS postings,
       len(list_distinct(flatten(list(words) FILTER (wins)))) AS terms
FROM marked GROUP BY index_name
"""

SHARDS_AFTER_DELETION = f"""
WITH docs AS (
    SELECT {shard_sql("tenant", 8)} AS shard, {terms_sql("file_path")} AS words,
           list_contains(words, 'copy') OR kind IS NOT DISTINCT FROM 'deleted' AS doomed
    FROM file_records)
SELECT s.shard::INT AS shard, count(doomed) AS documents_before, count(*) FILTER (doomed) AS deleted,
       count(*) FILTER (NOT doomed) AS documents_after,
       coalesce(sum(len(words)) FILTER (NOT doomed), 0)::BIGINT AS postings_after,
       coalesce(len(list_distinct(flatten(list(words) FILTER (NOT doomed)))), 0) AS terms_after
FROM range(8) s(shard) LEFT JOIN docs ON docs.shard = s.shard GROUP BY s.shard
"""

SEARCHABLE_BODIES = f"""
SELECT article_id, len(words) AS token_count,
       coalesce(array_to_string(words, ' '), '') AS recovered_text
FROM (SELECT article_id, {tokens_sql("body")} AS words FROM articles)
"""

EXPORTED_ARTICLES = "SELECT 'articles' AS index_name, article_id, title, published_on, view_count FROM articles"

# Excludes file counts because they depend on the cluster.
OPTIMIZED_CONTENTS = f"""
WITH docs AS (SELECT {shard_sql("tenant", 4)} AS shard, {terms_sql("file_path")} AS words FROM file_records)
SELECT s.shard::INT AS shard, count(words) AS n_docs, coalesce(sum(len(words)), 0)::BIGINT AS n_postings,
       len(list_distinct(flatten(list(words)))) AS n_terms
FROM range(4) s(shard) LEFT JOIN docs ON docs.shard = s.shard GROUP BY s.shard
"""

# Excludes the file count because it is only guaranteed to fall within a range.
COMPACTED_CONTENTS = f"""
WITH {REPORT_CTES}
SELECT shard, count(DISTINCT date_trunc('month', received_utc)) AS pieces_before,
       count(*) AS documents, min(seq) AS min_seq, max(seq) AS max_seq,
       coalesce(sum(length(message)), 0)::BIGINT AS message_chars
FROM reports GROUP BY shard
"""
