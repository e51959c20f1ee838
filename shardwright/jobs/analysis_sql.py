"""DuckDB reference queries for the analysis jobs."""

from shardwright.jobs.shared_sql import shard_sql, tokens_sql

_UNNEST_TOKENS = (
    "unnest(words) AS term, (generate_subscripts(words, 1) - 1)::INT AS token_position"
)

_TOKEN_CTES = f"""
sharded AS (SELECT *, {shard_sql("site", 4)} AS shard FROM articles),
texts AS (
    SELECT article_id, shard, 'title' AS field, {tokens_sql("title")} AS words FROM sharded
    UNION ALL SELECT article_id, shard, 'body', {tokens_sql("body")} FROM sharded),
tokens AS (SELECT article_id, shard, field, {_UNNEST_TOKENS} FROM texts)"""

ARTICLE_TOKENS = (
    f"WITH {_TOKEN_CTES} SELECT article_id, field, token_position, term FROM tokens"
)

ARTICLE_TERMS = f"""
WITH {_TOKEN_CTES}
SELECT shard, field, term, count(DISTINCT article_id) AS doc_freq, count(*) AS total_tf
FROM tokens GROUP BY ALL
"""

REPORT_POSTINGS = f"""
WITH sharded AS (SELECT *, {shard_sql("tenant", 8)} AS shard FROM file_records),
texts AS (
    SELECT seq, shard, 'path' AS field, {tokens_sql("file_path")} AS words FROM sharded
    UNION ALL SELECT seq, shard, 'message', {tokens_sql("message")} FROM sharded)
SELECT field, term, seq, shard, count(*) AS tf, list_sort(list(token_position)) AS positions
FROM (SELECT seq, shard, field, {_UNNEST_TOKENS} FROM texts) GROUP BY ALL
"""

CATCH_ALL_TERMS = f"""
WITH texts AS (
    SELECT article_id,
           {tokens_sql("concat_ws(' ', site, topic, published_on, view_count, title, body)")} AS words
    FROM articles)
SELECT article_id, term, count(*) AS tf, min(token_position) AS first_position
FROM (SELECT article_id, {_UNNEST_TOKENS} FROM texts) GROUP BY ALL
"""

ARTICLE_VALUES = f"""
WITH accepted AS (
    SELECT *, {shard_sql("site", 4)} AS shard FROM articles WHERE coalesce(isfinite(rating), true))
SELECT field, article_id, shard, v_long, v_double, v_string FROM (
    SELECT 'site' AS field, *, site AS v_string FROM accepted
    UNION ALL BY NAME SELECT 'topic' AS field, *, topic AS v_string FROM accepted
    UNION ALL BY NAME SELECT 'view_count' AS field, *, view_count AS v_long FROM accepted
    UNION ALL BY NAME SELECT 'rating' AS field, *, rating AS v_double FROM accepted
    UNION ALL BY NAME
    SELECT 'published_on' AS field, *, epoch_ms(published_on) AS v_long FROM accepted)
WHERE v_long IS NOT NULL OR v_double IS NOT NULL OR v_string IS NOT NULL
"""

FIELD_STATISTICS = f"""
WITH {_TOKEN_CTES},
lengths AS (
    SELECT shard, field, count(*) AS documents, count(*) FILTER (len(words) > 0) AS doc_count,
           sum(len(list_distinct(words)))::BIGINT AS sum_doc_freq,
           sum(len(words))::BIGINT AS sum_total_tf
    FROM texts GROUP BY ALL),
vocabulary AS (
    SELECT shard, field, count(*) AS terms, first(term ORDER BY n DESC, term) AS top_term
    FROM (SELECT shard, field, term, count(*) AS n FROM tokens GROUP BY ALL) GROUP BY ALL)
SELECT shard, field, documents, doc_count, coalesce(terms, 0) AS terms, sum_doc_freq, sum_total_tf,
       sum_total_tf / nullif(doc_count, 0) AS avg_length, top_term
FROM lengths LEFT JOIN vocabulary USING (shard, field)
"""
