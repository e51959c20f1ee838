"""DuckDB reference queries for the search jobs. They scan the articles directly, without an index."""

from shardwright.jobs.shared_sql import shard_sql, terms_sql, tokens_sql

_WORD_CTES = f"""
bodies AS (SELECT article_id, {tokens_sql("body")} AS words FROM articles),
counts AS (
    SELECT article_id, term, length, count(*) AS tf
    FROM (SELECT article_id, unnest(words) AS term, len(words) AS length FROM bodies) GROUP BY ALL),
dictionary AS (SELECT term, count(*) AS doc_freq FROM counts GROUP BY term),
wanted AS (SELECT search_id, unnest({terms_sql("query_text")}) AS term FROM saved_searches),
hits AS (SELECT DISTINCT search_id, article_id FROM wanted JOIN counts USING (term))"""

_SCORE_CTES = f"""
{_WORD_CTES},
filled AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM bodies WHERE len(words) > 0),
scores AS (
    SELECT search_id, article_id,
           sum(ln(1 + ((SELECT n FROM filled) - doc_freq + 0.5) / (doc_freq + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT mean FROM filled)))) AS score
    FROM wanted JOIN counts USING (term) JOIN dictionary USING (term)
    GROUP BY search_id, article_id)"""

BOOLEAN_HITS = f"""
WITH texts AS (SELECT article_id, {tokens_sql("title")} || {tokens_sql("body")} AS words FROM articles),
tokens AS (SELECT article_id, unnest(words) AS term FROM texts),
searches AS (
    SELECT search_id, {terms_sql("query_text")} AS wanted, {terms_sql("excluded_text")} AS unwanted
    FROM saved_searches),
barred AS (
    SELECT search_id, article_id
    FROM (SELECT search_id, unnest(unwanted) AS term FROM searches) JOIN tokens USING (term))
SELECT search_id, article_id, count(*) AS occurrences
FROM (SELECT search_id, len(wanted) AS needed, unnest(wanted) AS term FROM searches)
JOIN tokens USING (term) ANTI JOIN barred USING (search_id, article_id)
GROUP BY search_id, article_id, needed HAVING count(DISTINCT term) = needed
"""

PHRASE_HITS = f"""
WITH {_WORD_CTES},
tokens AS MATERIALIZED (
    SELECT article_id, unnest(words) AS term, unnest(range(len(words))) AS place FROM bodies),
phrases AS (SELECT search_id, {tokens_sql("query_text")} AS phrase FROM saved_searches),
expected AS (
    SELECT search_id, article_id, place AS start, len(phrase) AS needed, unnest(phrase) AS term,
           unnest(range(place, place + len(phrase))) AS place
    FROM phrases JOIN tokens ON term = phrase[1]),
found AS (
    SELECT search_id, article_id, start FROM expected JOIN tokens USING (article_id, place, term)
    GROUP BY search_id, article_id, start, needed HAVING count(*) = needed)
SELECT search_id, article_id, count(*) AS occurrences, min(start)::INT AS first_position
FROM found GROUP BY search_id, article_id
"""

TOP_HITS = f"""
WITH {_SCORE_CTES}
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, article_id)::INT
           AS hit_rank,
       article_id, score
FROM scores QUALIFY hit_rank <= 10
"""

LATEST_SITE_HITS = f"""
WITH {_WORD_CTES}
SELECT search_id,
       row_number() OVER (PARTITION BY search_id
                          ORDER BY published_on DESC NULLS LAST, article_id)::INT AS hit_rank,
       {shard_sql("site", 8)} AS shard, article_id, published_on, title
FROM hits JOIN saved_searches USING (search_id) JOIN articles USING (article_id, site)
QUALIFY hit_rank <= 10
"""

FILTER_TOTALS = """
SELECT search_id, count(article_id) AS hits, min(view_count) AS lowest_views,
       max(view_count) AS highest_views, max(published_on) AS newest
FROM saved_searches s LEFT JOIN articles a
  ON (s.site IS NULL OR a.site = s.site) AND (min_views IS NULL OR view_count >= min_views)
 AND (max_views IS NULL OR view_count <= max_views)
GROUP BY search_id
"""

FACET_COUNTS = f"""
WITH {_WORD_CTES},
buckets AS (
    SELECT search_id, rating, unnest(['topic', 'month']) AS facet,
           unnest([topic, strftime(published_on, '%Y-%m')]) AS bucket
    FROM hits JOIN articles USING (article_id))
SELECT search_id, facet, bucket, count(*) AS hits, avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM buckets GROUP BY ALL
"""

COMPLETIONS = f"""
WITH {_WORD_CTES},
prefixes AS (
    SELECT DISTINCT left(term, unnest([1, 2, 3, 4])) AS prefix, term, doc_freq FROM dictionary)
SELECT prefix,
       row_number() OVER (PARTITION BY prefix ORDER BY doc_freq DESC, term)::INT AS term_rank,
       term, doc_freq
FROM prefixes QUALIFY term_rank <= 5
"""

# DuckDB computes edit distance in bytes, so each pair's code points are first mapped to single-byte characters.
SPELLING_SUGGESTIONS = f"""
WITH {_WORD_CTES},
pairs AS (
    SELECT query_term, term, doc_freq,
           list_distinct(string_split(query_term || term, '')) AS letters,
           array_to_string(letters, '') AS wide,
           array_to_string(list_transform(range(len(letters)), lambda n: chr(n::INT + 1)), '') AS narrow
    FROM (SELECT DISTINCT term AS query_term FROM wanted) JOIN dictionary
      ON left(query_term, 1) = left(term, 1) AND abs(length(query_term) - length(term)) <= 2),
measured AS (
    SELECT *, levenshtein(translate(query_term, wide, narrow), translate(term, wide, narrow))::INT AS distance
    FROM pairs)
SELECT query_term,
       row_number() OVER (PARTITION BY query_term ORDER BY distance, doc_freq DESC, term)::INT AS suggestion_rank,
       term AS suggestion, distance, doc_freq
FROM measured WHERE distance BETWEEN 1 AND 2 QUALIFY suggestion_rank <= 5
"""

RANKING_QUALITY = f"""
WITH {_SCORE_CTES},
pairs AS (
    SELECT search_id, article_id, avg(relevant::INT) > 0.5 AS good
    FROM relevance_labels SEMI JOIN saved_searches USING (search_id)
    SEMI JOIN articles USING (article_id)
    WHERE relevant IS NOT NULL GROUP BY search_id, article_id),
ranked AS (
    SELECT search_id, good, row_number() OVER w AS place, sum(good::INT) OVER w AS found
    FROM pairs LEFT JOIN scores USING (search_id, article_id)
    WINDOW w AS (PARTITION BY search_id ORDER BY round(coalesce(score, 0), 6) DESC, article_id))
SELECT search_id, count(*) AS judged, count(*) FILTER (good) AS relevant_count,
       count(*) FILTER (good AND place <= 10) / 10 AS precision_at_10,
       coalesce(avg(found / place) FILTER (good), 0) AS average_precision,
       coalesce(max(1 / place) FILTER (good), 0) AS reciprocal_rank
FROM ranked GROUP BY search_id
"""

# Training examples for the field weights: each relevance label with the fraction of query terms in each field.
MATCH_RATIOS = f"""
SELECT relevant,
       len(list_intersect(wanted, {terms_sql("title")})) / greatest(len(wanted), 1) AS title_share,
       len(list_intersect(wanted, {terms_sql("body")})) / greatest(len(wanted), 1) AS body_share
FROM relevance_labels JOIN articles USING (article_id)
JOIN (SELECT search_id, {terms_sql("query_text")} AS wanted FROM saved_searches) USING (search_id)
WHERE relevant IS NOT NULL
"""

DEFAULT_FIELD_HITS = f"""
WITH texts AS (
    SELECT 'title' AS default_field, article_id, title AS text FROM articles
    UNION ALL
    SELECT '_all', article_id, concat_ws(' ', site, topic, published_on, view_count, title, body) FROM articles),
tokens AS (SELECT default_field, article_id, unnest({tokens_sql("text")}) AS term FROM texts),
wanted AS (SELECT search_id, unnest({terms_sql("query_text")}) AS term FROM saved_searches)
SELECT index_name, search_id, default_field, count(DISTINCT article_id) AS hits, count(article_id) AS occurrences
FROM (FROM saved_searches, (VALUES ('headlines', 'title'), ('everything', '_all')) i(index_name, default_field))
LEFT JOIN (FROM wanted JOIN tokens USING (term)) USING (search_id, default_field)
GROUP BY ALL
"""
