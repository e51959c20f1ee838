"""Brute-force DuckDB reference queries that compute the expected results of some jobs for testing."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT DISTINCT * FROM placed)
), hits AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM runs doc JOIN runs item ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
    WHERE doc.kind = 'document' AND item.kind = 'item' AND len(item.run) = least(item.n_words, 13)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals ON id = doc_id
WHERE kind = 'document'
"""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY shingle IS NOT NULL AND (place < n_words OR n_words = 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other
      ON one.shingle = other.shingle AND 5 * least(one.size, other.size) >= 4 * greatest(one.size, other.size)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

SIMILAR_VECTOR_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id AS source, other.vec_id AS target
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, target FROM reached JOIN links ON other = source
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
