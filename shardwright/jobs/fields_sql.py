"""DuckDB SQL queries that compute the expected results of the array, struct and typed-field jobs."""

from shardwright.jobs.shared_sql import shard_sql, tokens_sql, parse_integer_sql
from shardwright.jobs.sizing_sql import NARROWEST_TYPES

PRODUCT_TERMS = f"""
WITH listed AS (SELECT seq, unnest(offers, recursive := true) FROM products),
offered AS (SELECT *, {parse_integer_sql("stock", "INT")} AS number FROM listed),
exact AS (
    SELECT seq, 'tags' AS field, unnest(tags) AS term FROM products
    UNION ALL SELECT seq, 'maker.name', maker.name FROM products
    UNION ALL SELECT seq, 'maker.address.city', maker.address.city FROM products
    UNION ALL SELECT seq, 'offers.shop', shop FROM offered
    UNION ALL SELECT seq, 'offers.stock', number::VARCHAR FROM offered),
elements AS (
    SELECT seq, {tokens_sql("note")} AS words, row_number() OVER (PARTITION BY seq ORDER BY place) - 1 AS earlier
    FROM (SELECT seq, unnest(notes) AS note, generate_subscripts(notes, 1) AS place FROM products)
    WHERE note IS NOT NULL),
tokens AS (
    SELECT seq, term, (100 * earlier + row_number() OVER (PARTITION BY seq ORDER BY earlier, place) - 1)::INT AS spot
    FROM (SELECT seq, earlier, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM elements)),
terms AS (
    SELECT seq, 'notes' AS field, term, count(*) AS tf, list(spot ORDER BY spot) AS positions FROM tokens GROUP BY ALL
    UNION ALL SELECT seq, field, term, count(*), NULL FROM exact WHERE term IS NOT NULL GROUP BY seq, field, term)
SELECT terms.*, shard
FROM terms JOIN (SELECT seq, {shard_sql("seller", 4)} AS shard FROM products) USING (seq)
WHERE seq NOT IN (SELECT seq FROM offered WHERE stock IS NOT NULL AND number IS NULL)
"""

TYPED_RELEASES = r"""
WITH matched AS (
    SELECT *, regexp_extract(released_text,
        '^(\d{4})(?:-(\d\d)(?:-(\d\d)(?:T(\d\d:\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|([+-])(\d\d):(\d\d))?)?)?)?$',
        ['y', 'm', 'd', 'clock', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM products),
parts AS (
    SELECT *, try(make_date(p.y::INT, coalesce(nullif(p.m, '')::INT, 1), coalesce(nullif(p.d, '')::INT, 1))) AS on_day,
           ('0' || left(p.clock, 2))::INT AS h, ('0' || right(p.clock, 2))::INT AS m, ('0' || p.s)::INT AS s,
           ('0' || p.zone_m)::INT AS zone_m, ('0' || p.zone_h)::INT * 60 + zone_m AS shift
    FROM matched),
timed AS (
    SELECT *, CASE
        WHEN p.y = '' THEN if(regexp_full_match(released_text, '-?\d{1,18}'), TRY_CAST(released_text AS BIGINT), NULL)
        WHEN h < 24 AND greatest(m, s, zone_m) < 60 AND shift <= 18 * 60
        THEN epoch_ms(on_day) + ((h * 60 + m - if(p.sign = '-', -shift, shift)) * 60 + s) * 1000
             + left(p.fraction || '000', 3)::INT END AS released_ms
    FROM parts)
SELECT seq, released_text IS NULL OR released_ms IS NOT NULL AS accepted,
       if(accepted, active_text NOT IN ('false', 'off', 'no', '0', ''), NULL) AS active, released_ms
FROM timed
"""

INFERRED_VALUES = f"""
WITH cells AS (
    SELECT doc_seq, partition_no AS shard, e.field, e.content
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM prepared_docs)
    QUALIFY row_number() OVER (PARTITION BY doc_seq, e.field ORDER BY place DESC) = 1)
SELECT doc_seq, field, shard, mapped_type,
       CASE WHEN mapped_type IN ('integer', 'long') THEN TRY_CAST(content AS BIGINT)
            WHEN mapped_type = 'boolean' THEN (content = 'true')::BIGINT
            WHEN mapped_type = 'date' THEN epoch_ms(TRY_CAST(content AS DATE)) END AS v_long,
       if(mapped_type = 'double', TRY_CAST(content AS DOUBLE), NULL) AS v_double,
       if(mapped_type = 'string', content, NULL) AS v_string
FROM cells JOIN ({NARROWEST_TYPES}) USING (field) WHERE content IS NOT NULL
"""
