"""DuckDB SQL queries that compute the expected results of the catalog jobs."""

from shardwright.jobs.shared_sql import CATALOG_CTES, index_rows_sql

_MERGE_CTES = f"""
{CATALOG_CTES},
publishing AS (
    SELECT repo_id, coalesce(latest_generation + 1, 0) AS next_generation
    FROM sound JOIN manifests USING (repo_id)
    GROUP BY repo_id, latest_generation HAVING bool_and(usable) AND sum(len(snapshots)) > 0),
merged_snapshots AS (
    SELECT * FROM (
        SELECT *, 'staged' AS origin FROM staged_snapshots
        UNION ALL BY NAME SELECT *, 'existing' AS origin FROM current_snapshots)
    JOIN publishing USING (repo_id)),
merged_indices AS (
    SELECT * FROM (
        SELECT *, 'staged' AS origin FROM staged_indices
        UNION ALL BY NAME SELECT *, 'existing' AS origin FROM current_indices)
    JOIN publishing USING (repo_id)
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, index_name ORDER BY origin DESC, folder, manifest_id DESC) = 1)"""

MANIFEST_ENTRIES = f"""
WITH {CATALOG_CTES}
SELECT manifest_id, index_name, m.repo_id,
       CASE WHEN NOT m.usable THEN 'unusable' WHEN index_name IS NULL THEN 'empty' ELSE 'ok' END
           AS status,
       index_id, snapshot_name, snapshot_uuid, len(m.snapshots)::INT AS listed_snapshots
FROM manifests m LEFT JOIN staged_indices USING (manifest_id)
"""

STAGED_SHARDS = f"""
WITH {CATALOG_CTES},
shards AS (
    SELECT *, unnest(range(shard_count))::INT AS shard, 'to_resolve/' || folder || '/indices/' AS base
    FROM staged_indices),
files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS place,
           regexp_matches(file_path, '/snap-[^/]*$') AS is_snapshot
    FROM snapshot_files),
counted AS (
    SELECT manifest_id, index_name, shard, index_id, snapshot_uuid, base,
           count(f.file_path) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           coalesce(bool_or(is_snapshot), false) AS has_snapshot
    FROM shards s LEFT JOIN files f
      ON f.repo_id = s.repo_id AND place IN (base || shard, base || index_id || '/' || shard)
    GROUP BY ALL)
SELECT * EXCLUDE (base),
       bool_and(has_snapshot) OVER (PARTITION BY manifest_id, index_name) AS complete,
       if(complete, base || index_id || '/' || shard, NULL) AS target_dir
FROM counted
"""

MERGED_SNAPSHOT_LISTS = f"""
WITH {_MERGE_CTES}
SELECT repo_id,
       (row_number() OVER (PARTITION BY repo_id
                           ORDER BY origin DESC, folder, manifest_id DESC, place) - 1)::INT AS ordinal,
       snapshot_name, snapshot_uuid, origin
FROM merged_snapshots
"""

MERGED_INDEX_ENTRIES = f"""
WITH {_MERGE_CTES} SELECT repo_id, index_name, index_id, manifest_id FROM merged_indices
"""

PUBLISHED_INDICES = f"""
WITH {_MERGE_CTES}
SELECT repo_id, index_name, next_generation AS generation, index_id, snapshot_uuid, origin,
       catalog_snapshots
FROM merged_indices
JOIN (SELECT repo_id, count(*) AS catalog_snapshots FROM merged_snapshots GROUP BY ALL) USING (repo_id)
"""

REPOSITORIES_AFTER_RESTART = f"""
WITH {CATALOG_CTES},
pending AS (
    SELECT DISTINCT repo_id, manifest_id
    FROM staged_snapshots ANTI JOIN current_snapshots USING (repo_id, snapshot_uuid)
    WHERE snapshot_uuid IS NOT NULL),
entries AS (
    SELECT repo_id, index_name FROM current_indices
    UNION ALL SELECT repo_id, index_name FROM staged_indices SEMI JOIN pending USING (manifest_id)
    UNION ALL SELECT repo_id, NULL FROM current_snapshots
    UNION ALL SELECT repo_id, NULL FROM staged_snapshots SEMI JOIN pending USING (manifest_id)),
sizes AS (
    SELECT repo_id, count(DISTINCT index_name) AS n_indices, count(*) - count(index_name) AS n_listed
    FROM entries GROUP BY repo_id),
decided AS (
    SELECT *, CASE WHEN repo_id NOT IN (SELECT repo_id FROM sound)
                     OR repo_id IN (SELECT repo_id FROM manifests WHERE NOT usable) THEN 'failed'
                   WHEN repo_id IN (SELECT repo_id FROM pending) THEN 'published'
                   ELSE 'unchanged' END AS status
    FROM repositories)
SELECT repo_id, status,
       if(status = 'published', coalesce(latest_generation + 1, 0), latest_generation) AS generation,
       if(status = 'failed', NULL, coalesce(n_indices, 0)) AS index_count,
       if(status = 'failed', NULL, coalesce(n_listed, 0)) AS snapshot_count
FROM decided LEFT JOIN sizes USING (repo_id)
"""

EXPIRED_INDICES = f"""
WITH {CATALOG_CTES},
expired AS (
    SELECT repo_id, index_name, left(index_name, -11) AS series, index_id,
           generation + 1 AS new_generation
    FROM current_indices WHERE regexp_matches(index_name, '-[0-9]{{4}}[.][0-9]{{2}}[.][0-9]{{2}}$')
    QUALIFY row_number() OVER (PARTITION BY repo_id, series ORDER BY index_name DESC) > 3)
SELECT e.*, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM expired e LEFT JOIN snapshot_files f
  ON f.repo_id = e.repo_id AND starts_with(file_path, 'indices/' || index_id || '/')
GROUP BY ALL
"""

INDEX_CHANGES = f"""
WITH {CATALOG_CTES},
taken AS (
    SELECT c.*, lag(generation) OVER w AS previous_generation, lead(generation) OVER w AS successor
    FROM catalogs c JOIN repositories USING (repo_id)
    WHERE usable AND generation <= latest_generation
    WINDOW w AS (PARTITION BY repo_id ORDER BY generation)),
entries AS ({index_rows_sql("taken")}),
earlier AS (
    SELECT repo_id, successor AS generation, index_name, index_id AS old_index_id, true AS was_there
    FROM entries WHERE successor IS NOT NULL),
later AS (
    SELECT repo_id, generation, index_name, index_id AS new_index_id, true AS is_there FROM entries),
compared AS (SELECT * FROM earlier FULL JOIN later USING (repo_id, generation, index_name))
SELECT repo_id, generation, index_name, previous_generation,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed'
            ELSE 'replaced' END AS change,
       old_index_id, new_index_id
FROM compared JOIN taken USING (repo_id, generation)
WHERE change != 'replaced' OR old_index_id IS DISTINCT FROM new_index_id
"""

DANGLING_SNAPSHOTS = f"""
WITH {CATALOG_CTES},
listed AS (
    SELECT repo_id, snapshot_uuid, first(snapshot_name ORDER BY place) AS snapshot_name,
           count(*) AS times_listed
    FROM current_snapshots WHERE snapshot_uuid IS NOT NULL GROUP BY repo_id, snapshot_uuid)
SELECT l.*, count(i.index_name) AS index_count
FROM listed l LEFT JOIN current_indices i
  ON i.repo_id = l.repo_id AND list_contains(i.uuids, l.snapshot_uuid)
GROUP BY ALL HAVING index_count = 0 OR times_listed > 1
"""

CONNECTED_INDICES = f"""
WITH RECURSIVE {CATALOG_CTES},
members AS MATERIALIZED (SELECT repo_id, index_name, unnest(uuids) AS uuid FROM current_indices),
reach(repo_id, index_name, other) AS (
    SELECT repo_id, index_name, index_name FROM current_indices
    UNION
    SELECT r.repo_id, r.index_name, b.index_name
    FROM reach r JOIN members a ON a.repo_id = r.repo_id AND a.index_name = r.other
    JOIN members b ON b.repo_id = a.repo_id AND b.uuid = a.uuid)
SELECT r.repo_id, r.index_name, min(other) AS group_name, count(DISTINCT other) AS group_indices,
       count(DISTINCT uuid) AS group_snapshots
FROM reach r LEFT JOIN members m ON m.repo_id = r.repo_id AND m.index_name = r.other GROUP BY ALL
"""

ORPHANED_FOLDERS = f"""
WITH {CATALOG_CTES},
entries AS ({index_rows_sql("catalogs")}),
folders AS (
    SELECT repo_id, generation AS latest, split_part(file_path, '/', 2) AS index_id,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           max(modified_at) AS last_modified
    FROM snapshot_files JOIN current_catalogs USING (repo_id)
    WHERE file_path LIKE 'indices/_%/%' GROUP BY ALL),
named AS (SELECT repo_id, index_id, max(generation) AS last_named FROM entries GROUP BY ALL),
staged AS (SELECT DISTINCT repo_id, index_id, true AS is_staged FROM staged_indices)
SELECT repo_id, index_id,
       CASE WHEN is_staged OR last_named > latest THEN 'pending'
            WHEN last_named < latest THEN 'superseded' ELSE 'orphan' END AS state,
       file_count, total_bytes, last_modified
FROM folders ANTI JOIN current_indices USING (repo_id, index_id)
LEFT JOIN named USING (repo_id, index_id) LEFT JOIN staged USING (repo_id, index_id)
"""

RESTORABLE_INDICES = f"""
WITH {CATALOG_CTES},
files AS (SELECT *, string_split(file_path, '/') AS parts FROM snapshot_files),
counted AS (
    SELECT i.repo_id, index_name, index_id, snapshot_uuid,
           count(DISTINCT parts[3])::INT AS shard_folders,
           (count(*) FILTER (parts[4] = 'snap-' || snapshot_uuid || '.dat'))::INT AS ready_shards,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(parts[3]::DOUBLE) AS last_shard
    FROM current_indices i LEFT JOIN files f
      ON f.repo_id = i.repo_id AND parts[2] = index_id AND len(parts) = 4 AND parts[1] = 'indices'
     AND regexp_full_match(parts[3], '0|[1-9][0-9]*')
    GROUP BY ALL)
SELECT c.* EXCLUDE (last_shard),
       shard_folders > 0 AND last_shard = shard_folders - 1 AND ready_shards = shard_folders
           AND f.file_path IS NOT NULL AS restorable
FROM counted c LEFT JOIN snapshot_files f
  ON f.repo_id = c.repo_id AND f.file_path = 'snap-' || snapshot_uuid || '.dat'
"""

GROWTH_FORECASTS = """
WITH daily AS (
    SELECT repo_id, timezone('UTC', modified_at)::DATE AS day, sum(size_bytes) AS added
    FROM snapshot_files GROUP BY ALL),
points AS (
    SELECT *, day - max(day) OVER (PARTITION BY repo_id) - 30 AS x,
           sum(added) OVER (PARTITION BY repo_id ORDER BY day) AS y
    FROM daily)
SELECT repo_id, count(*)::INT AS days, max(day) AS last_day, sum(added)::BIGINT AS total_bytes,
       if(count(*) > 1, regr_slope(y, x), NULL) AS bytes_per_day,
       if(count(*) > 1, regr_intercept(y, x), NULL) AS forecast_bytes
FROM points GROUP BY repo_id
"""

STAGED_ENTRIES = """
WITH split AS (
    SELECT *, string_split(file_path, '/') AS steps,
           if(steps[1] = 'to_resolve' AND len(steps) > 2, nullif(steps[2], ''), NULL) AS folder,
           if(folder IS NULL, steps, steps[3:]) AS rest
    FROM snapshot_files),
entries AS (
    SELECT repo_id, folder, CASE WHEN rest[1] = 'indices' AND len(rest) > 1 THEN 'indices/' || rest[2]
                                 WHEN len(rest) = 1 AND ends_with(rest[1], '.dat') THEN rest[1] END AS entry,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM split GROUP BY ALL)
SELECT own.*, CASE WHEN bool_or(other.folder IS NULL) THEN 'exists' WHEN bool_or(other.folder < own.folder) THEN 'taken'
                   ELSE 'move' END AS state
FROM entries own JOIN entries other USING (repo_id, entry) WHERE own.folder IS NOT NULL GROUP BY ALL
"""
