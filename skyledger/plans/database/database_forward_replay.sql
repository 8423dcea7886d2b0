-- with: db
keys AS (
  SELECT instance, snapshot_ts FROM db_server_stats UNION SELECT instance, snapshot_ts FROM db_sessions
  UNION SELECT instance, snapshot_ts FROM db_table_stats UNION SELECT instance, snapshot_ts FROM db_statement_stats
),
all_points AS (
  SELECT instance, snapshot_ts, 'supabase.db.size_bytes' AS name, 'db_name=' || db_name AS attrs, size_bytes::DOUBLE AS value FROM server
  UNION ALL SELECT instance, snapshot_ts, CASE WHEN state = 'total' THEN 'supabase.connections.total' ELSE 'supabase.connections.by_state' END,
    CASE WHEN state = 'total' THEN '' ELSE 'state=' || state END, sessions::DOUBLE FROM conn_all
  UNION ALL SELECT instance, ts, p.name, 'schema=' || schema || chr(1) || 'table_name=' || table_name, p.value FROM table_points
  UNION ALL SELECT instance, snapshot_ts, unnest(['supabase.bgwriter.checkpoints_timed', 'supabase.bgwriter.checkpoints_req', 'supabase.bgwriter.buffers_checkpoint', 'supabase.bgwriter.buffers_clean', 'supabase.bgwriter.buffers_backend', 'supabase.bgwriter.buffers_alloc']),
    '', unnest([checkpoints_timed, checkpoints_req, buffers_checkpoint, buffers_clean, buffers_backend, buffers_alloc])::DOUBLE FROM server
  UNION ALL SELECT instance, ts, p.name, 'query=' || query, p.value FROM stmt_points
),
per_snapshot AS (
  SELECT k.instance, k.snapshot_ts, count(p.name) AS points, hour(timezone('UTC', k.snapshot_ts)) <> 12 AS ok,
    list_sort(list(DISTINCT md5(name || chr(2) || attrs || chr(2) || value::VARCHAR)) FILTER (WHERE name IS NOT NULL)) AS content
  FROM keys k LEFT JOIN all_points p ON p.instance = k.instance AND p.snapshot_ts = k.snapshot_ts GROUP BY 1, 2
),
decided AS (
  SELECT s.*, s.points > 0 AND (
      SELECT arg_max(o.content, o.snapshot_ts) FROM per_snapshot o
      WHERE o.instance = s.instance AND o.snapshot_ts < s.snapshot_ts AND o.ok AND o.points > 0
    ) IS DISTINCT FROM s.content AS due
  FROM per_snapshot s
)
SELECT snapshot_ts AS run_ts, count(*) FILTER (WHERE due AND ok) AS processed, count(*) FILTER (WHERE due AND NOT ok) AS failed,
  count(*) FILTER (WHERE NOT due) AS skipped, coalesce(sum(points) FILTER (WHERE due AND ok), 0)::BIGINT AS sent,
  coalesce(sum(points) FILTER (WHERE due AND NOT ok), 0)::BIGINT AS unsent,
  coalesce(sum(ceil(points / 2000)) FILTER (WHERE due), 0)::BIGINT AS payloads
FROM decided GROUP BY snapshot_ts
