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
  SELECT instance, snapshot_ts, count(*) AS points,
    list_sort(list(DISTINCT md5(name || chr(2) || attrs || chr(2) || value::VARCHAR))) AS content
  FROM all_points GROUP BY 1, 2
),
joined AS (
  SELECT k.instance, k.snapshot_ts, coalesce(p.points, 0) AS points, coalesce(p.content, []) AS content
  FROM keys k LEFT JOIN per_snapshot p ON p.instance = k.instance AND p.snapshot_ts = k.snapshot_ts
)
SELECT instance, snapshot_ts, points,
  coalesce(content <> lag(content) OVER (PARTITION BY instance ORDER BY snapshot_ts), true) AS changed
FROM joined
