server AS (
  SELECT DISTINCT ON (instance, snapshot_ts) * FROM db_server_stats
),
conn_states AS (
  SELECT instance, snapshot_ts,
    CASE WHEN state = 'active' THEN 'active' WHEN state = 'idle' THEN 'idle'
         WHEN state = 'idle in transaction' THEN 'idle_in_transaction'
         WHEN state = 'idle in transaction (aborted)' THEN 'idle_in_transaction_aborted'
         WHEN state IS NULL THEN 'unknown' ELSE 'other' END AS state,
    count(*) AS sessions
  FROM db_sessions WHERE datname = 'postgres' GROUP BY 1, 2, 3
),
conn_all AS (
  SELECT * FROM conn_states
  UNION ALL SELECT instance, snapshot_ts, 'total', count(*) FILTER (WHERE datname = 'postgres') FROM db_sessions GROUP BY 1, 2
),
slow AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instance, snapshot_ts ORDER BY mean_exec_time DESC, query, calls DESC,
      total_exec_time DESC, rows DESC, shared_blks_hit DESC, shared_blks_read DESC)::INTEGER AS rank
    FROM (SELECT DISTINCT * FROM db_statement_stats) WHERE NOT contains(query, 'pg_stat')
  ) WHERE rank <= 20
),
stmt_points AS (
  SELECT instance, snapshot_ts AS ts, rank, replace(substr(coalesce(query, ''), 1, 200), chr(10), ' ') AS query,
    unnest([
      {'name': 'supabase.statements.mean_exec_time_ms', 'type': 'gauge', 'value': mean_exec_time::DOUBLE},
      {'name': 'supabase.statements.calls', 'type': 'count', 'value': calls::DOUBLE},
      {'name': 'supabase.statements.rows', 'type': 'count', 'value': rows::DOUBLE},
      {'name': 'supabase.statements.blks_hit', 'type': 'count', 'value': shared_blks_hit::DOUBLE},
      {'name': 'supabase.statements.blks_read', 'type': 'count', 'value': shared_blks_read::DOUBLE}
    ]) AS p
  FROM slow
),
table_points AS (
  SELECT instance, snapshot_ts AS ts, schemaname AS schema, table_name,
    unnest([
      {'name': 'supabase.table.live_rows', 'type': 'gauge', 'interval_ms': NULL::BIGINT, 'value': live_rows::DOUBLE},
      {'name': 'supabase.table.dead_rows', 'type': 'gauge', 'interval_ms': NULL::BIGINT, 'value': dead_rows::DOUBLE},
      {'name': 'supabase.table.total_size_bytes', 'type': 'gauge', 'interval_ms': NULL::BIGINT, 'value': total_size_bytes::DOUBLE},
      {'name': 'supabase.table.rows_inserted', 'type': 'count', 'interval_ms': 3600000::BIGINT, 'value': rows_inserted::DOUBLE},
      {'name': 'supabase.table.rows_updated', 'type': 'count', 'interval_ms': 3600000::BIGINT, 'value': rows_updated::DOUBLE},
      {'name': 'supabase.table.rows_deleted', 'type': 'count', 'interval_ms': 3600000::BIGINT, 'value': rows_deleted::DOUBLE},
      {'name': 'supabase.table.seq_scans', 'type': 'count', 'interval_ms': 3600000::BIGINT, 'value': seq_scan::DOUBLE},
      {'name': 'supabase.table.idx_scans', 'type': 'count', 'interval_ms': 3600000::BIGINT, 'value': coalesce(idx_scan, 0)::DOUBLE}
    ]) AS p
  FROM db_table_stats
)
