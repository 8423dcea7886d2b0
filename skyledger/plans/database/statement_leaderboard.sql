-- with: db
per_query AS (
  SELECT query,
    arg_max(p.value, (ts, p.value)) FILTER (WHERE p.name = 'supabase.statements.mean_exec_time_ms') AS mean_ms,
    sum(p.value) FILTER (WHERE p.name = 'supabase.statements.calls') AS calls,
    sum(p.value) FILTER (WHERE p.name = 'supabase.statements.rows') AS rows
  FROM stmt_points GROUP BY query
)
SELECT row_number() OVER (ORDER BY mean_ms DESC, query)::INTEGER AS rank, query, mean_ms, calls, rows
FROM per_query ORDER BY mean_ms DESC, query LIMIT 10
