-- with: db
latest AS (
  SELECT instance, table_name, arg_max(p.value, (ts, p.value)) AS value FROM table_points
  WHERE p.name = 'supabase.table.live_rows' GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY value DESC, instance, table_name)::INTEGER AS rank, instance, table_name, value
FROM latest ORDER BY value DESC, instance, table_name LIMIT 10
