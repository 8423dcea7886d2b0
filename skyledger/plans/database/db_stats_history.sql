WITH keys AS (
  SELECT instance, snapshot_ts FROM db_server_stats UNION SELECT instance, snapshot_ts FROM db_sessions
  UNION SELECT instance, snapshot_ts FROM db_table_stats UNION SELECT instance, snapshot_ts FROM db_statement_stats
),
s AS (SELECT instance, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM db_server_stats) GROUP BY 1, 2),
se AS (SELECT instance, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM db_sessions) GROUP BY 1, 2),
t AS (SELECT instance, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM db_table_stats) GROUP BY 1, 2),
st AS (SELECT instance, snapshot_ts, count(*) AS n FROM (SELECT DISTINCT * FROM db_statement_stats) GROUP BY 1, 2)
SELECT k.instance, k.snapshot_ts, coalesce(s.n, 0) AS server, coalesce(se.n, 0) AS sessions,
  coalesce(t.n, 0) AS tables, coalesce(st.n, 0) AS statements,
  concat_ws(',', CASE WHEN s.n IS NULL THEN 'server' END, CASE WHEN se.n IS NULL THEN 'sessions' END,
    CASE WHEN st.n IS NULL THEN 'statements' END, CASE WHEN t.n IS NULL THEN 'tables' END) AS missing
FROM keys k
LEFT JOIN s ON s.instance IS NOT DISTINCT FROM k.instance AND s.snapshot_ts IS NOT DISTINCT FROM k.snapshot_ts
LEFT JOIN se ON se.instance IS NOT DISTINCT FROM k.instance AND se.snapshot_ts IS NOT DISTINCT FROM k.snapshot_ts
LEFT JOIN t ON t.instance IS NOT DISTINCT FROM k.instance AND t.snapshot_ts IS NOT DISTINCT FROM k.snapshot_ts
LEFT JOIN st ON st.instance IS NOT DISTINCT FROM k.instance AND st.snapshot_ts IS NOT DISTINCT FROM k.snapshot_ts
