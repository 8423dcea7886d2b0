WITH totals AS (
  SELECT instance, query, snapshot_ts, sum(calls)::BIGINT AS calls, sum(total_exec_time) AS ms
  FROM (SELECT DISTINCT * FROM db_statement_stats) WHERE NOT contains(query, 'pg_stat') GROUP BY ALL
),
steps AS (
  SELECT *, lag(calls) OVER w AS old_calls, lag(ms) OVER w AS old_ms, snapshot_ts > TIMESTAMPTZ '2026-12-25 00:00:00+00' AS recent
  FROM totals WINDOW w AS (PARTITION BY instance, query ORDER BY snapshot_ts)
),
increases AS (
  SELECT instance, query, recent,
    CASE WHEN old_calls IS NULL THEN 0 WHEN calls < old_calls OR ms < old_ms THEN calls ELSE calls - old_calls END AS calls,
    CASE WHEN old_calls IS NULL THEN 0 WHEN calls < old_calls OR ms < old_ms THEN ms ELSE ms - old_ms END AS ms
  FROM steps
),
sums AS (
  SELECT instance, query,
    coalesce(sum(calls) FILTER (WHERE recent), 0)::BIGINT AS recent_calls, coalesce(sum(calls) FILTER (WHERE NOT recent), 0)::BIGINT AS earlier_calls,
    sum(ms) FILTER (WHERE recent) AS recent, sum(ms) FILTER (WHERE NOT recent) AS earlier
  FROM increases GROUP BY 1, 2
),
means AS (
  SELECT instance, query, recent_calls, earlier_calls,
    CASE WHEN recent_calls <> 0 THEN recent / recent_calls END AS recent_ms,
    CASE WHEN earlier_calls <> 0 THEN earlier / earlier_calls END AS earlier_ms
  FROM sums
)
SELECT *, CASE WHEN earlier_ms <> 0 THEN recent_ms / earlier_ms END AS slowdown FROM means
