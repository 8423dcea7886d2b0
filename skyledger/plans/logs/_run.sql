run_groups AS (
  SELECT g.log_group, c.last_fetch IS NOT NULL AS has_cursor,
    coalesce(c.last_fetch, TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 5 HOUR) AS range_start,
    TIMESTAMPTZ '2027-01-01 00:00:00+00' AS range_end
  FROM (SELECT DISTINCT log_group FROM log_events) g LEFT JOIN log_cursors c USING (log_group)
),
run_ranges AS (
  SELECT *, range_start >= range_end AS skipped FROM run_groups
),
run_candidates AS (
  SELECT e.* FROM log_events e JOIN run_ranges r USING (log_group)
  WHERE NOT r.skipped AND e.ts > r.range_start AND e.ts <= r.range_end
),
run_thresholds AS (
  SELECT log_group, count(*) AS candidates,
    coalesce(max(ts) FILTER (WHERE rn = 10000), max(ts)) AS threshold
  FROM (SELECT *, row_number() OVER (PARTITION BY log_group ORDER BY ts, event_id) AS rn FROM run_candidates)
  GROUP BY log_group
),
run_delivered AS (
  SELECT c.* FROM run_candidates c JOIN run_thresholds t USING (log_group) WHERE c.ts <= t.threshold
)
