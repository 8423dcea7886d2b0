WITH events AS (
  SELECT * FROM log_events UNION ALL SELECT * FROM log_bursts
),
groups AS (SELECT DISTINCT log_group FROM events),
start1 AS (
  SELECT g.log_group, c.last_fetch AS cursor, TIMESTAMPTZ '2026-12-31 23:00:00+00' AS as_of,
    coalesce(c.last_fetch, TIMESTAMPTZ '2026-12-31 18:00:00+00') AS begins
  FROM groups g LEFT JOIN log_cursors c USING (log_group)
),
ranked1 AS (
  SELECT s.log_group, e.ts, row_number() OVER (PARTITION BY s.log_group ORDER BY e.ts, e.event_id) AS n
  FROM start1 s JOIN events e ON e.log_group = s.log_group AND e.ts > s.begins AND e.ts <= s.as_of
  WHERE s.begins < s.as_of
),
limit1 AS (SELECT log_group, max(ts) FILTER (WHERE n <= 10000) AS until, count(*) AS candidates FROM ranked1 GROUP BY log_group),
report1 AS (
  SELECT l.log_group, l.candidates, l.until, count(*) AS delivered
  FROM limit1 l JOIN ranked1 r ON r.log_group = l.log_group AND r.ts <= l.until GROUP BY ALL
),
failing AS (
  SELECT s.log_group FROM start1 s LEFT JOIN report1 r USING (log_group)
  WHERE s.cursor IS NOT NULL AND s.begins < s.as_of ORDER BY coalesce(r.candidates, 0) DESC, s.log_group LIMIT 1
),
run1 AS (
  SELECT 1 AS run, s.log_group,
    CASE WHEN s.begins >= s.as_of THEN 'skipped' WHEN s.log_group IN (FROM failing) THEN 'failed' ELSE 'delivered' END AS status,
    coalesce(r.candidates, 0) AS candidates, coalesce(r.delivered, 0) AS reached, r.until, s.cursor, s.as_of
  FROM start1 s LEFT JOIN report1 r USING (log_group)
),
after1 AS (
  SELECT *, CASE WHEN status <> 'delivered' THEN cursor WHEN reached < candidates THEN until ELSE as_of END AS last_fetch FROM run1
),
start2 AS (
  SELECT log_group, last_fetch AS cursor, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS as_of,
    coalesce(last_fetch, TIMESTAMPTZ '2026-12-31 19:00:00+00') AS begins
  FROM after1
),
ranked2 AS (
  SELECT s.log_group, e.ts, row_number() OVER (PARTITION BY s.log_group ORDER BY e.ts, e.event_id) AS n
  FROM start2 s JOIN events e ON e.log_group = s.log_group AND e.ts > s.begins AND e.ts <= s.as_of
  WHERE s.begins < s.as_of
),
limit2 AS (SELECT log_group, max(ts) FILTER (WHERE n <= 10000) AS until, count(*) AS candidates FROM ranked2 GROUP BY log_group),
report2 AS (
  SELECT l.log_group, l.candidates, l.until, count(*) AS delivered
  FROM limit2 l JOIN ranked2 r ON r.log_group = l.log_group AND r.ts <= l.until GROUP BY ALL
),
run2 AS (
  SELECT 2 AS run, s.log_group, CASE WHEN s.begins >= s.as_of THEN 'skipped' ELSE 'delivered' END AS status,
    coalesce(r.candidates, 0) AS candidates, coalesce(r.delivered, 0) AS reached, r.until, s.cursor, s.as_of
  FROM start2 s LEFT JOIN report2 r USING (log_group)
),
after2 AS (
  SELECT *, CASE WHEN status <> 'delivered' THEN cursor WHEN reached < candidates THEN until ELSE as_of END AS last_fetch FROM run2
)
SELECT run, log_group, status, candidates, CASE WHEN status = 'delivered' THEN reached ELSE 0 END AS delivered, last_fetch
FROM (FROM after1 UNION ALL FROM after2)
