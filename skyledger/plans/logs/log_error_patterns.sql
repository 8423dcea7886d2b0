WITH errors AS (
  SELECT log_group, ts, regexp_replace(regexp_replace(message, '[\r\n]+$', ''), '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
  FROM (SELECT log_group, ts, message FROM log_events UNION ALL SELECT log_group, ts, message FROM log_bursts)
  WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
    AND (contains(message, 'ERROR') OR contains(message, 'Exception') OR contains(message, 'error'))
)
SELECT log_group, pattern, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-12-31 00:00:00+00') AS last_day,
  min(ts) > TIMESTAMPTZ '2026-12-31 00:00:00+00' AS is_new
FROM errors GROUP BY 1, 2
