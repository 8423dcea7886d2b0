SELECT log_group, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, count(*) AS errors
FROM log_events
WHERE ts > TIMESTAMPTZ '2026-12-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND (contains(message, 'ERROR') OR contains(message, 'Exception') OR contains(message, 'error'))
GROUP BY ALL
