-- with: series
day_stats AS (
  SELECT service, resource_id, metric, stat,
    to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
    CASE stat WHEN 'Sum' THEN sum(value) WHEN 'Average' THEN avg(value) WHEN 'Maximum' THEN max(value) END AS value,
    count(*) AS samples
  FROM matched
  WHERE ts >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1, 2, 3, 4, 5
)
SELECT service, resource_id, metric, stat, window_start, value, samples FROM day_stats
