-- with: series
arrivals AS (
  SELECT x.resource_id, a.metric, x.stat, to_timestamp(floor(epoch(a.ts) / 300) * 300) AS window_start, a.value,
    to_timestamp(ceil(epoch_us(a.arrived_at) / 86400000000) * 86400) AS planned
  FROM metric_arrivals a
  JOIN series x ON x.service = a.service AND x.metric = a.metric AND x.metric_key = a.dimension AND x.unit = a.unit
),
taken AS (
  SELECT *, CASE WHEN planned = TIMESTAMPTZ '2026-12-15 00:00:00+00' THEN TIMESTAMPTZ '2026-12-16 00:00:00+00' ELSE planned END AS run
  FROM arrivals
),
first_runs AS (
  SELECT resource_id, metric, window_start, min(run) AS first_run FROM taken GROUP BY ALL
)
SELECT t.resource_id, t.metric, t.stat, t.window_start, count(DISTINCT t.run) AS deliveries, f.first_run, max(t.run) AS last_run,
  CASE t.stat WHEN 'Sum' THEN sum(t.value) FILTER (WHERE t.run = f.first_run)
    WHEN 'Average' THEN avg(t.value) FILTER (WHERE t.run = f.first_run) ELSE max(t.value) FILTER (WHERE t.run = f.first_run) END AS first_value,
  CASE t.stat WHEN 'Sum' THEN sum(t.value) WHEN 'Average' THEN avg(t.value) ELSE max(t.value) END AS value,
  count(*) AS samples
FROM taken t JOIN first_runs f USING (resource_id, metric, window_start)
GROUP BY t.resource_id, t.metric, t.stat, t.window_start, f.first_run
