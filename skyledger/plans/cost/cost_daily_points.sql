-- with: billing
-- with: rollups
points AS (
  SELECT 'aws.cur.v2.daily.service_cost' AS name, cost AS value, timezone('UTC', date + INTERVAL 12 HOUR) AS ts, billing_period, date, service, service_name FROM day_services
  UNION ALL SELECT 'aws.cur.v2.daily.total_cost', cost, timezone('UTC', date + INTERVAL 12 HOUR), billing_period, date, NULL, NULL FROM days
  UNION ALL SELECT 'aws.cur.v2.monthly.total_cost', cost, TIMESTAMPTZ '2027-01-01 00:00:00+00', billing_period, NULL, NULL, NULL FROM months WHERE cost <> 0
)
SELECT name, 'gauge' AS type, value, ts, 86400000 AS interval_ms, billing_period, date, service, service_name FROM points
