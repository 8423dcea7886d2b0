-- with: billing
-- with: rollups
points AS (
  SELECT 'aws.cur.v2.summary.service_cost' AS name, cost AS value, billing_period, service, service_name FROM month_services
  UNION ALL SELECT 'aws.cur.v2.summary.monthly_total', cost, billing_period, NULL, NULL FROM months
)
SELECT name, 'gauge' AS type, value, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ts, 86400000 AS interval_ms, billing_period, service, service_name FROM points
