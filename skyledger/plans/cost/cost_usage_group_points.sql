-- with: billing
-- with: rollups
points AS (
  SELECT *, unnest([{'name': 'cost', 'value': cost}, {'name': 'usage_quantity', 'value': usage_amount},
    {'name': 'record_count', 'value': items}]) AS p
  FROM day_groups WHERE date IS NOT NULL
)
SELECT 'aws.cur.v2.usage_group.' || p.name AS name, 'gauge' AS type, p.value AS value, timezone('UTC', date + INTERVAL 12 HOUR) AS ts,
  86400000 AS interval_ms, service, service_name, usage_group, region, billing_period, date
FROM points
