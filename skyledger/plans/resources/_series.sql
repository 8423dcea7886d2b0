inventory AS (
  SELECT resource_id, service,
    CASE service WHEN 's3' THEN 'bucket' WHEN 'dynamodb' THEN 'table' WHEN 'lambda' THEN 'function'
                 WHEN 'apigateway' THEN 'api' WHEN 'stepfunctions' THEN 'state_machine' END AS kind,
    name, version, region,
    CASE WHEN service = 'apigateway' AND version = 'v1' THEN name ELSE resource_id END AS metric_key
  FROM cloud_resources
),
catalog AS (
  SELECT DISTINCT ON (service, pattern) service, pattern AS metric, value AS stat, unit
  FROM lookup_rules WHERE kind = 'metric_catalog' ORDER BY service, pattern, priority
),
series AS (
  SELECT i.resource_id, i.service, c.metric, c.stat, c.unit, i.metric_key, i.name, i.region
  FROM inventory i JOIN catalog c USING (service)
),
matched AS (
  SELECT s.*, x.resource_id, x.stat
  FROM (SELECT DISTINCT * FROM metric_samples) s
  JOIN series x ON x.service = s.service AND x.metric = s.metric AND x.metric_key = s.dimension AND x.unit = s.unit
),
period_stats AS (
  SELECT service, resource_id, metric, stat,
    to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
    CASE stat WHEN 'Sum' THEN sum(value) WHEN 'Average' THEN avg(value) WHEN 'Maximum' THEN max(value) END AS value,
    count(*) AS samples
  FROM matched GROUP BY 1, 2, 3, 4, 5
)
