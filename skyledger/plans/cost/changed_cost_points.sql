-- with: billing
names_by_recency AS (
  SELECT r.recency, r.service,
    coalesce(max(s.display), min(nullif(r.product_name, '')), min(nullif(r.service_name_text, '')), r.service) AS service_name
  FROM all_records r LEFT JOIN service_rules s ON s.pattern = r.service
  WHERE r.recency <= 2 GROUP BY r.recency, r.service
),
dsr AS (
  SELECT r.recency, r.billing_period, r.date, r.service, r.region, n.service_name,
    round_even(sum(r.cost), 6) AS cost,
    round_even(sum(coalesce(r.blended_cost, 0)), 6) AS blended_cost,
    round_even(sum(coalesce(r.usage_amount, 0)), 6) AS usage_amount,
    count(*) AS records
  FROM all_records r LEFT JOIN names_by_recency n ON n.recency = r.recency AND n.service = r.service
  WHERE r.recency <= 2 AND r.date IS NOT NULL
  GROUP BY ALL
),
pts AS (
  SELECT recency, billing_period, date, service, region, service_name, p.name, p.value
  FROM (SELECT *, unnest([
      {'name': 'aws.cur.v2.service.unblended_cost', 'value': round(cost::DOUBLE, 8)},
      {'name': 'aws.cur.v2.service.blended_cost', 'value': round(blended_cost::DOUBLE, 8)},
      {'name': 'aws.cur.v2.service.usage_quantity', 'value': round(usage_amount::DOUBLE, 8)},
      {'name': 'aws.cur.v2.service.record_count', 'value': round(records::DOUBLE, 8)}]) AS p FROM dsr)
),
cur AS (SELECT * FROM pts WHERE recency = 1),
sent AS (SELECT * FROM pts WHERE recency = 2)
SELECT c.name, c.billing_period, c.date, c.service, c.region, c.value, s.value AS previous,
  CASE WHEN s.name IS NULL THEN 'new' ELSE 'revised' END AS change
FROM cur c LEFT JOIN sent s
  ON s.name = c.name AND s.billing_period = c.billing_period AND s.date = c.date AND s.service = c.service
 AND s.region = c.region AND s.service_name IS NOT DISTINCT FROM c.service_name
WHERE s.name IS NULL OR round_even(c.value::DECIMAL(38,10), 6) <> round_even(s.value::DECIMAL(38,10), 6)
