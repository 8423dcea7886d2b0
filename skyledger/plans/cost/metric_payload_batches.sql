-- with: billing
dsr AS (
  SELECT r.billing_period, r.date, r.service, r.region,
    round_even(sum(r.cost), 6) AS cost, round_even(sum(coalesce(r.blended_cost, 0)), 6) AS blended_cost,
    round_even(sum(coalesce(r.usage_amount, 0)), 6) AS usage_amount, count(*) AS records
  FROM records r WHERE r.date IS NOT NULL GROUP BY ALL
),
pts AS (
  SELECT p.name, billing_period, date, service, region
  FROM (SELECT *, unnest([
      {'name': 'aws.cur.v2.service.unblended_cost'}, {'name': 'aws.cur.v2.service.blended_cost'},
      {'name': 'aws.cur.v2.service.usage_quantity'}, {'name': 'aws.cur.v2.service.record_count'}]) AS p FROM dsr)
),
numbered AS (
  SELECT *, ((row_number() OVER (ORDER BY name, billing_period, date, service, region) - 1) // 500)::INTEGER AS batch FROM pts
)
SELECT batch, count(*) AS points,
  arg_min(name, (name, billing_period, date, service, region)) AS first_name,
  arg_min(date, (name, billing_period, date, service, region)) AS first_date,
  arg_max(name, (name, billing_period, date, service, region)) AS last_name,
  arg_max(date, (name, billing_period, date, service, region)) AS last_date
FROM numbered GROUP BY batch
