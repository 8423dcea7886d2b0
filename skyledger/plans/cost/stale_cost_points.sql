-- with: billing
export_names AS (
  SELECT r.export_id, r.service,
    coalesce(max(s.display), min(nullif(r.product_name, '')), min(nullif(r.service_name_text, '')), r.service) AS service_name
  FROM all_records r LEFT JOIN service_rules s ON s.pattern = r.service
  GROUP BY r.export_id, r.service
),
dated AS (
  SELECT r.*  EXCLUDE (service_name), n.service_name FROM all_records r JOIN export_names n USING (export_id, service) WHERE r.date IS NOT NULL
),
service_lists AS (
  SELECT export_id, billing_period, date, service, service_name, region, NULL AS usage_group, [
      {'name': 'aws.cur.v2.service.unblended_cost', 'value': round_even(sum(cost), 6)::DOUBLE},
      {'name': 'aws.cur.v2.service.blended_cost', 'value': round_even(sum(coalesce(blended_cost, 0)), 6)::DOUBLE},
      {'name': 'aws.cur.v2.service.usage_quantity', 'value': round_even(sum(coalesce(usage_amount, 0)), 6)::DOUBLE},
      {'name': 'aws.cur.v2.service.record_count', 'value': count(*)::DOUBLE}] AS ps
  FROM dated GROUP BY export_id, billing_period, date, service, service_name, region
),
group_lists AS (
  SELECT export_id, billing_period, date, service, service_name, min(region) AS region, usage_group, [
      {'name': 'aws.cur.v2.usage_group.cost', 'value': round_even(sum(cost), 6)::DOUBLE},
      {'name': 'aws.cur.v2.usage_group.usage_quantity', 'value': round_even(sum(coalesce(usage_amount, 0)), 6)::DOUBLE},
      {'name': 'aws.cur.v2.usage_group.record_count', 'value': count(*)::DOUBLE}] AS ps
  FROM dated GROUP BY export_id, billing_period, date, service, service_name, usage_group
),
daily_points AS (
  SELECT export_id, billing_period, date, service, service_name, NULL AS region, NULL AS usage_group,
    {'name': 'aws.cur.v2.daily.service_cost', 'value': round_even(sum(cost), 6)::DOUBLE} AS p
  FROM dated GROUP BY export_id, billing_period, date, service, service_name
  UNION ALL
  SELECT export_id, billing_period, date, NULL, NULL, NULL, NULL,
    {'name': 'aws.cur.v2.daily.total_cost', 'value': round_even(sum(cost), 6)::DOUBLE}
  FROM dated GROUP BY export_id, billing_period, date
),
every_point AS (
  SELECT * EXCLUDE (ps), unnest(ps) AS p FROM service_lists
  UNION ALL SELECT * EXCLUDE (ps), unnest(ps) AS p FROM group_lists
  UNION ALL SELECT * FROM daily_points
)
SELECT e.p.name AS name, e.billing_period, e.date, e.service, e.service_name, e.region, e.usage_group,
  arg_min(e.export_id, r.recency) AS export_id, arg_min(e.p.value, r.recency) AS value
FROM every_point e JOIN export_rank r USING (billing_period, export_id)
GROUP BY e.p.name, e.billing_period, e.date, e.service, e.service_name, e.region, e.usage_group
HAVING min(r.recency) > 1
