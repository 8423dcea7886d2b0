day_regions AS (
  SELECT r.billing_period, r.date, r.service, r.region, n.service_name, round_even(sum(r.cost), 6)::DOUBLE AS cost,
    round_even(sum(coalesce(r.blended_cost, 0)), 6)::DOUBLE AS blended_cost,
    round_even(sum(coalesce(r.usage_amount, 0)), 6)::DOUBLE AS usage_amount, count(*)::DOUBLE AS items
  FROM records r JOIN names n USING (service) GROUP BY r.billing_period, r.date, r.service, r.region, n.service_name
),
day_groups AS (
  SELECT r.billing_period, r.date, r.service, r.usage_group, n.service_name, min(r.region) AS region,
    round_even(sum(r.cost), 6)::DOUBLE AS cost, round_even(sum(coalesce(r.usage_amount, 0)), 6)::DOUBLE AS usage_amount,
    count(*)::DOUBLE AS items
  FROM records r JOIN names n USING (service) GROUP BY r.billing_period, r.date, r.service, r.usage_group, n.service_name
),
day_services AS (
  SELECT r.billing_period, r.date, r.service, n.service_name, round_even(sum(r.cost), 6)::DOUBLE AS cost
  FROM records r JOIN names n USING (service) WHERE r.date IS NOT NULL GROUP BY r.billing_period, r.date, r.service, n.service_name
),
days AS (
  SELECT billing_period, date, round_even(sum(cost), 6)::DOUBLE AS cost FROM records WHERE date IS NOT NULL GROUP BY billing_period, date
),
months AS (
  SELECT billing_period, round_even(sum(cost), 6)::DOUBLE AS cost FROM records GROUP BY billing_period
),
month_services AS (
  SELECT r.billing_period, r.service, n.service_name, round_even(sum(r.cost), 6)::DOUBLE AS cost
  FROM records r JOIN names n USING (service) GROUP BY r.billing_period, r.service, n.service_name
)
