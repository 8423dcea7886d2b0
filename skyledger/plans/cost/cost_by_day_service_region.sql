-- with: billing
day_service_region AS (
  SELECT r.billing_period, r.date, r.service, r.region, n.service_name,
    round_even(sum(r.cost), 6)::DECIMAL(28,6) AS cost,
    round_even(sum(coalesce(r.blended_cost, 0)), 6)::DECIMAL(28,6) AS blended_cost,
    round_even(sum(coalesce(r.usage_amount, 0)), 6)::DECIMAL(28,6) AS usage_amount,
    count(*) AS records
  FROM records r LEFT JOIN names n USING (service)
  GROUP BY r.billing_period, r.date, r.service, r.region, n.service_name
)
SELECT * FROM day_service_region
