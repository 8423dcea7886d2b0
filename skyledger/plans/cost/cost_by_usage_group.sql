-- with: billing
groups AS (
  SELECT billing_period, date, service, usage_group, min(region) AS region,
    round_even(sum(cost), 6)::DECIMAL(28,6) AS cost,
    round_even(sum(coalesce(usage_amount, 0)), 6)::DECIMAL(28,6) AS usage_amount,
    count(*) AS records
  FROM records GROUP BY billing_period, date, service, usage_group
)
SELECT *, row_number() OVER (PARTITION BY billing_period, date ORDER BY cost DESC, service, usage_group)::INTEGER AS rank
FROM groups
