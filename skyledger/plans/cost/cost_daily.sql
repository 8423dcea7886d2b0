-- with: billing
day_service AS (
  SELECT 'day_service' AS level, billing_period, date, service, round_even(sum(cost), 6)::DECIMAL(28,6) AS cost
  FROM records WHERE date IS NOT NULL GROUP BY billing_period, date, service
),
day_total AS (
  SELECT 'day' AS level, billing_period, date, NULL::VARCHAR AS service, round_even(sum(cost), 6)::DECIMAL(28,6) AS cost, NULL::INTEGER AS rank
  FROM records WHERE date IS NOT NULL GROUP BY billing_period, date
),
month_total AS (
  SELECT 'month' AS level, billing_period, NULL::DATE AS date, NULL::VARCHAR AS service, round_even(sum(cost), 6)::DECIMAL(28,6) AS cost, NULL::INTEGER AS rank
  FROM records GROUP BY billing_period
)
SELECT *, row_number() OVER (PARTITION BY billing_period, date ORDER BY cost DESC, service)::INTEGER AS rank FROM day_service
UNION ALL SELECT * FROM day_total
UNION ALL SELECT * FROM month_total
