-- with: billing
per_service AS (
  SELECT r.billing_period, r.service, n.service_name,
    round_even(sum(r.cost), 6)::DECIMAL(28,6) AS cost, count(*)::BIGINT AS records
  FROM records r LEFT JOIN names n USING (service)
  GROUP BY r.billing_period, r.service, n.service_name
)
SELECT *, row_number() OVER (PARTITION BY billing_period ORDER BY cost DESC, service)::INTEGER AS rank FROM per_service
UNION ALL
SELECT billing_period, NULL, NULL, round_even(sum(cost), 6)::DECIMAL(28,6), count(*)::BIGINT, NULL::INTEGER
FROM records GROUP BY billing_period
