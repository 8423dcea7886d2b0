-- with: billing
SELECT billing_period, tag_source, NULL::VARCHAR AS application, count(*)::BIGINT AS records,
  round_even(sum(cost), 6)::DECIMAL(28,6) AS cost
FROM records GROUP BY billing_period, tag_source
UNION ALL
SELECT billing_period, tag_source, application, count(*)::BIGINT, round_even(sum(cost), 6)::DECIMAL(28,6)
FROM records WHERE tag_source IN ('tag', 'resource_id') GROUP BY billing_period, tag_source, application
