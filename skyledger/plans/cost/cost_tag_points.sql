-- with: billing
labelled AS (
  SELECT billing_period, coalesce(application, 'uncategorized') AS application, service, cost FROM records
  UNION ALL SELECT DISTINCT billing_period, 'uncategorized', NULL, 0 FROM records
),
sums AS (
  SELECT billing_period, application, NULL AS service, round_even(sum(cost), 6)::DOUBLE AS value, 'total' AS level FROM labelled GROUP BY billing_period, application
  UNION ALL SELECT billing_period, application, service, round_even(sum(cost), 6)::DOUBLE, 'service' FROM labelled
    WHERE service IS NOT NULL GROUP BY billing_period, application, service
)
SELECT 'aws.cur.v2.tag.' || CASE WHEN application = 'uncategorized' THEN 'uncategorized_' || level
    WHEN level = 'total' THEN 'app_total_cost' ELSE 'app_service_cost' END AS name,
  'gauge' AS type, value, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ts, 86400000 AS interval_ms, billing_period, application,
  (application <> 'uncategorized')::VARCHAR AS tagged, service
FROM sums
