-- with: billing
app_records AS (
  SELECT *, coalesce(application, 'uncategorized') AS app FROM records
),
app_rows AS (
  SELECT p.billing_period, a.app, coalesce(x.cost, 0) AS cost, coalesce(x.records, 0) AS records
  FROM (SELECT DISTINCT billing_period FROM records) p
  JOIN (SELECT DISTINCT billing_period, app FROM app_records UNION SELECT DISTINCT billing_period, 'uncategorized' FROM records) a USING (billing_period)
  LEFT JOIN (SELECT billing_period, app, sum(cost) AS cost, count(*) AS records FROM app_records GROUP BY ALL) x USING (billing_period, app)
),
app_level AS (
  SELECT 'app' AS level, billing_period, app AS application, NULL::VARCHAR AS service,
    app <> 'uncategorized' AS tagged, round_even(cost, 6)::DECIMAL(28,6) AS cost, records::BIGINT AS records
  FROM app_rows
),
service_level AS (
  SELECT 'app_service' AS level, billing_period, app AS application, service,
    app <> 'uncategorized' AS tagged, round_even(sum(cost), 6)::DECIMAL(28,6) AS cost, count(*)::BIGINT AS records
  FROM app_records GROUP BY billing_period, app, service
)
SELECT *, row_number() OVER (PARTITION BY billing_period ORDER BY cost DESC, application)::INTEGER AS rank FROM app_level
UNION ALL
SELECT *, row_number() OVER (PARTITION BY billing_period, application ORDER BY cost DESC, service)::INTEGER AS rank FROM service_level
