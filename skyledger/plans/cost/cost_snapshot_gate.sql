-- with: billing
per_service AS (
  SELECT k.billing_period, k.export_id, k.service, round_even(sum(k.cost_dec), 6) AS cost, sum(k.cost_dec) AS exact
  FROM kept_normal k GROUP BY ALL
),
summaries AS (
  SELECT billing_period, export_id, count(*) AS services, round_even(sum(exact), 6)::DECIMAL(28,6) AS total,
    list_sort(list(service || '=' || cost::VARCHAR)) AS content
  FROM per_service GROUP BY ALL
),
compared AS (
  SELECT s.*, (s.content, s.total) IS DISTINCT FROM
      lag((s.content, s.total)) OVER (PARTITION BY s.billing_period ORDER BY e.exported_at, s.export_id) AS changed
  FROM summaries s JOIN export_list e USING (billing_period, export_id)
)
SELECT e.billing_period, e.export_id, e.exported_at, coalesce(c.services, 0) AS services,
  coalesce(c.total, 0)::DECIMAL(28,6) AS total, coalesce(c.changed, false) AS changed
FROM export_list e LEFT JOIN compared c USING (billing_period, export_id)
