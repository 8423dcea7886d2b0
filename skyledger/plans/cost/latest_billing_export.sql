-- with: billing
SELECT e.billing_period, e.export_id, e.exported_at,
  count(DISTINCT r.line_item_id) AS line_items, count(DISTINCT r.report_key) AS files
FROM export_rank e JOIN billing_labelled r USING (billing_period, export_id)
WHERE e.recency = 1
GROUP BY e.billing_period, e.export_id, e.exported_at
