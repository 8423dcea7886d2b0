-- with: billing
history AS (
  SELECT billing_period, line_item_id, count(*) AS versions,
    count(DISTINCT coalesce(unblended_cost, chr(0))) > 1 AS revised
  FROM export_rows GROUP BY 1, 2
)
SELECT l.billing_period, l.line_item_id, l.export_id, l.unblended_cost, h.revised, h.versions
FROM latest_rows l JOIN history h USING (billing_period, line_item_id)
