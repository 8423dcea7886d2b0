-- with: series
sums AS (
  SELECT resource_id, sum(value) FILTER (WHERE metric = 'Errors') AS errors, sum(value) FILTER (WHERE metric = 'Invocations') AS invocations
  FROM period_stats WHERE service = 'lambda' AND metric IN ('Errors', 'Invocations') GROUP BY resource_id
)
SELECT resource_id, errors, invocations, CASE WHEN invocations <> 0 THEN errors / invocations * 100 END AS error_pct FROM sums
