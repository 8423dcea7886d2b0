-- with: series
SELECT resource_id, timezone('UTC', window_start)::DATE AS day, max(value) AS value
FROM period_stats WHERE service = 'lambda' AND metric = 'ConcurrentExecutions' GROUP BY ALL
