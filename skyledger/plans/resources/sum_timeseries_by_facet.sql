-- with: series
SELECT resource_id, timezone('UTC', window_start)::DATE AS day, sum(value) AS value
FROM period_stats WHERE service = 'lambda' AND metric = 'Invocations' GROUP BY ALL
