-- with: series
SELECT resource_id, timezone('UTC', window_start)::DATE AS day, avg(value) AS value
FROM period_stats WHERE service = 'lambda' AND metric = 'Duration' GROUP BY ALL
