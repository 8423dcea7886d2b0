-- with: series
SELECT resource_id, timezone('UTC', window_start)::DATE AS day,
  avg(value) FILTER (WHERE metric = 'ProvisionedReadCapacityUnits') AS provisioned,
  sum(value) FILTER (WHERE metric = 'ConsumedReadCapacityUnits') AS consumed
FROM period_stats
WHERE service = 'dynamodb' AND metric IN ('ProvisionedReadCapacityUnits', 'ConsumedReadCapacityUnits')
GROUP BY ALL
