-- with: run
numbered AS (
  SELECT *, ((row_number() OVER (PARTITION BY log_group ORDER BY ts, event_id) - 1) // 500)::INTEGER AS batch FROM run_delivered
)
SELECT log_group, batch, count(*) AS events,
  arg_min(event_id, (ts, event_id)) AS first_event_id, arg_max(event_id, (ts, event_id)) AS last_event_id,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM numbered GROUP BY log_group, batch
