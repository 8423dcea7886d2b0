-- with: db
w AS (
  SELECT instance, snapshot_ts, buffers_alloc AS value,
    lag(snapshot_ts) OVER (PARTITION BY instance ORDER BY snapshot_ts) AS previous_ts,
    lag(buffers_alloc) OVER (PARTITION BY instance ORDER BY snapshot_ts) AS previous_value
  FROM server
)
SELECT instance, snapshot_ts, previous_ts, previous_value, value FROM w WHERE value < previous_value
