-- with: db
SELECT instance, timezone('UTC', snapshot_ts)::DATE AS day, arg_max(sessions, snapshot_ts)::BIGINT AS sessions
FROM conn_all WHERE state = 'total' GROUP BY 1, 2
