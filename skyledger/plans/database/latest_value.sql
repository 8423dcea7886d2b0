-- with: db
SELECT snapshot_ts AS ts, size_bytes::DOUBLE AS value FROM server ORDER BY snapshot_ts DESC, size_bytes DESC LIMIT 1
