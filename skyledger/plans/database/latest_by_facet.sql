-- with: db
SELECT instance, max(snapshot_ts) AS ts, arg_max(size_bytes::DOUBLE, (snapshot_ts, size_bytes::DOUBLE)) AS value
FROM server WHERE instance IS NOT NULL GROUP BY instance
