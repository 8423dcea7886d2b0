-- with: db
SELECT instance, snapshot_ts AS ts, 'supabase.db.size_bytes' AS name, 'gauge' AS type, db_name, size_bytes::DOUBLE AS value FROM server
