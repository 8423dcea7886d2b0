-- with: db
SELECT instance, snapshot_ts, state, sessions::BIGINT AS sessions FROM conn_all
