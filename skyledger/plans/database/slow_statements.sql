-- with: db
SELECT instance, snapshot_ts, rank, query, calls, total_exec_time, mean_exec_time, rows, shared_blks_hit, shared_blks_read FROM slow
