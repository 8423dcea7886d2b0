SELECT log_group, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM log_events GROUP BY log_group
