-- with: access
SELECT count(*) AS total_requests, count(DISTINCT nullif(ip, '')) AS unique_ips, count(*) // 7 AS avg_daily
FROM window_records
