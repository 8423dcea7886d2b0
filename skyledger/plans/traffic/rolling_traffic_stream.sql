-- with: access
SELECT date, count(*) AS requests, count(DISTINCT nullif(ip, '')) AS unique_ips FROM access_dated WHERE date IS NOT NULL GROUP BY date
