-- with: access
counts AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS c2,
    count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS c3,
    count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS c4,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS c5
  FROM window_records
),
classes AS (
  SELECT '2xx' AS status_class, c2 AS count, total, c4 + c5 AS err FROM counts
  UNION ALL SELECT '3xx', c3, total, c4 + c5 FROM counts
  UNION ALL SELECT '4xx', c4, total, c4 + c5 FROM counts
  UNION ALL SELECT '5xx', c5, total, c4 + c5 FROM counts
)
SELECT status_class, count,
  CASE WHEN total = 0 THEN 0.0 ELSE (((((count) * 1000) // (total)) + CASE WHEN 2 * (((count) * 1000) % (total)) > (total) OR (2 * (((count) * 1000) % (total)) = (total) AND (((count) * 1000) // (total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE END AS pct,
  CASE WHEN total = 0 THEN 0.0 ELSE (((((err) * 1000) // (total)) + CASE WHEN 2 * (((err) * 1000) % (total)) > (total) OR (2 * (((err) * 1000) % (total)) = (total) AND (((err) * 1000) // (total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE END AS error_rate
FROM classes
