-- with: access
counts AS (SELECT method, count(*) AS requests FROM window_records GROUP BY method)
SELECT method, requests,
  (((((requests) * 1000) // ((SELECT count(*) FROM window_records))) + CASE WHEN 2 * (((requests) * 1000) % ((SELECT count(*) FROM window_records))) > ((SELECT count(*) FROM window_records)) OR (2 * (((requests) * 1000) % ((SELECT count(*) FROM window_records))) = ((SELECT count(*) FROM window_records)) AND (((requests) * 1000) // ((SELECT count(*) FROM window_records))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE AS pct,
  row_number() OVER (ORDER BY requests DESC, method)::INTEGER AS rank
FROM counts
