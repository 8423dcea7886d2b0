-- with: access
counts AS (SELECT country, count(*) AS requests FROM window_records GROUP BY country)
SELECT row_number() OVER (ORDER BY requests DESC, country)::INTEGER AS rank, country, requests,
  ((((requests) * 100) // ((SELECT count(*) FROM window_records))) + CASE WHEN 2 * (((requests) * 100) % ((SELECT count(*) FROM window_records))) > ((SELECT count(*) FROM window_records)) OR (2 * (((requests) * 100) % ((SELECT count(*) FROM window_records))) = ((SELECT count(*) FROM window_records)) AND (((requests) * 100) // ((SELECT count(*) FROM window_records))) % 2 = 1) THEN 1 ELSE 0 END)::BIGINT AS pct
FROM counts ORDER BY requests DESC, country LIMIT 8
