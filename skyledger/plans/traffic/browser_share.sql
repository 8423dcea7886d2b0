-- with: access
counts AS (SELECT browser, count(*) AS requests FROM window_records GROUP BY browser)
SELECT row_number() OVER (ORDER BY requests DESC, browser)::INTEGER AS rank, browser, requests,
  (((((requests) * 1000) // ((SELECT count(*) FROM window_records))) + CASE WHEN 2 * (((requests) * 1000) % ((SELECT count(*) FROM window_records))) > ((SELECT count(*) FROM window_records)) OR (2 * (((requests) * 1000) % ((SELECT count(*) FROM window_records))) = ((SELECT count(*) FROM window_records)) AND (((requests) * 1000) // ((SELECT count(*) FROM window_records))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE AS pct
FROM counts ORDER BY requests DESC, browser LIMIT 5
