-- with: access
counts AS (SELECT device, count(*) AS requests, (SELECT count(*) FROM window_records) AS total FROM window_records GROUP BY device)
SELECT device, requests,
  ((requests * 100) // total + CASE WHEN 2 * ((requests * 100) % total) > total OR (2 * ((requests * 100) % total) = total AND ((requests * 100) // total) % 2 = 1) THEN 1 ELSE 0 END)::BIGINT AS pct
FROM counts
