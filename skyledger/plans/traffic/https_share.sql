-- with: access
counts AS (
  SELECT count(*) FILTER (WHERE upper(protocol) IN ('HTTPS', 'HTTP/2', 'HTTP/3')) AS secure, count(*) AS total FROM window_records
)
SELECT secure, CASE WHEN total = 0 THEN 0.0 ELSE (((((secure) * 1000) // (total)) + CASE WHEN 2 * (((secure) * 1000) % (total)) > (total) OR (2 * (((secure) * 1000) % (total)) = (total) AND (((secure) * 1000) // (total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE END AS https_pct FROM counts
