-- with: access
hours AS (SELECT range::INTEGER AS hour FROM range(24)),
hourly AS (SELECT h.hour, count(w.line_no) AS requests FROM hours h LEFT JOIN window_records w USING (hour) GROUP BY h.hour),
peak AS (SELECT lpad(hour::VARCHAR, 2, '0') || ':00' AS peak_hour FROM hourly ORDER BY requests DESC, hour LIMIT 1),
top AS (SELECT country AS top_country FROM window_records GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
base AS (
  SELECT count(*) AS total_requests, count(DISTINCT nullif(ip, '')) AS unique_ips,
    count(*) FILTER (WHERE device = 'Mobile') AS mobile,
    count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
    count(*) FILTER (WHERE result_type IN ('Hit', 'HitFromCloudFront')) AS hits,
    count(*) FILTER (WHERE result_type = 'Miss') AS misses,
    count(*) FILTER (WHERE upper(protocol) IN ('HTTPS', 'HTTP/2', 'HTTP/3')) AS secure
  FROM window_records
)
SELECT total_requests, unique_ips, total_requests // 7 AS avg_daily,
  ((((mobile) * 100) // (total_requests)) + CASE WHEN 2 * (((mobile) * 100) % (total_requests)) > (total_requests) OR (2 * (((mobile) * 100) % (total_requests)) = (total_requests) AND (((mobile) * 100) // (total_requests)) % 2 = 1) THEN 1 ELSE 0 END)::BIGINT AS mobile_pct,
  100 - ((((mobile) * 100) // (total_requests)) + CASE WHEN 2 * (((mobile) * 100) % (total_requests)) > (total_requests) OR (2 * (((mobile) * 100) % (total_requests)) = (total_requests) AND (((mobile) * 100) // (total_requests)) % 2 = 1) THEN 1 ELSE 0 END)::BIGINT AS desktop_pct,
  peak_hour,
  (((((errors) * 1000) // (total_requests)) + CASE WHEN 2 * (((errors) * 1000) % (total_requests)) > (total_requests) OR (2 * (((errors) * 1000) % (total_requests)) = (total_requests) AND (((errors) * 1000) // (total_requests)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE AS error_rate,
  CASE WHEN hits + misses = 0 THEN 0.0 ELSE (((((hits) * 1000) // ((hits + misses))) + CASE WHEN 2 * (((hits) * 1000) % ((hits + misses))) > ((hits + misses)) OR (2 * (((hits) * 1000) % ((hits + misses))) = ((hits + misses)) AND (((hits) * 1000) // ((hits + misses))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE END AS cache_hit_pct,
  (((((secure) * 1000) // (total_requests)) + CASE WHEN 2 * (((secure) * 1000) % (total_requests)) > (total_requests) OR (2 * (((secure) * 1000) % (total_requests)) = (total_requests) AND (((secure) * 1000) // (total_requests)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE AS https_pct,
  top_country
FROM base, peak, top WHERE total_requests > 0
