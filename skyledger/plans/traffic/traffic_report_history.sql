-- with: access
landed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(split_part(file_name, '.', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(split_part(file_name, '.', 2), '%Y-%m-%d-%H')::DATE END, date) AS landed
  FROM access_enriched WHERE date IS NOT NULL
),
report_dates AS (SELECT DISTINCT date AS report_date FROM landed),
r AS (
  SELECT d.report_date, l.* FROM report_dates d JOIN landed l ON l.landed <= d.report_date AND l.date >= d.report_date - 7
),
hourly AS (SELECT report_date, hour, count(*) AS n FROM r GROUP BY ALL),
peaks AS (SELECT DISTINCT ON (report_date) report_date, lpad(hour::VARCHAR, 2, '0') || ':00' AS peak_hour FROM hourly ORDER BY report_date, n DESC, hour),
by_country AS (SELECT report_date, country, count(*) AS n FROM r GROUP BY ALL),
tops AS (SELECT DISTINCT ON (report_date) report_date, country AS top_country FROM by_country ORDER BY report_date, n DESC, country),
base AS (
  SELECT report_date, count(*) AS n, count(DISTINCT nullif(ip, '')) AS unique_ips,
    count(*) FILTER (WHERE device = 'Mobile') AS mobile,
    count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
    count(*) FILTER (WHERE result_type IN ('Hit', 'HitFromCloudFront')) AS hits,
    count(*) FILTER (WHERE result_type = 'Miss') AS misses,
    count(*) FILTER (WHERE upper(protocol) IN ('HTTPS', 'HTTP/2', 'HTTP/3')) AS secure
  FROM r GROUP BY report_date
),
dates AS (SELECT report_date, unnest(range(8)) AS back FROM base),
daily AS (SELECT report_date, date, count(*) AS requests FROM r GROUP BY ALL)
SELECT b.report_date, b.report_date - d.back::INTEGER AS date, coalesce(y.requests, 0) AS requests,
  b.report_date = max(b.report_date) OVER (PARTITION BY b.report_date - d.back::INTEGER) AS newest,
  b.n AS total_requests, unique_ips, b.n // 7 AS avg_daily,
  round_even(100 * mobile / b.n::DECIMAL(18,0), 0)::BIGINT AS mobile_pct,
  100 - round_even(100 * mobile / b.n::DECIMAL(18,0), 0)::BIGINT AS desktop_pct,
  peak_hour,
  round_even(100 * errors / b.n, 1) AS error_rate,
  CASE WHEN hits + misses = 0 THEN 0.0 ELSE round_even(100 * hits / (hits + misses), 1) END AS cache_hit_pct,
  round_even(100 * secure / b.n, 1) AS https_pct,
  top_country
FROM base b JOIN dates d USING (report_date) JOIN peaks USING (report_date) JOIN tops USING (report_date)
LEFT JOIN daily y ON y.report_date = b.report_date AND y.date = b.report_date - d.back::INTEGER
