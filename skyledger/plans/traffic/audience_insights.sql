-- with: access
hours AS (SELECT range::INTEGER AS hour FROM range(24)),
hourly AS (SELECT h.hour, count(w.line_no) AS requests FROM hours h LEFT JOIN window_records w USING (hour) GROUP BY h.hour),
peak AS (SELECT hour FROM hourly ORDER BY requests DESC, hour LIMIT 1),
countries AS (SELECT country, count(*) AS n FROM window_records GROUP BY country ORDER BY n DESC, country LIMIT 3),
top AS (SELECT coalesce(list(country ORDER BY n DESC, country), []::VARCHAR[]) AS top_countries FROM countries),
base AS (
  SELECT count(*) FILTER (WHERE contains(uri, 'contact') OR contains(uri, 'product') OR contains(uri, 'quote')) AS high_intent_visits,
    count(*) AS total, count(*) FILTER (WHERE device = 'Mobile') AS mobile
  FROM window_records
)
SELECT high_intent_visits, (total * 3) // 10 AS warm_audience_size, top_countries,
  peak.hour AS slot_start, ((peak.hour + 3) % 24)::INTEGER AS slot_end,
  CASE WHEN total > 0 AND ((((mobile) * 100) // (total)) + CASE WHEN 2 * (((mobile) * 100) % (total)) > (total) OR (2 * (((mobile) * 100) % (total)) = (total) AND (((mobile) * 100) // (total)) % 2 = 1) THEN 1 ELSE 0 END) > 60 THEN 'mobile-first' ELSE 'desktop-first' END AS audience_label
FROM base, peak, top
