-- with: access
hours AS (SELECT range::INTEGER AS hour FROM range(24)),
hourly AS (SELECT h.hour, count(w.line_no) AS requests FROM hours h LEFT JOIN window_records w USING (hour) GROUP BY h.hour)
SELECT hour, lpad(hour::VARCHAR, 2, '0') || ':00' AS label, requests FROM hourly ORDER BY requests DESC, hour LIMIT 1
