-- with: access
hours AS (SELECT range::INTEGER AS hour FROM range(24))
SELECT h.hour, count(w.line_no) AS requests FROM hours h LEFT JOIN window_records w USING (hour) GROUP BY h.hour
