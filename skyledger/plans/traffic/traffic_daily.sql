-- with: access
days AS (SELECT unnest(generate_series(DATE '2026-12-24', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date)
SELECT d.date, count(w.line_no) AS requests FROM days d LEFT JOIN window_records w USING (date) GROUP BY d.date
