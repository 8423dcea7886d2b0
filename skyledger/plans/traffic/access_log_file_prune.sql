WITH files AS (
  SELECT file_name, count(DISTINCT line_no) AS lines,
    CASE WHEN regexp_full_match(split_part(file_name, '.', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(split_part(file_name, '.', 2), '%Y-%m-%d-%H')::DATE END AS file_date
  FROM access_lines WHERE ends_with(file_name, '.gz') GROUP BY file_name
)
SELECT file_name, file_date, lines FROM files WHERE file_date IS NULL OR file_date >= DATE '2026-12-24'
