WITH numbered AS (
  SELECT file_name, line_no, line, row_number() OVER (PARTITION BY file_name, line_no) AS copy,
    regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
  FROM access_lines
),
reasons AS (
  SELECT file_name,
    CASE WHEN NOT ends_with(file_name, '.gz') THEN 'file_skipped'
         WHEN copy > 1 THEN 'repeat'
         WHEN t = '' THEN 'blank'
         WHEN starts_with(t, '#') THEN 'header'
         WHEN NOT json_valid(t) THEN 'bad_json'
         WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
    END AS reason
  FROM numbered
)
SELECT file_name, reason, count(*) AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY file_name, reason
