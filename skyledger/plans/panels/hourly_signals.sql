WITH hits AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, trim(line, E' \t\n\r\f\v')::JSON AS j
  FROM access_lines
  WHERE ends_with(file_name, '.gz') AND json_valid(trim(line, E' \t\n\r\f\v')) AND json_type(trim(line, E' \t\n\r\f\v')) = 'OBJECT'
),
fields AS (
  SELECT file_name,
    CASE WHEN json_exists(j, '$.timestamp') THEN coalesce(j->>'timestamp', '') WHEN json_exists(j, '$.date') THEN coalesce(j->>'date', '')
      WHEN json_exists(j, '$.dateTime') THEN coalesce(j->>'dateTime', '') END AS t,
    CASE WHEN json_exists(j, '$."sc-status"') THEN coalesce(j->>'sc-status', '') WHEN json_exists(j, '$.status') THEN coalesce(j->>'status', '')
      WHEN json_exists(j, '$.statusCode') THEN coalesce(j->>'statusCode', '') END AS s
  FROM hits
),
web AS (
  SELECT coalesce(
      CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CASE WHEN t::DOUBLE < 253402300800 THEN make_timestamp(round(t::DOUBLE * 1000000)::BIGINT) END
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', TRY_CAST(t AS TIMESTAMPTZ)) END,
      CASE WHEN regexp_full_match(split_part(file_name, '.', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(split_part(file_name, '.', 2), '%Y-%m-%d-%H') END) AS ts,
    CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS status
  FROM fields
),
functions AS (
  SELECT r.resource_id, s.metric, timezone('UTC', s.ts) AS ts, s.value
  FROM (SELECT DISTINCT * FROM metric_samples) s
  JOIN cloud_resources r ON r.service = 'lambda' AND r.resource_id = s.dimension
  JOIN lookup_rules c ON c.kind = 'metric_catalog' AND c.service = 'lambda' AND c.pattern = s.metric AND c.unit = s.unit
  WHERE s.service = 'lambda' AND s.metric IN ('Invocations', 'Errors')
),
signals AS (
  SELECT date_trunc('hour', ts) AS hour, 1 AS requests, (status BETWEEN 500 AND 599)::INTEGER AS server_errors, 0 AS log_events,
    0 AS log_errors, 0.0::DOUBLE AS invocations, 0.0::DOUBLE AS function_errors
  FROM web WHERE ts IS NOT NULL
  UNION ALL SELECT date_trunc('hour', timezone('UTC', ts)), 0, 0, 1,
    coalesce(contains(message, 'ERROR') OR contains(message, 'Exception') OR contains(message, 'error'), false)::INTEGER, 0, 0 FROM log_events
  UNION ALL SELECT date_trunc('hour', ts), 0, 0, 0, 0, CASE metric WHEN 'Invocations' THEN value ELSE 0 END,
    CASE metric WHEN 'Errors' THEN value ELSE 0 END FROM functions
)
SELECT timezone('UTC', hour) AS hour, sum(requests)::BIGINT AS requests, coalesce(sum(server_errors), 0)::BIGINT AS server_errors,
  sum(log_events)::BIGINT AS log_events, sum(log_errors)::BIGINT AS log_errors, sum(invocations) AS invocations, sum(function_errors) AS function_errors
FROM signals GROUP BY hour
