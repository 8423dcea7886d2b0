SELECT event_id, log_group, coalesce(log_stream, '') AS log_stream,
  CASE WHEN starts_with(log_group, '/svc/') THEN coalesce(split_part(log_group, '/', 3), '') ELSE 'custom' END AS service,
  epoch_ms(ts) AS timestamp_ms,
  coalesce(regexp_replace(message, '[\r\n]+$', ''), '') AS message
FROM log_events
