SELECT event_id, log_group, log_stream, ts, message FROM log_events
WHERE starts_with(log_group, '/svc/lambda/')
  AND ts > TIMESTAMPTZ '2026-12-24 00:00:00+00' AND ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
