SELECT row_number() OVER (ORDER BY ts DESC, event_id)::INTEGER AS position, event_id, ts, log_group, message, NULL::VARCHAR AS log_level
FROM log_events ORDER BY ts DESC, event_id LIMIT 100
