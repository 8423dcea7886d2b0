-- with: db
SELECT instance, snapshot_ts AS ts, p.name, 'count' AS type, 3600000::BIGINT AS interval_ms, p.value
FROM (SELECT instance, snapshot_ts, unnest([
  {'name': 'supabase.bgwriter.checkpoints_timed', 'value': checkpoints_timed::DOUBLE},
  {'name': 'supabase.bgwriter.checkpoints_req', 'value': checkpoints_req::DOUBLE},
  {'name': 'supabase.bgwriter.buffers_checkpoint', 'value': buffers_checkpoint::DOUBLE},
  {'name': 'supabase.bgwriter.buffers_clean', 'value': buffers_clean::DOUBLE},
  {'name': 'supabase.bgwriter.buffers_backend', 'value': buffers_backend::DOUBLE},
  {'name': 'supabase.bgwriter.buffers_alloc', 'value': buffers_alloc::DOUBLE}]) AS p FROM server)
