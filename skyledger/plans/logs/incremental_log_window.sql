-- with: run
SELECT r.log_group, r.has_cursor, r.range_start, r.range_end, r.skipped,
  (SELECT count(*) FROM run_candidates c WHERE c.log_group = r.log_group) AS events
FROM run_ranges r
