-- with: run
report AS (
  SELECT t.log_group, d.delivered < t.candidates AS capped, d.last_delivered
  FROM run_thresholds t JOIN (SELECT log_group, count(*) AS delivered, max(ts) AS last_delivered FROM run_delivered GROUP BY log_group) d USING (log_group)
),
proposals AS (
  SELECT r.log_group,
    CASE WHEN r.skipped THEN NULL WHEN p.capped THEN p.last_delivered ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS proposed
  FROM run_ranges r LEFT JOIN report p USING (log_group)
),
merged AS (
  SELECT coalesce(c.log_group, p.log_group) AS log_group, c.last_fetch AS old, p.proposed
  FROM log_cursors c FULL JOIN proposals p USING (log_group)
)
SELECT log_group,
  CASE WHEN proposed IS NULL THEN old ELSE greatest(coalesce(old, proposed), proposed) END AS last_fetch,
  old IS NULL OR (CASE WHEN proposed IS NULL THEN old ELSE greatest(coalesce(old, proposed), proposed) END) <> old AS moved
FROM merged
