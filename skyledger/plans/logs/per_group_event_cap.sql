-- with: run
delivered AS (SELECT log_group, count(*) AS delivered, max(ts) AS last_delivered FROM run_delivered GROUP BY log_group)
SELECT t.log_group, t.candidates, d.delivered, d.delivered < t.candidates AS capped, d.last_delivered
FROM run_thresholds t JOIN delivered d USING (log_group)
