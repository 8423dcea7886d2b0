-- with: series
counts AS (SELECT resource_id, metric, count(*) AS samples FROM matched GROUP BY ALL)
SELECT s.resource_id, s.service, s.metric, s.stat, s.unit, coalesce(c.samples, 0) AS samples
FROM series s LEFT JOIN counts c USING (resource_id, metric)
