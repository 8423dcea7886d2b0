-- with: access
counts AS (
  SELECT count(*) FILTER (WHERE result_type IN ('Hit', 'HitFromCloudFront')) AS hits,
         count(*) FILTER (WHERE result_type = 'Miss') AS misses
  FROM window_records
)
SELECT hits, misses,
  CASE WHEN hits + misses = 0 THEN 0.0 ELSE (((((hits) * 1000) // ((hits + misses))) + CASE WHEN 2 * (((hits) * 1000) % ((hits + misses))) > ((hits + misses)) OR (2 * (((hits) * 1000) % ((hits + misses))) = ((hits + misses)) AND (((hits) * 1000) // ((hits + misses))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE END AS hit_pct,
  round(100.0 - CASE WHEN hits + misses = 0 THEN 0.0 ELSE (((((hits) * 1000) // ((hits + misses))) + CASE WHEN 2 * (((hits) * 1000) % ((hits + misses))) > ((hits + misses)) OR (2 * (((hits) * 1000) % ((hits + misses))) = ((hits + misses)) AND (((hits) * 1000) // ((hits + misses))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0)::DOUBLE END, 1) AS miss_pct
FROM counts
