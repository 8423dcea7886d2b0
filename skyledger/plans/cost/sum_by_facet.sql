-- with: billing
-- with: rollups
pairs AS (SELECT service, region, sum(cost::DECIMAL(28,6))::DECIMAL(28,6) AS cost FROM day_regions GROUP BY service, region)
SELECT row_number() OVER (ORDER BY cost DESC, service, region)::INTEGER AS rank, service, region, cost FROM pairs
ORDER BY rank LIMIT 10
