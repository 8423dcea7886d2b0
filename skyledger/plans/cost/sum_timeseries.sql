-- with: billing
-- with: rollups
own AS (SELECT * FROM day_regions WHERE service = 'ComputeCloud' AND date IS NOT NULL)
SELECT date, sum(cost::DECIMAL(28,6))::DECIMAL(28,6) AS cost FROM own GROUP BY date
