-- with: billing
bills AS (
  SELECT billing_period, sum(coalesce(cost_dec, 0)) AS bill FROM latest_outcomes GROUP BY 1
),
direct AS (
  SELECT billing_period, application, sum(cost) AS direct FROM records WHERE application IS NOT NULL GROUP BY 1, 2
),
rests AS (
  SELECT b.billing_period, (b.bill - coalesce(sum(d.direct), 0))::DOUBLE AS rest, sum(d.direct) FILTER (WHERE d.direct > 0) AS base
  FROM bills b LEFT JOIN direct d USING (billing_period) GROUP BY b.billing_period, b.bill
),
parts AS (
  SELECT d.*, CASE WHEN d.direct > 0 THEN r.rest * d.direct::DOUBLE / r.base::DOUBLE ELSE 0 END AS shared
  FROM direct d JOIN rests r USING (billing_period)
  UNION ALL SELECT billing_period, NULL, 0, rest FROM rests WHERE base IS NULL
)
SELECT billing_period, application, round_even(direct, 6)::DECIMAL(28,6) AS direct, shared, direct::DOUBLE + shared AS total FROM parts
