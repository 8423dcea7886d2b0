-- with: billing
SELECT billing_period, outcome, count(*) AS rows
FROM latest_outcomes
GROUP BY billing_period, outcome
