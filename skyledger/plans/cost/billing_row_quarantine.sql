-- with: billing
SELECT billing_period, line_item_id,
  CASE WHEN cost_dec IS NULL AND coalesce(unblended_cost, '') <> '' THEN 'unreadable_cost' ELSE 'undated' END AS reason,
  unblended_cost AS raw_cost
FROM latest_outcomes
WHERE line_item_type IN ('Usage', 'SavingsPlanCoveredUsage', 'DiscountedUsage', 'RIFee', 'SavingsPlanRecurringFee')
  AND ((cost_dec IS NULL AND coalesce(unblended_cost, '') <> '')
       OR (outcome = 'kept'
           AND TRY_CAST(split_part(nullif(usage_start, ''), 'T', 1) AS DATE) IS NULL
           AND TRY_CAST(split_part(nullif(period_start, ''), 'T', 1) AS DATE) IS NULL))
