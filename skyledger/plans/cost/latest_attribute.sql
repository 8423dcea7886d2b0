-- with: billing
SELECT arg_max(billing_period, (exported_at, billing_period)) AS billing_period FROM export_rank WHERE recency = 1
