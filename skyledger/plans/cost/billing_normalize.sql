-- with: billing
SELECT billing_period, line_item_id, service, service_name, date, account, region
FROM kept_named
