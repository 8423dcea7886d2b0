-- with: billing
SELECT billing_period, line_item_id, date, service, region, usage_group, application, tag_source,
  cost, blended_cost, usage_amount
FROM records
