-- with: billing
SELECT billing_period, line_item_id, application, tag_source FROM records
