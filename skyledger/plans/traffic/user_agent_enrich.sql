-- with: access
SELECT ua, any_value(device) AS device, any_value(browser) AS browser, any_value(os) AS os, count(*) AS requests
FROM access_enriched GROUP BY ua
