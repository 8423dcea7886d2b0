-- with: access
SELECT loc, any_value(country) AS country, count(*) AS requests FROM access_enriched GROUP BY loc
