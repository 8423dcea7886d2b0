-- with: access
counts AS (SELECT referer, count(*) AS visits FROM window_records GROUP BY referer),
top10 AS (SELECT * FROM counts ORDER BY visits DESC, referer LIMIT 10)
SELECT row_number() OVER (ORDER BY visits DESC, referer)::INTEGER AS rank, referer, visits FROM top10 WHERE referer <> ''
