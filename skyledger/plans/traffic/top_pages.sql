-- with: access
counts AS (SELECT uri AS page, count(*) AS visits FROM window_records GROUP BY uri)
SELECT row_number() OVER (ORDER BY visits DESC, page)::INTEGER AS rank, page, visits
FROM counts ORDER BY visits DESC, page LIMIT 10
