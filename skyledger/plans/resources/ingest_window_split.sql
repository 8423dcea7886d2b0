SELECT CASE WHEN ts < TIMESTAMPTZ '2026-12-29 00:00:00+00' THEN 'late'
            WHEN ts > TIMESTAMPTZ '2027-01-01 00:00:00+00' THEN 'future' ELSE 'accepted' END AS label,
  count(*) AS samples
FROM metric_samples GROUP BY ALL
