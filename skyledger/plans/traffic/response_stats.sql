-- with: access
sums AS (
  SELECT sum(sc_bytes)::HUGEINT AS sc, sum(cs_bytes)::HUGEINT AS cs,
    (sum(time_taken::DECIMAL(30,9)) * 1000000000)::HUGEINT AS tt_ns, count(*)::HUGEINT AS n
  FROM window_records
)
SELECT
  CASE WHEN n = 0 THEN 0 ELSE (sc // n + CASE WHEN 2 * (sc % n) > n OR (2 * (sc % n) = n AND (sc // n) % 2 = 1) THEN 1 ELSE 0 END) END::BIGINT AS avg_size_bytes,
  CASE WHEN n = 0 THEN 0 ELSE (cs // n + CASE WHEN 2 * (cs % n) > n OR (2 * (cs % n) = n AND (cs // n) % 2 = 1) THEN 1 ELSE 0 END) END::BIGINT AS avg_request_bytes,
  CASE WHEN n = 0 THEN 0.0 ELSE ((tt_ns // (n * 1000000)) + CASE WHEN 2 * (tt_ns % (n * 1000000)) > n * 1000000 OR (2 * (tt_ns % (n * 1000000)) = n * 1000000 AND (tt_ns // (n * 1000000)) % 2 = 1) THEN 1 ELSE 0 END) / 1000.0 END::DOUBLE AS avg_time_seconds,
  coalesce(sc, 0)::BIGINT AS total_bytes
FROM sums
