access_usable AS (
  SELECT file_name, line_no, regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
  FROM access_lines WHERE ends_with(file_name, '.gz')
),
access_json AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, t::JSON AS j, json_keys(t::JSON) AS k
  FROM access_usable
  WHERE t <> '' AND NOT starts_with(t, '#') AND json_valid(t) AND json_type(t) = 'OBJECT'
),
access_fields AS (
  SELECT file_name, line_no,
    CASE WHEN list_contains(k, 'timestamp') THEN coalesce(j->>'timestamp', '') WHEN list_contains(k, 'date') THEN coalesce(j->>'date', '') WHEN list_contains(k, 'dateTime') THEN coalesce(j->>'dateTime', '') END AS f_time,
    CASE WHEN list_contains(k, 'cs-uri-stem') THEN coalesce(j->>'cs-uri-stem', '') WHEN list_contains(k, 'csUriStem') THEN coalesce(j->>'csUriStem', '') WHEN list_contains(k, 'uri-stem') THEN coalesce(j->>'uri-stem', '') WHEN list_contains(k, 'uriStem') THEN coalesce(j->>'uriStem', '') END AS f_uri,
    CASE WHEN list_contains(k, 'cs-user-agent') THEN coalesce(j->>'cs-user-agent', '') WHEN list_contains(k, 'csUserAgent') THEN coalesce(j->>'csUserAgent', '') WHEN list_contains(k, 'userAgent') THEN coalesce(j->>'userAgent', '') END AS f_ua,
    CASE WHEN list_contains(k, 'c-ip') THEN coalesce(j->>'c-ip', '') WHEN list_contains(k, 'cIp') THEN coalesce(j->>'cIp', '') WHEN list_contains(k, 'clientIp') THEN coalesce(j->>'clientIp', '') END AS f_ip,
    CASE WHEN list_contains(k, 'x-edge-location') THEN coalesce(j->>'x-edge-location', '') WHEN list_contains(k, 'xEdgeLocation') THEN coalesce(j->>'xEdgeLocation', '') WHEN list_contains(k, 'edgeLocation') THEN coalesce(j->>'edgeLocation', '') END AS f_loc,
    CASE WHEN list_contains(k, 'sc-status') THEN coalesce(j->>'sc-status', '') WHEN list_contains(k, 'status') THEN coalesce(j->>'status', '') WHEN list_contains(k, 'statusCode') THEN coalesce(j->>'statusCode', '') END AS f_status,
    CASE WHEN list_contains(k, 'sc-bytes') THEN coalesce(j->>'sc-bytes', '') WHEN list_contains(k, 'responseSize') THEN coalesce(j->>'responseSize', '') WHEN list_contains(k, 'bytes') THEN coalesce(j->>'bytes', '') END AS f_sc_bytes,
    CASE WHEN list_contains(k, 'cs-bytes') THEN coalesce(j->>'cs-bytes', '') WHEN list_contains(k, 'requestSize') THEN coalesce(j->>'requestSize', '') END AS f_cs_bytes,
    CASE WHEN list_contains(k, 'cs-method') THEN coalesce(j->>'cs-method', '') WHEN list_contains(k, 'method') THEN coalesce(j->>'method', '') WHEN list_contains(k, 'httpMethod') THEN coalesce(j->>'httpMethod', '') END AS f_method,
    CASE WHEN list_contains(k, 'cs-referer') THEN coalesce(j->>'cs-referer', '') WHEN list_contains(k, 'referer') THEN coalesce(j->>'referer', '') WHEN list_contains(k, 'referrer') THEN coalesce(j->>'referrer', '') END AS f_referer,
    CASE WHEN list_contains(k, 'x-edge-result-type') THEN coalesce(j->>'x-edge-result-type', '') WHEN list_contains(k, 'resultType') THEN coalesce(j->>'resultType', '') END AS f_result_type,
    CASE WHEN list_contains(k, 'time-taken') THEN coalesce(j->>'time-taken', '') WHEN list_contains(k, 'timeTaken') THEN coalesce(j->>'timeTaken', '') WHEN list_contains(k, 'responseTime') THEN coalesce(j->>'responseTime', '') END AS f_time_taken,
    CASE WHEN list_contains(k, 'cs-protocol') THEN coalesce(j->>'cs-protocol', '') WHEN list_contains(k, 'protocol') THEN coalesce(j->>'protocol', '') END AS f_protocol
  FROM access_json
),
access_records AS (
  SELECT file_name, line_no,
    CASE WHEN split_part(coalesce(f_uri, ''), '?', 1) = '' THEN '/' ELSE split_part(coalesce(f_uri, ''), '?', 1) END AS uri,
    coalesce(f_ua, '') AS ua,
    coalesce(f_ip, '') AS ip,
    coalesce(f_loc, '') AS loc,
    coalesce(CASE WHEN regexp_full_match(f_status, '[0-9]+') THEN TRY_CAST(f_status AS BIGINT) END, 0) AS status,
    coalesce(CASE WHEN regexp_full_match(f_sc_bytes, '[0-9]+') THEN TRY_CAST(f_sc_bytes AS BIGINT) END, 0) AS sc_bytes,
    coalesce(CASE WHEN regexp_full_match(f_cs_bytes, '[0-9]+') THEN TRY_CAST(f_cs_bytes AS BIGINT) END, 0) AS cs_bytes,
    CASE WHEN upper(coalesce(f_method, '')) = '' THEN 'GET' ELSE upper(f_method) END AS method,
    coalesce(f_referer, '') AS referer,
    coalesce(f_result_type, '') AS result_type,
    CASE WHEN isfinite(TRY_CAST(f_time_taken AS DOUBLE)) AND TRY_CAST(f_time_taken AS DOUBLE) >= 0 THEN TRY_CAST(f_time_taken AS DOUBLE) ELSE 0.0 END AS time_taken,
    upper(coalesce(f_protocol, '')) AS protocol,
    coalesce(
      CASE WHEN regexp_full_match(f_time, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
             THEN CASE WHEN TRY_CAST(f_time AS DOUBLE) < 253402300800 THEN make_timestamp(round(TRY_CAST(f_time AS DOUBLE) * 1000000)::BIGINT) END
           WHEN regexp_matches(f_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', TRY_CAST(f_time AS TIMESTAMPTZ))
      END,
      CASE WHEN regexp_full_match(split_part(file_name, '.', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(split_part(file_name, '.', 2), '%Y-%m-%d-%H') END
    ) AS ts
  FROM access_fields
),
access_dated AS (
  SELECT *, ts::DATE AS date, hour(ts)::INTEGER AS hour FROM access_records
),
edge_rules AS (
  SELECT pattern, arg_min(value, priority) AS country FROM lookup_rules WHERE kind = 'edge_country' GROUP BY pattern
),
access_enriched AS (
  SELECT a.*,
    CASE WHEN contains(lower(a.ua), 'mobile') OR contains(lower(a.ua), 'android') OR contains(lower(a.ua), 'iphone') THEN 'Mobile'
         WHEN contains(lower(a.ua), 'tablet') OR contains(lower(a.ua), 'ipad') THEN 'Tablet' ELSE 'Desktop' END AS device,
    CASE WHEN contains(lower(a.ua), 'edg/') OR contains(lower(a.ua), 'edge/') THEN 'Edge'
         WHEN contains(lower(a.ua), 'chrome/') AND NOT contains(lower(a.ua), 'chromium/') THEN 'Chrome'
         WHEN contains(lower(a.ua), 'safari/') AND NOT contains(lower(a.ua), 'chrome/') THEN 'Safari'
         WHEN contains(lower(a.ua), 'firefox/') THEN 'Firefox'
         WHEN contains(lower(a.ua), 'opera/') OR contains(lower(a.ua), 'opr/') THEN 'Opera'
         WHEN contains(lower(a.ua), 'msie/') OR contains(lower(a.ua), 'trident/') THEN 'IE' ELSE 'Other' END AS browser,
    CASE WHEN contains(lower(a.ua), 'windows') THEN 'Windows'
         WHEN contains(lower(a.ua), 'mac os x') OR contains(lower(a.ua), 'macintosh') THEN 'macOS'
         WHEN contains(lower(a.ua), 'linux') AND NOT contains(lower(a.ua), 'android') THEN 'Linux'
         WHEN contains(lower(a.ua), 'android') THEN 'Android'
         WHEN contains(lower(a.ua), 'iphone') OR contains(lower(a.ua), 'ipad') OR contains(lower(a.ua), 'ios') THEN 'iOS'
         WHEN contains(lower(a.ua), 'chrome os') OR contains(lower(a.ua), 'cros') THEN 'Chrome OS' ELSE 'Other' END AS os,
    CASE WHEN a.loc = '' THEN 'Unknown' ELSE coalesce(e.country, 'Other (' || upper(substr(a.loc, 1, 3)) || ')') END AS country
  FROM access_dated a LEFT JOIN edge_rules e ON e.pattern = upper(substr(a.loc, 1, 3))
),
window_records AS (
  SELECT * FROM access_enriched WHERE date >= DATE '2026-12-24'
)
