billing_labelled AS (
  SELECT *,
    CASE WHEN regexp_extract(report_key, '([0-9]{8})-([0-9]{8})', 1) = '' THEN 'unknown'
         ELSE substr(regexp_extract(report_key, '([0-9]{8})-([0-9]{8})', 1), 1, 4) || '-' ||
              substr(regexp_extract(report_key, '([0-9]{8})-([0-9]{8})', 1), 5, 2)
    END AS billing_period
  FROM billing_rows
),
export_list AS (
  SELECT billing_period, export_id, max(exported_at) AS exported_at
  FROM billing_labelled GROUP BY billing_period, export_id
),
export_rank AS (
  SELECT *, row_number() OVER (PARTITION BY billing_period ORDER BY exported_at DESC, export_id DESC) AS recency
  FROM export_list
),
export_rows AS (
  SELECT DISTINCT ON (r.export_id, r.line_item_id) r.*, e.recency
  FROM billing_labelled r JOIN export_rank e USING (billing_period, export_id)
),
latest_rows AS (
  SELECT * FROM export_rows WHERE recency = 1
),
export_outcomes AS (
  SELECT *,
    TRY_CAST(unblended_cost AS DECIMAL(28,10)) AS cost_dec,
    CASE WHEN NOT coalesce(line_item_type IN ('Usage', 'SavingsPlanCoveredUsage', 'DiscountedUsage', 'RIFee', 'SavingsPlanRecurringFee'), false) THEN 'wrong_type'
         WHEN isfinite(TRY_CAST(unblended_cost AS DOUBLE)) AND TRY_CAST(unblended_cost AS DOUBLE) <> 0 THEN 'kept'
         ELSE 'zero_cost' END AS outcome
  FROM export_rows
),
latest_outcomes AS (
  SELECT * FROM export_outcomes WHERE recency = 1
),
kept AS (
  SELECT * FROM export_outcomes WHERE outcome = 'kept'
),
service_rules AS (
  SELECT pattern, arg_min(value, priority) AS display FROM lookup_rules WHERE kind = 'service_name' GROUP BY pattern
),
kept_normal AS (
  SELECT k.*,
    coalesce(nullif(k.product_code, ''), nullif(k.service_code, ''), 'Unknown') AS service,
    k.service_name AS service_name_text,
    coalesce(
      TRY_CAST(split_part(nullif(k.usage_start, ''), 'T', 1) AS DATE),
      TRY_CAST(split_part(nullif(k.period_start, ''), 'T', 1) AS DATE)) AS date,
    coalesce(nullif(k.usage_account, ''), nullif(k.payer_account, '')) AS account,
    coalesce(regexp_replace(coalesce(nullif(k.region_code, ''), nullif(k.region_name, '')), '([0-9])[a-z]$', '\1'), 'global') AS region
  FROM kept k
),
export_named AS (
  SELECT n.* EXCLUDE (service_name),
    coalesce(s.display, nullif(n.product_name, ''), nullif(n.service_name_text, ''), n.service) AS service_name
  FROM kept_normal n LEFT JOIN service_rules s ON s.pattern = n.service
),
kept_named AS (
  SELECT * FROM export_named WHERE recency = 1
),
usage_pairs AS (
  SELECT DISTINCT service, usage_type FROM export_named
),
usage_matches AS (
  SELECT p.service, p.usage_type, arg_min(r.value, r.priority) AS matched
  FROM usage_pairs p JOIN lookup_rules r
    ON r.kind = 'usage_group' AND (r.service IS NULL OR r.service = p.service)
   AND regexp_matches(coalesce(p.usage_type, ''), r.pattern)
  GROUP BY p.service, p.usage_type
),
usage_groups AS (
  SELECT p.service, p.usage_type,
    coalesce(m.matched,
      nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(p.usage_type, ''), '^[A-Z0-9]+-', '')), '[^a-z0-9_-]', '-', 'g'), '^-+|-+$', '', 'g'), ''),
      'other') AS usage_group
  FROM usage_pairs p LEFT JOIN usage_matches m
    ON m.service = p.service AND m.usage_type IS NOT DISTINCT FROM p.usage_type
),
tag_values AS (
  SELECT n.export_id, n.line_item_id,
    lower(coalesce(
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:Application')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:application')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:App')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:app')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:Project')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:project')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:Team')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:team')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:Service')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:service')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ''),
      nullif(regexp_replace(list_filter(n.tags, lambda t: t.key = 'user:Environment')[1].value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '')
    )) AS tag
  FROM export_named n
),
alias_rules AS (
  SELECT lower(pattern) AS alias, priority, value FROM lookup_rules WHERE kind = 'app_alias'
),
tag_exact AS (
  SELECT t.export_id, t.line_item_id, arg_min(a.value, a.priority) AS app
  FROM tag_values t JOIN alias_rules a ON t.tag = a.alias
  GROUP BY t.export_id, t.line_item_id
),
tag_contained AS (
  SELECT t.export_id, t.line_item_id,
    arg_min(a.value, (-length(a.alias), a.priority)) AS app
  FROM tag_values t JOIN alias_rules a ON contains(t.tag, a.alias)
  GROUP BY t.export_id, t.line_item_id
),
tag_apps AS (
  SELECT t.export_id, t.line_item_id,
    coalesce(e.app, c.app,
      nullif(regexp_replace(regexp_replace(t.tag, '[^a-z0-9_-]', '-', 'g'), '^-+|-+$', '', 'g'), '')) AS tag_app
  FROM tag_values t
  LEFT JOIN tag_exact e USING (export_id, line_item_id)
  LEFT JOIN tag_contained c USING (export_id, line_item_id)
),
resource_names AS (
  SELECT n.export_id, n.line_item_id,
    split_part(regexp_replace(
      CASE WHEN starts_with(n.resource_id, 'arn:') THEN split_part(n.resource_id, ':', -1) ELSE n.resource_id END,
      '/+$', ''), '/', -1) AS rname
  FROM export_named n
  WHERE n.resource_id IS NOT NULL AND n.resource_id <> '' AND n.resource_id <> '-'
),
resource_apps AS (
  SELECT r.export_id, r.line_item_id, arg_min(x.value, x.priority) AS resource_app
  FROM resource_names r JOIN lookup_rules x ON x.kind = 'resource_app' AND regexp_matches(r.rname, x.pattern)
  GROUP BY r.export_id, r.line_item_id
),
all_records AS (
  SELECT n.export_id, n.recency, n.billing_period, n.line_item_id, n.date, n.service, n.region, u.usage_group,
    coalesce(t.tag_app, ra.resource_app) AS application,
    CASE WHEN t.tag_app IS NOT NULL THEN 'tag' WHEN ra.resource_app IS NOT NULL THEN 'resource_id' ELSE 'none' END AS tag_source,
    n.cost_dec AS cost,
    TRY_CAST(n.blended_cost AS DECIMAL(28,10)) AS blended_cost,
    TRY_CAST(n.usage_amount AS DECIMAL(28,10)) AS usage_amount,
    n.service_name, n.product_name, n.service_name_text, n.account, n.usage_type
  FROM export_named n
  LEFT JOIN usage_groups u ON u.service = n.service AND u.usage_type IS NOT DISTINCT FROM n.usage_type
  LEFT JOIN tag_apps t USING (export_id, line_item_id)
  LEFT JOIN resource_apps ra USING (export_id, line_item_id)
),
records AS (
  SELECT * EXCLUDE (export_id, recency) FROM all_records WHERE recency = 1
),
names AS (
  SELECT r.service,
    coalesce(max(s.display), min(nullif(r.product_name, '')), min(nullif(r.service_name_text, '')), r.service) AS service_name,
    count(*) AS items
  FROM records r LEFT JOIN service_rules s ON s.pattern = r.service
  GROUP BY r.service
)
